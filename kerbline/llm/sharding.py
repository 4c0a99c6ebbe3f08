"""Split a corpus into contiguous shards of near-equal byte size using only Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.constants import array_literal
from kerbline.llm.prefix_sums import with_prefix_sums
from kerbline.llm.runtime import id_nulls_last

RECORD_OVERHEAD = 16


def document_size(overhead: int = RECORD_OVERHEAD) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot``, the row index within the shard.

    Documents are ordered by ``doc_id`` and their total size is split into ``num_shards`` equal
    byte ranges. Each document is assigned to the range containing its midpoint, so a shard
    deviates from the target size by at most the largest document. A shard can be empty only next
    to a document larger than the target. ``size`` defaults to ``document_size()``; null sizes and
    sizes below 1 are treated as 1.

    Every row gets its own slot, including duplicates. Null ids sort last and ties are broken by
    size. Rows sharing an id are distributed across tasks regardless of skew. Other columns are
    preserved unless they share a name with an added column. Empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, got {num_shards}")
    size = document_size() if size is None else size
    sized_df = docs.withColumn("size", F.greatest(size.cast("long"), F.lit(1)))
    sum_exprs = {"byte_offset": F.col("size"), "slot": F.lit(1)}
    offsets_df, totals = with_prefix_sums(
        sized_df, id_nulls_last(), sum_exprs, ties=["size"]
    )

    # Use decimals because petabyte offsets times a large shard count overflow a long.
    doubled_midpoint = "CAST(2 * byte_offset + size AS DECIMAL(20))"
    shard = F.expr(
        f"{doubled_midpoint} * {num_shards} DIV {2 * max(totals['byte_offset'], 1)}"
    ).cast("int")
    sharded_df = offsets_df.withColumn("shard", shard)

    shard_starts = dict(sharded_df.groupBy("shard").agg(F.min("slot")).collect())
    shard_starts_col = array_literal(
        [shard_starts.get(shard_id) for shard_id in range(num_shards)], "array<bigint>"
    )
    return sharded_df.withColumn(
        "slot", F.col("slot") - F.get(shard_starts_col, F.col("shard"))
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write documents as Parquet to a new folder, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(folder)
