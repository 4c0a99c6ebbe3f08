"""Test shard assignment against a pure-Python prefix sum."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm.prefix_sums import with_prefix_sums, with_range_id
from kerbline.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    null_last,
    make_edge_case_rows,
    generate_text,
)

UNIFORM_ROWS = [
    (doc_id * 7, generate_text(doc_id, doc_id % 30)) for doc_id in range(400)
]
SKEWED_ROWS = (
    UNIFORM_ROWS + 400 * [UNIFORM_ROWS[9]] + [(None, text) for _, text in UNIFORM_ROWS]
)


def reference_shard_assignments(rows, num_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in rows]
    total_bytes = sum(size for _, size in doc_sizes)
    byte_offset = 0
    shard_counts = Counter()
    for doc_id, size in sorted(doc_sizes, key=lambda row: (null_last(row[0]), row[1])):
        shard = (2 * byte_offset + size) * num_shards // (2 * total_bytes)
        yield doc_id, size, byte_offset, shard, shard_counts[shard]
        byte_offset, shard_counts[shard] = byte_offset + size, shard_counts[shard] + 1


@pytest.mark.parametrize(
    "rows",
    [UNIFORM_ROWS + make_edge_case_rows(), SKEWED_ROWS, UNIFORM_ROWS[:2], []],
    ids=["odd", "crowded", "few", "none"],
)
def test_shard_assignments_match_reference(spark, rows):
    sharded_df = assign_shards(
        make_documents_df(spark, rows, "size", "shard", "slot"), 7
    )
    actual = sharded_df.select(
        "doc_id", "size", "byte_offset", "shard", "slot"
    ).collect()
    assert_same_rows(actual, reference_shard_assignments(rows, 7))
    assert len(sharded_df.columns) == 7
    assert not re.search(
        "Python|Arrow|SinglePartition", sharded_df._jdf.queryExecution().toString()
    )


def test_written_shards_are_contiguous_and_balanced(spark, tmp_path):
    write_shards(make_documents_df(spark, UNIFORM_ROWS), f"{tmp_path}/shards", 5)
    rows = spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot").toPandas()
    assert list(zip(rows.doc_id, rows.text)) == UNIFORM_ROWS
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 5
        and (shard_sizes - shard_sizes.mean()).abs().max() <= rows["size"].max()
    )


def test_prefix_sums_order_null_keys_first(spark):
    df = spark.range(100).withColumn("key", F.nullif(F.col("id") % 10, F.lit(9)))
    ranked_df, totals = with_prefix_sums(
        df, F.col("key"), {"rank": F.lit(1)}, ties=["id"]
    )
    ordered_ids = [row.id for row in ranked_df.orderBy("rank").collect()]
    assert totals == {"rank": 100} and ordered_ids == sorted(
        range(100), key=lambda n: (n + 1) % 10
    )


@pytest.mark.parametrize("common", [None, 15_000, 2**63 - 1])
def test_hot_key_is_split_across_ranges(spark, common):
    key = F.when(F.col("id") % 3 == 0, common).otherwise(F.col("id"))
    df = spark.range(30_000).select(key.alias("key"))
    partitioned_df = with_range_id(df, "part", [F.col("key")], 32)
    range_ids = [row.part for row in partitioned_df.orderBy("key", "part").collect()]
    assert partitioned_df.columns == ["key", "part"] and len(range_ids) == 30_000
    assert (
        range_ids == sorted(range_ids)
        and max(Counter(range_ids).values()) < 2_500
        and range_ids[-1] < 32
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents_df(spark, []), 0)
