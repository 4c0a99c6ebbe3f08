"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do
not cause skew. Each task loads a forest of a few trees and streams the query blocks through it.
The index is therefore shuffled once and the queries once per forest, and the candidates from one
tree prune the search of the next. The top results from all forests are then merged per query.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite
from kerbline.llm.runtime import compute_partition_count, materialise
from kerbline.llm.vantage_tree import KnnSearch, VantageTree
from kerbline.shipping import distribute_library

PRUNING_FACTOR = 2.0

# Approximate cap on vector components per shard or block (8 MB), regardless of dimensionality.
_COMPONENTS_PER_PART = 2**20


def build_index(
    vectors: DataFrame, shard_rows: int = 2**14, leaf_size: int = 128
) -> DataFrame:
    """Build a materialised index over ``vec_id`` and ``embedding``, with one row per tree.

    Rows are skipped if the id is null, or if the vector is null, empty, all zero, or contains a
    null or non-finite component. Vectors of different dimensionality go into separate trees. Other
    columns are ignored, and empty input produces an empty index.
    """

    def build_tree(table: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_deduplicated_arrays(table), leaf_size)
        return table.select(["dims", "part"])[:1].append_column(
            "tree", [[tree.to_bytes()]]
        )

    count, shard_rows = _get_row_count_and_part_size(vectors, shard_rows)
    shards = _partition_vectors(
        vectors, compute_partition_count(vectors.sparkSession, count, shard_rows)
    )
    trees = shards.applyInArrow(build_tree, "dims int, part long, tree binary")
    return materialise(
        trees.withColumnRenamed("part", "shard"), "trees", rows_per_file=1
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = PRUNING_FACTOR,
    block_rows: int = 2**11,
    forest_trees: int = 16,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``. The search is exact when
    ``factor`` is 1. Larger values prune more of each tree, and each returned distance is at most
    ``factor`` times the true distance at that rank. Distances are always computed on the original
    vectors in double precision, and ties are broken by the smaller id.

    Queries need ``vec_id`` and ``embedding`` and are filtered as in ``build_index``. A query only
    matches vectors of the same dimensionality, never matches its own id, and gets fewer than ``k``
    rows if there are too few candidates. Queries and neighbours are both deduplicated by id.

    Each task holds at most ``forest_trees`` trees in memory, each up to about 8 MB.
    """
    if k < 1 or factor < 1:
        raise ValueError(f"k and the factor must be at least 1, got {k} and {factor}")

    def serialise_block(table: pa.Table) -> pa.Table:
        ids, points = (array.tobytes() for array in _to_deduplicated_arrays(table))
        return pa.table({"dims": table["dims"][:1], "ids": [ids], "points": [points]})

    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_forests = compute_partition_count(index.sparkSession, num_shards, forest_trees)
    trees = index.withColumn("forest", (F.col("shard") % num_forests).cast("int"))
    count, block_rows = _get_row_count_and_part_size(queries, block_rows)
    blocks = _partition_vectors(queries, max(math.ceil(count / block_rows), 1))
    blocks = blocks.applyInArrow(serialise_block, "dims int, ids binary, points binary")
    replicas = blocks.withColumn(
        "forest", F.explode(F.sequence(F.lit(0), F.lit(num_forests - 1)))
    )

    combined = trees.unionByName(replicas, allowMissingColumns=True).repartitionById(
        num_forests, "forest"
    )
    trees_first = combined.sortWithinPartitions(
        "forest", "dims", F.asc_nulls_last("shard")
    )
    search = partial(_search_forests, k=k, factor=factor)
    candidates = trees_first.mapInArrow(
        search, "query_id long, vec_id long, distance double"
    )

    distance_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(distance_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "distance"
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours found in ``approx_df``, or None if there are none."""
    join_keys = ["query_id", "vec_id"]
    total = exact_df.count()
    return (
        exact_df.join(approx_df, join_keys, "left_semi").count() / total
        if total
        else None
    )


def _search_forests(
    batches: Iterator[pa.RecordBatch], k: int, factor: float
) -> Iterator[pa.RecordBatch]:
    """Load each forest and search it for each query block. Trees must precede their blocks."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (_, dims), group in groupby(rows, itemgetter("forest", "dims")):
        forest = []
        for row in group:
            if row["tree"] is not None:
                forest.append(VantageTree.from_bytes(row["tree"]))
                continue
            ids = np.frombuffer(row["ids"], np.int64)
            search = KnnSearch(
                forest, ids, np.frombuffer(row["points"]).reshape(-1, dims), k, factor
            )
            yield pa.record_batch(
                list(search.results()), ["query_id", "vec_id", "distance"]
            )


def _get_row_count_and_part_size(vectors: DataFrame, max_rows: int) -> tuple[int, int]:
    """Return the row count and the rows per partition, reduced for high-dimensional vectors."""
    count, mean_dims = vectors.agg(
        F.count("*"), F.avg(F.array_size("embedding"))
    ).first()
    return count, min(max_rows, math.ceil(_COMPONENTS_PER_PART / (mean_dims or 1)))


def _partition_vectors(vectors: DataFrame, num_partitions: int) -> GroupedData:
    """Group the valid vectors by dimensionality (``dims``) and id hash bucket (``part``)."""
    distribute_library(vectors.sparkSession)
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & is_finite(x))
        & F.exists("embedding", lambda x: x != 0)
    )
    keys = {
        "dims": F.size("embedding"),
        "part": F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)),
    }
    return valid_df.withColumns(keys).groupBy(*keys)


def _to_deduplicated_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ids and their vectors, keeping the lexicographically smallest per id."""
    ids = table["vec_id"].to_numpy()
    points = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(ids), -1)
    if len(np.unique(ids)) == len(ids):
        return ids, points
    order = np.lexsort(points.T[::-1])
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, points[order[first_indices]]
