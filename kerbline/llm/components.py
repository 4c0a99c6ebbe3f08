"""Compute the connected components of an edge list using iterative joins."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.runtime import materialise
from kerbline.shipping import distribute_library
from kerbline.sources.storage import temporary_folder

EDGE_SCHEMA = "high long, low long"


def connected_components(edges: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must have ``high > low``. Roots have no row of their own. In each iteration, tasks first
    reduce their local edges to star graphs. Then a node's smallest neighbour becomes its parent,
    the parent edge is redirected to the grandparent, and every other edge to the parents of its
    endpoints. The edge count never grows, and path lengths halve (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). No step collects a node's
    neighbours, and both sides of each join are materialised, so that adaptive query execution can
    split the skewed join key of a very large component.
    """
    spark = edges.sparkSession
    distribute_library(spark)
    with temporary_folder(spark, "components") as temp_dir:

        def checkpoint(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{temp_dir}/{name}")
            return spark.read.schema(df.schema).parquet(f"{temp_dir}/{name}")

        edges, iteration = checkpoint(edges.select("high", "low"), "links"), 0
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        while True:
            iteration += 1
            ranged = edges.distinct().repartitionByRange(num_partitions, "low", "high")
            reduced = ranged.mapInArrow(
                partial(_reduce_edges, limit=links_per_task), EDGE_SCHEMA
            )
            edges = checkpoint(reduced, f"links-{iteration}")
            parents = edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("root")
            )
            parents = checkpoint(parents, f"parents-{iteration}")

            joined = edges.join(parents.toDF("high", "above_high"), "high")
            joined = joined.join(parents.toDF("low", "above_low"), "low", "left")
            is_parent_edge = F.col("low") == F.col("above_high")
            if joined.filter(
                ~is_parent_edge | F.col("above_low").isNotNull()
            ).isEmpty():
                return materialise(parents, "components")
            src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
            dst = F.coalesce("above_low", "low")
            endpoints = (
                F.greatest(src, dst).alias("high"),
                F.least(src, dst).alias("low"),
            )
            edges = joined.filter(src != dst).select(*endpoints)


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def _reduce_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        num_rows = len(first_batch)
        while num_rows < limit and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_rows += len(batch)
        edges = pa.Table.from_batches(buffered)
        yield to_star_edges(edges["high"].to_numpy(), edges["low"].to_numpy())
