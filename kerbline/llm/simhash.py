"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has one posting list per byte position and value. A count filter selects candidate pairs
that share enough posting lists, and their Hamming distance is then verified.

A byte has only 256 values, so posting lists would grow with the corpus. The index is therefore
partitioned into buckets. A bucket is the intersection of the posting lists of a pair's first
matching bytes, and oversized buckets are split on two more bytes. Spark shuffles by bucket, and
tasks count matches at the remaining positions within each bucket. Every pair within the distance
threshold shares at least one bucket, so no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.constants import array_literal
from kerbline.llm.arrays import slice_by_weight, concat_ranges, find_run_offsets
from kerbline.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from kerbline.llm.runtime import (
    id_nulls_last,
    map_text_batches,
    temp_column_name,
    materialise,
)
from kerbline.operators.reuse import set_aside
from kerbline.shipping import distribute_library

_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash options. ``cell_size``, the bucket split threshold, affects only performance."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    cell_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= _FINGERPRINT_BYTES - 2
        ):
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 6"
            )

    @property
    def shared_bytes(self) -> int:
        """Minimum number of byte positions at which two near-duplicate fingerprints match."""
        return _FINGERPRINT_BYTES - self.max_distance


def fingerprint(text: bytes, settings: SimHashSettings = SimHashSettings()) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise majority of XXH64 shingle hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Every occurrence of a
    shingle counts. A text shorter than a shingle forms one shingle; a text with no words yields 0.
    """
    words = text.lower().split()
    width = max(min(settings.shingle_words, len(words)), 1)
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components of the near-duplicate graph.

    Returns one row per input row, including duplicates, with ``doc_id``, ``text_key`` (a hash of
    the exact text), ``fingerprint``, ``root`` (the component's minimum fingerprint) and
    ``component_id`` (its minimum ``doc_id``).

    Null and empty texts have fingerprint 0 and are matched like any other text. Rows with null
    ids are matched too, but ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input yields empty output. Exact duplicates share a
    fingerprint and are indexed once.
    """
    clustered_df = materialise(
        _cluster_fingerprints(docs, settings), "rooted-fingerprints"
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return clustered_df.join(
        materialise(component_ids_df, "group-names"), "root"
    ).select(*clustered_df.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with null ids last. If that row has exact duplicates,
    only one is kept.
    """
    join_keys = {
        temp_column_name(): id_nulls_last(),
        temp_column_name(): F.xxhash64("text"),
    }
    min_key = F.min(F.struct(id_nulls_last().alias("id"), "text_key")).alias("first")
    canonical_keys_df = (
        _cluster_fingerprints(docs, settings)
        .groupBy("root")
        .agg(min_key)
        .select("first.*")
    )
    canonical_df = docs.withColumns(join_keys).join(
        canonical_keys_df.toDF(*join_keys), list(join_keys), "left_semi"
    )
    row_num_col = temp_column_name()
    ranked_df = canonical_df.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
    )
    return ranked_df.filter(F.col(row_num_col) == 1).drop(row_num_col, *join_keys)


def build_fingerprint_edges(
    distinct_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build ``high`` to ``low`` edges with the same connectivity as the near-duplicate pairs.

    A dense cluster has far more pairs than fingerprints, so each task emits star edges instead.
    """
    distribute_library(distinct_df.sparkSession)
    bucketed_df = _assign_buckets(distinct_df, settings).repartition("fixed", "value")
    sorted_df = bucketed_df.sortWithinPartitions("fixed", "value")
    return sorted_df.mapInArrow(
        partial(_build_bucket_edges, settings=settings), EDGE_SCHEMA
    )


def _cluster_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each document's ``doc_id``, ``text_key``, ``fingerprint`` and component ``root``."""

    def with_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text or b"", settings) for text in texts], pa.int64()
        )
        return batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    fingerprints_df = map_text_batches(
        texts_df, with_fingerprints, "doc_id long, text_key long, fingerprint long"
    )
    fingerprints_df = materialise(fingerprints_df, "fingerprints")
    with set_aside(fingerprints_df.select("fingerprint").distinct()) as distinct_df:
        roots_df = connected_components(build_fingerprint_edges(distinct_df, settings))
    joined_df = fingerprints_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return joined_df.select(
        *fingerprints_df.columns, F.coalesce("root", "fingerprint").alias("root")
    )


def _assign_buckets(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign fingerprints to buckets keyed by byte mask ``fixed`` and masked bytes ``value``."""
    bucket_key = ["fixed", "value"]
    pending_df = distinct_df.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    depths, masks, completed_dfs = range(1, settings.shared_bytes, 2), [0], []
    for depth in depths:
        refined_masks = [
            _refine_mask(mask, depth, settings.max_distance) for mask in masks
        ]
        mask_lookup = F.map_from_arrays(
            array_literal(masks, "array<bigint>"),
            array_literal(refined_masks, "array<array<bigint>>"),
        )
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(mask_lookup[F.col("fixed")]).alias("fixed")
        )
        bucketed_df = bucketed_df.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("fixed"))
        )
        if depth == depths[-1]:
            break
        sizes_df = bucketed_df.groupBy(bucket_key).count()
        oversized_df = materialise(
            sizes_df.filter(F.col("count") > settings.cell_size).select(bucket_key),
            "crowded",
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(bucketed_df.join(oversized_df, bucket_key, "left_anti"))
        pending_df = bucketed_df.join(oversized_df, bucket_key, "left_semi")
        masks = [mask for group in refined_masks for mask in group]
    return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)


def _refine_mask(mask: int, depth: int, max_distance: int) -> list[int]:
    """Return all extensions of ``mask`` that could be a pair's first ``depth`` matching bytes."""
    free_positions = range(mask.bit_length() // 8, depth + max_distance)
    extensions = combinations(free_positions, depth - mask.bit_count() // 8)
    return [
        mask + sum(0xFF << 8 * position for position in positions)
        for positions in extensions
    ]


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    fingerprints = masks = np.empty(0, np.int64)
    for batch in batches:
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["fixed"].to_numpy()])
        last_start = find_run_offsets(masks, fingerprints & masks)[-2]
        yield from _apply_count_filter(
            fingerprints[:last_start], masks[:last_start], settings
        )
        fingerprints = fingerprints[last_start:]
        masks = masks[last_start:]
    yield from _apply_count_filter(fingerprints, masks, settings)


def _apply_count_filter(
    fingerprints: np.ndarray, masks: np.ndarray, settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield star edges for pairs that pass the count filter and the Hamming distance check.

    Indexes the bytes after each bucket's masked bytes and counts shared posting lists per pair.
    """
    bucket_sizes = np.diff(find_run_offsets(masks, fingerprints & masks))
    bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    row_idx, byte_idx = np.nonzero(
        masks[:, None] >> 8 * np.arange(_FINGERPRINT_BYTES) == 0
    )
    posting_keys = (bucket_ids[row_idx] * _FINGERPRINT_BYTES + byte_idx) * 256 + (
        fingerprints[row_idx] >> 8 * byte_idx & 0xFF
    )

    order = np.argsort(posting_keys, kind="stable")
    postings = row_idx[order]
    ranks = np.argsort(order)
    list_offsets = find_run_offsets(posting_keys[order])
    num_following = (
        np.repeat(list_offsets[1:], np.diff(list_offsets))[ranks] - ranks - 1
    )

    row_offsets = find_run_offsets(row_idx)
    for row_slice in slice_by_weight(
        np.add.reduceat(num_following, row_offsets[:-1]), _PAIRS_PER_BATCH
    ):
        entry_slice = slice(row_offsets[row_slice.start], row_offsets[row_slice.stop])
        candidates = postings[
            concat_ranges(ranks[entry_slice] + 1, num_following[entry_slice])
        ]
        pair_keys = (
            np.repeat(row_idx[entry_slice], num_following[entry_slice])
            * len(fingerprints)
            + candidates
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        passes_filter = (
            match_counts + np.bitwise_count(masks[left]) // 8 >= settings.shared_bytes
        )
        left = fingerprints[left[passes_filter]]
        right = fingerprints[right[passes_filter]]
        within_distance = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= settings.max_distance
        )
        yield to_star_edges(left[within_distance], right[within_distance])
