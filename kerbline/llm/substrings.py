"""Cross-document substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, rounded up, so every window
contains a complete block. These blocks are the anchors.

1. Probe. Index the anchors and probe the index with the block-length n-gram at every word position.
2. Extend. Extend each hit left and right into every window that contains it, then group identical
   windows to find the earliest document for each. Comparing hits with anchors pairwise would be
   quadratic in the number of copies of a passage.
3. Chain. Merge consecutive matching windows into maximal duplicate spans and remove them.

Documents are shuffled once into size-bounded hash partitions (slabs), and all three steps reuse
that shuffle. The index is partitioned into hash buckets. Keys are deduplicated within each slab to
limit skew, so even a passage found in a third of the corpus costs only one entry per slab. Entries
are packed into one binary row per slab and bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.llm.arrays import from_binary, find_run_offsets, to_binary
from kerbline.llm.runtime import (
    id_nulls_last,
    with_stable_row_id,
    compute_partition_count,
)
from kerbline.llm.words import WordSpans
from kerbline.shipping import distribute_library

WINDOW_WORDS = 13

_SLAB_BYTES_RANGE = (4 * 2**20, 64 * 2**20)
_SLABS_PER_BUCKET = 3
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start long, length long, source_id long>>"
)

# A probe key packs a 30-bit hash, scoped to its bucket, and two flag bits.
_ANCHOR, _TWICE = np.uint32(1), np.uint32(2)
_KEY_MASK = ~(_ANCHOR | _TWICE)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, slab_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Words are removed with their trailing whitespace; all other text is unchanged. Adds ``n_words``,
    ``n_removed`` and ``repeats`` (the start word, length and earliest source of each duplicate).

    Null and empty texts are unchanged and have zero words. Duplicates within a document, or between
    rows with the same id, are kept. Null ids sort last. Other columns are preserved unless they
    share a name with an added column. Empty input yields empty output.

    Windows are compared by a 64-bit hash within a bucket chosen by a second hash. Bucket size does
    not grow with the corpus, so the false positive rate stays below one in 10**12 windows.

    ``slab_bytes`` is the target partition size and does not affect the result. A task needs about
    25 times that in memory. The default scales from 4 to 64 MB with the square root of the corpus
    size, which keeps the shuffled rows well packed. If a row has enough duplicates to fill a slab,
    they are distributed across all slabs.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    spark = docs.sparkSession
    distribute_library(spark)
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    texts_df = docs.select(id_nulls_last().alias("id"), "text", passthrough)
    partition_hash = F.xxhash64("id", "text")
    total_bytes, max_duplicate_bytes = _measure_text_bytes(texts_df, partition_hash)
    slab_bytes = slab_bytes or int(
        np.clip(8 * math.sqrt(total_bytes), *_SLAB_BYTES_RANGE)
    )
    deduplicator = _AnchorDeduplicator(
        window,
        compute_partition_count(spark, total_bytes, _SLABS_PER_BUCKET * slab_bytes),
    )
    if max_duplicate_bytes > slab_bytes:
        texts_df = with_stable_row_id(texts_df, "number")
        partition_hash = F.xxhash64("number")
    slab_id = F.pmod(
        partition_hash, F.lit(compute_partition_count(spark, total_bytes, slab_bytes))
    )
    partitioned_df = texts_df.select(slab_id.alias("slab"), "id", "text", "row")
    slabs = partitioned_df.groupBy("slab")

    key_schema = "slab long, bucket long, keys binary"
    source_schema = f"{key_schema}, holders binary"
    probes_df = slabs.applyInArrow(lambda rows: deduplicator.probe(rows), key_schema)
    hits = (
        probes_df.groupBy("bucket")
        .applyInArrow(_find_anchor_hits, key_schema)
        .groupBy("slab")
    )
    extended_df = slabs.cogroup(hits).applyInArrow(
        lambda left, right: deduplicator.extend(left, right), source_schema
    )
    matches = (
        extended_df.groupBy("bucket")
        .applyInArrow(_find_source_documents, source_schema)
        .groupBy("slab")
    )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([partitioned_df.schema["row"], *result_schema])
    deduplicated_df = slabs.cogroup(matches).applyInArrow(
        lambda left, right: deduplicator.cut(left, right), schema
    )
    row = F.col("row")
    for name in result_schema.names:
        row = row.withField(name, F.col(name))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def _measure_text_bytes(texts_df: DataFrame, partition_hash: Column) -> tuple[int, int]:
    """Return total text bytes and the maximum bytes per hash value, excluding the first copy."""
    size = F.octet_length("text")
    sizes_df = texts_df.groupBy(partition_hash).agg(
        F.sum(size).alias("all"), F.max(size).alias("once")
    )
    total_bytes, max_duplicate_bytes = sizes_df.agg(
        F.sum("all"), F.max(F.col("all") - F.col("once"))
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


@dataclass(frozen=True)
class _AnchorDeduplicator:
    """Runs the probe, extend and chain steps on a single slab."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, slab: pa.Table) -> pa.Table:
        """Emit each distinct block-length n-gram's key, with anchor and duplicate flags."""
        words = WordSpans.between_spaces(slab["text"])
        starts, addresses = self._addresses(words)
        flagged = np.sort(addresses | (words.positions[starts] % self.block == 0))
        offsets = find_run_offsets(flagged >> 2)
        distinct = flagged[offsets[1:] - 1]
        keys = distinct.astype(np.uint32) | _TWICE * (np.diff(offsets) > 1)
        return _build_packets(slab["slab"][0].as_py(), distinct >> 32, keys=keys)

    def extend(self, slab: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit each distinct window containing a hit, with its minimum document id in the slab."""
        words = WordSpans.between_spaces(slab["text"])
        starts, addresses = self._addresses(words)
        hit_addresses = (
            _get_sender_ids(hits, "bucket", np.uint32) << 32
            | from_binary(hits["keys"], np.uint32)[0]
        )
        hit_starts = starts[
            pc.is_in(addresses, pa.array(hit_addresses)).to_numpy(zero_copy_only=False)
        ]

        max_extension = self.window - self.block
        contains_hit = _build_coverage_mask(
            np.maximum(hit_starts - max_extension, 0), hit_starts + 1, len(words.starts)
        )
        starts = words.window_starts(self.window)
        starts = starts[contains_hit[starts]]
        keys, buckets = self._extensions(words, starts)
        doc_ids = slab["id"].to_numpy()[words.owners[starts]]

        order, offsets, min_ids = _min_id_by_key(keys, doc_ids, buckets)
        # In text order, adjacent windows share a source id, which compresses well in the shuffle.
        unique_idx = order[offsets[:-1]]
        text_order = np.argsort(unique_idx)
        slab_id = slab["slab"][0].as_py()
        unique_idx = unique_idx[text_order]
        return _build_packets(
            slab_id,
            buckets[unique_idx],
            keys=keys[unique_idx],
            holders=min_ids[text_order],
        )

    def cut(self, slab: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge windows found in an earlier document into duplicate spans and remove them."""
        words = WordSpans.between_spaces(slab["text"])
        starts = words.window_starts(self.window)
        keys, buckets = self._extensions(words, starts)
        match_keys = from_binary(matches["keys"], np.int64)[0] ^ _get_sender_ids(
            matches, "bucket", np.int64
        )
        match_idx = (
            pc.index_in(keys ^ buckets, pa.array(match_keys)).fill_null(-1).to_numpy()
        )
        starts = starts[match_idx >= 0]
        source_ids = from_binary(matches["holders"], np.int64)[0]
        source_ids = source_ids[match_idx[match_idx >= 0]]
        is_duplicate = source_ids < slab["id"].to_numpy()[words.owners[starts]]
        starts = starts[is_duplicate]
        source_ids = source_ids[is_duplicate]

        span_offsets = find_run_offsets(
            starts - np.arange(len(starts)), source_ids, words.owners[starts]
        )
        span_starts = starts[span_offsets[:-1]]
        lengths = np.diff(span_offsets) + self.window - 1
        repeats = pa.StructArray.from_arrays(
            [words.positions[span_starts], lengths, source_ids[span_offsets[:-1]]],
            ["start", "length", "source_id"],
        )
        doc_offsets = np.searchsorted(span_starts, words.bounds).astype(np.int32)
        is_removed = _build_coverage_mask(
            span_starts, span_starts + lengths, len(words.starts)
        )
        columns = {
            "row": slab["row"],
            "text": pc.if_else(
                slab["text"].is_null(), None, _remove_words(words, is_removed)
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owners[is_removed], minlength=len(slab)),
            "repeats": pa.ListArray.from_arrays(doc_offsets, repeats),
        }
        return pa.table(columns)

    def _addresses(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-length n-gram's start and index address (``bucket << 32 | key``)."""
        starts = words.window_starts(self.block)
        hashes = words.window_hashes(starts, self.block)
        return starts, self._bucket(hashes) << 32 | hashes.astype(np.uint32) & _KEY_MASK

    def _extensions(
        self, words: WordSpans, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and bucket of each window."""
        keys = words.window_hashes(starts, self.window).view(np.int64)
        return keys, self._bucket(words.window_hashes(starts, self.window, variant=1))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32).view(np.int64)


def _find_anchor_hits(probes: pa.Table) -> pa.Table:
    """Return each slab's probe keys that match an anchor and occur more than once in the corpus."""
    flagged = from_binary(probes["keys"], np.uint32)[0]
    slab_ids = _get_sender_ids(probes, "slab", np.uint32)
    sorted_keys = np.sort(flagged)
    offsets = find_run_offsets(sorted_keys & _KEY_MASK)
    merged = np.bitwise_or.reduceat(sorted_keys, offsets[:-1])
    hits = merged[
        (merged & _ANCHOR > 0) & ((merged & _TWICE > 0) | (np.diff(offsets) > 1))
    ]
    is_hit = pc.is_in(flagged & _KEY_MASK, pa.array(hits & _KEY_MASK)).to_numpy(
        zero_copy_only=False
    )
    return _build_packets(
        slab_ids[is_hit], probes["bucket"][0].as_py(), keys=flagged[is_hit] & _KEY_MASK
    )


def _find_source_documents(extended: pa.Table) -> pa.Table:
    """Return the corpus-wide minimum document id for every window emitted by each slab."""
    keys, doc_ids = (
        from_binary(extended[name], np.int64)[0] for name in ("keys", "holders")
    )
    order, offsets, min_ids = _min_id_by_key(keys, doc_ids)
    source_ids = np.empty_like(doc_ids)
    source_ids[order] = np.repeat(min_ids, np.diff(offsets))
    slab_ids = _get_sender_ids(extended, "slab", np.int64)
    bucket = extended["bucket"][0].as_py()
    return _build_packets(slab_ids, bucket, keys=keys, holders=source_ids)


def _min_id_by_key(
    keys: np.ndarray, doc_ids: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by key and return the sort order, group offsets and minimum id of each group."""
    order = np.argsort(keys)
    offsets = find_run_offsets(*(key[order] for key in (keys, *extra_keys)))
    return order, offsets, np.minimum.reduceat(doc_ids[order], offsets[:-1])


def _build_packets(
    slab: np.ndarray | int, bucket: np.ndarray | int, **payloads: np.ndarray
) -> pa.Table:
    """Pack entries into one row per slab and bucket. One of those two must be constant."""
    slab, bucket = np.broadcast_arrays(slab, bucket)
    order = np.argsort(slab + bucket, kind="stable")
    offsets = find_run_offsets((slab + bucket)[order])
    first_idx = order[offsets[:-1]]
    packed = {
        name: to_binary(values[order], offsets) for name, values in payloads.items()
    }
    return pa.table({"slab": slab[first_idx], "bucket": bucket[first_idx], **packed})


def _get_sender_ids(packets: pa.Table, column: str, key_type: type) -> np.ndarray:
    """Return the slab or bucket id of each key packed in ``packets``."""
    counts = pc.binary_length(packets["keys"]).to_numpy() // np.dtype(key_type).itemsize
    return np.repeat(packets[column].to_numpy(), counts)


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_words(words: WordSpans, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the masked words and their trailing whitespace."""
    run_offsets = find_run_offsets(is_removed, words.owners)
    run_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    run_ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    doc_idx = words.owners[run_starts]
    word_starts = np.append(words.starts, len(words.data))
    starts = word_starts[run_starts]
    ends = np.minimum(word_starts[run_ends], words.text_bounds[doc_idx + 1])

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.zeros(len(words.text_bounds), np.int64)
    np.add.at(removed_bytes, doc_idx + 1, ends - starts)
    return to_binary(
        words.data[keep_mask], words.text_bounds - np.cumsum(removed_bytes)
    ).view(pa.string())
