"""Best-fit packing of tokenized documents into training sequences.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and the pieces are packed with best-fit decreasing. Pieces of equal
length are interchangeable, so the packing plan for the whole corpus depends only on the length
histogram. The result matches sequential packing on a single machine, so partitioning adds no
padding. Spark tokenizes the documents, counts and ranks the pieces, and joins them to the plan.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.constants import create_literal_df
from kerbline.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from kerbline.llm.prefix_sums import with_prefix_sums
from kerbline.llm.runtime import map_text_batches, temp_column_name, materialise
from kerbline.llm.tokenizing import PORTION_BYTES, Vocabulary

SEQUENCE_LENGTH = 2048


class Placement(NamedTuple):
    """Assignment of consecutively ranked, equal-length pieces to a range of equally full bins."""

    length: int
    first_rank: int
    pieces: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Ranges of consecutive bins, indexed by free space in a segment tree.

    Each node stores the maximum free space in its subtree, so one descent finds the best fit.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of bins with the least free space that still fits ``length``."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` pieces of each length, ranked longest first.

    A bin that has just received a piece remains the best fit for that length until it runs out of
    space, so a whole range of equally full bins can be filled in one step.
    """
    open_bins, rank = OpenBins(capacity), 0
    open_bins.add(capacity, range(sum(counts.values())))
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, bins = open_bins.take_tightest(length)
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            num_pieces = per_bin * len(used_bins)
            yield Placement(
                length,
                rank,
                num_pieces,
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
            rank = rank + num_pieces
            remaining = remaining - num_pieces


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Documents longer than ``capacity`` tokens are split into pieces of that length; only the first
    piece may be shorter. ``ids`` holds little-endian unsigned 32-bit integers. Null or empty text
    produces one piece containing only the end token. Rows with null or duplicate ids are kept, and
    other columns are ignored.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = vocabulary.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
        piece_idx = concat_ranges(0, counts)
        ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary(ids, lengths_to_offsets(lengths)),
        }
        return pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(texts, tokenize_and_split, schema, PORTION_BYTES)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both 0-based and without gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and ``offset`` columns
    are overwritten and all others are preserved. Duplicate pieces each get their own position, and
    empty input produces no rows. The data collected and broadcast is bounded by the capacity alone:
    one count per length, and placements for at most ``2 * capacity`` ranges of bins, each holding
    at most ``sqrt(2 * capacity)`` distinct lengths.
    """
    pieces = materialise(pieces, "pieces")
    length = F.col("length")
    valid_length = F.when(length.between(1, capacity), length).alias("length")
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    placements = [
        placement._asdict() for placement in best_fit_decreasing(counts, capacity)
    ]
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_literal_df(pieces.sparkSession, placements, schema)

    # Salt the low bits of the sort key so that a very common length can span many range partitions.
    rank_col = temp_column_name()
    placement_col = temp_column_name()
    salt = F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 32)
    sort_key = F.shiftleft(capacity - length.cast("long"), 32) + salt
    ranked, _ = with_prefix_sums(
        pieces, sort_key, {rank_col: F.lit(1)}, ["doc_id", "piece"]
    )

    placement = F.col(placement_col)
    index = F.col(rank_col) - placement["first_rank"]
    join_condition = (
        (length == placement["length"]) & (index >= 0) & (index < placement["pieces"])
    )
    position_columns = {
        "sequence_id": placement["first_bin"]
        + F.call_function("div", index, placement["per_bin"]),
        "offset": placement["offset"] + index % placement["per_bin"] * length,
    }
    joined = ranked.join(
        F.broadcast(plan.select(F.struct("*").alias(placement_col))), join_condition
    )
    return joined.withColumns(position_columns).drop(rank_col, placement_col)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
