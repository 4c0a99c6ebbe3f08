"""Test sequence packing against reference best-fit decreasing and with a token round trip."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from kerbline.llm.queries import load_packing_vocabulary
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def reference_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(max_examples=300, deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 33))
def test_histogram_packing_matches_per_item_reference(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    loads, rank = defaultdict(int), 0
    for placement in best_fit_decreasing(Counter(lengths), capacity):
        assert placement.first_rank == rank
        for piece_index in range(placement.pieces):
            bin_offset, slot = divmod(piece_index, placement.per_bin)
            bin_id = placement.first_bin + bin_offset
            assert loads[bin_id] == placement.offset + slot * placement.length
            loads[bin_id] += placement.length
        rank += placement.pieces
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_bin_loads(lengths, capacity)


def test_packs_each_token_once_and_splits_only_long_documents(spark):
    capacity = 256
    vocabulary = load_packing_vocabulary()
    rows = [
        (doc_id, generate_text(doc_id % 100, doc_id % 100)) for doc_id in range(300)
    ] + make_edge_case_rows()
    rows += [(400, " a" * (capacity - 1)), (401, " a" * capacity)]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1

    pieces = split_into_pieces(
        make_documents_df(spark, rows, "length", "ids"), vocabulary, capacity
    )
    assignments = assign_pieces_to_sequences(
        pieces.withColumn("offset", F.lit("given")), capacity
    )
    sequences = dict(
        assemble_sequences(assignments).select("sequence_id", "ids").collect()
    )
    actual = Counter()
    for row in assignments.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
    assert actual == expected
    lengths = [len(ids) for *_, ids in expected.elements()]
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_bin_loads(
        lengths, capacity
    )


def test_empty_input_returns_no_pieces(spark):
    assert assign_pieces_to_sequences(
        split_into_pieces(make_documents_df(spark, []), load_packing_vocabulary())
    ).isEmpty()


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_pieces_to_sequences(
            spark.sql("SELECT 1 doc_id, 0 piece, 9 length"), capacity=8
        )
