"""Test substring deduplication against a reference that tracks every previously seen window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm.substrings import remove_duplicate_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    null_last,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_deduplicate_substrings(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_seen = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda row: null_last(row[0])):
        removed_indices = set()
        for i in range(len(words) - window + 1):
            first_doc_key = first_seen.setdefault(
                tuple(words[i : i + window]), null_last(doc_id)
            )
            if first_doc_key < null_last(doc_id):
                removed_indices.update(range(i, i + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def make_duplicate_passage_rows():
    """Build rows containing random slices of one passage, plus rows with a two-word vocabulary."""
    rng = random.Random(5)
    passage = generate_text(0, 60).split()
    rows = []
    for doc_id in rng.sample(range(300), 300):
        start = rng.randrange(40)
        excerpt = " ".join(passage[start : start + rng.randint(5, 20)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1, doc_id % 9)} {excerpt}\n{generate_text(1000 + doc_id, 3)}",
            )
        )
    return rows + [
        (doc_id, " ".join(rng.choices("ab", k=45))) for doc_id in range(300, 380)
    ]


@pytest.mark.parametrize(
    ("window", "slab_bytes"), [(13, 2**22), (13, 2**14), (4, 2**16), (1, 2**16)]
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, slab_bytes):
    rows = make_duplicate_passage_rows() + make_edge_case_rows()
    docs_df = make_documents_df(spark, rows, "slab", "id", "row", "n_words")
    deduplicated = remove_duplicate_substrings(docs_df, window, slab_bytes).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduplicated
    ]
    assert_same_rows(actual, reference_deduplicate_substrings(rows, window))
    assert {(row.slab, row.id, row.row, row["a.b"]) for row in deduplicated} == {
        ("given",) * 4
    }
    assert {(row.doc_id, row.text) for row in deduplicated if not row.n_removed} <= set(
        rows
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(600)] + 300 * [
        (None, generate_text(7, 30))
    ]
    deduplicated = remove_duplicate_substrings(
        make_documents_df(spark, rows, "number"), slab_bytes=2**12
    )
    deduplicated = deduplicated.withColumn("task", F.spark_partition_id()).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in deduplicated
    ]
    assert_same_rows(actual, reference_deduplicate_substrings(rows, 13))
    assert (
        max(Counter(row.task for row in deduplicated if row.doc_id is None).values())
        < 100
    )


def test_reports_maximal_repeats_and_preserves_remaining_whitespace(spark):
    long_passage = generate_text(1, 55)
    short_passage = generate_text(2, 13)
    rows = [
        (1, f"a b c {long_passage} d"),
        (2, f"{short_passage} {short_passage}"),
        (3, f"Title\n\n{long_passage}  middle\t{short_passage}\n"),
    ]
    doc1, doc2, doc3 = (
        remove_duplicate_substrings(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert doc1.repeats == doc2.repeats == []
    assert (doc3.text, doc3.repeats) == ("Title\n\nmiddle\t", [(1, 55, 1), (57, 13, 2)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["none", "blank"])
def test_corpus_without_words_is_unchanged(spark, rows):
    actual = (
        remove_duplicate_substrings(make_documents_df(spark, rows))
        .select("doc_id", "text", "n_words")
        .collect()
    )
    assert_same_rows(actual, [(*row, 0) for row in rows])
