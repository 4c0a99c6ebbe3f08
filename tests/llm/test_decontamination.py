"""Test alignment against a full-matrix reference and leak detection on synthetic benchmarks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.decontamination import (
    align,
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.made_up import make_df

ITEMS_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal_score = scores[row, column] + (
                2 if item_word == passage_word else -1
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


@settings(max_examples=300, deadline=None, database=None)
@given(item=WORDS, passage=WORDS)
def test_align_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark):
    item = generate_text(1, 40).split()
    template = generate_text(2, 15)
    benchmark = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, generate_text(3, 5)),
        (4, "One"),
    ]
    benchmark += [
        (5, None),
        (6, ""),
        *((n, f"{template} {generate_text(n, 20)}") for n in range(10, 40)),
    ]
    benchmark += [(item_id, generate_text(4, 40)) for item_id in range(50, 70)]
    reworded = ["other" if i % 5 == 4 else word for i, word in enumerate(item)]
    copies = {
        1: " ".join(item),
        2: ", ".join(item).upper(),
        3: " ".join(reworded),
        4: " ".join([*item[:10], "as", "it", "were", *item[10:20], *item[23:]]),
        5: " ".join(item[20:34]),
        6: generate_text(3, 5),
        7: f"{template} {generate_text(12, 20)} {generate_text(7, 500)} {' '.join(item[:30])}",
        **{
            8 + part: " ".join(generate_text(4, 40).split()[13 * part :][:13])
            for part in range(3)
        },
        None: " ".join(item),
        **dict.fromkeys(range(100, 160), " ".join(item)),
    }
    clean = {20: " ".join(item[:6]), 21: " ".join(sorted(item)), 22: template}
    seeded_texts = enumerate((copies | clean).items(), start=2000)
    rows = [
        (doc_id, f"{generate_text(seed, 300)} {text} {generate_text(3 * seed, 9)}")
        for seed, (doc_id, text) in seeded_texts
    ]
    rows += [rows[0], *make_edge_case_rows()]

    docs = make_documents_df(spark, rows, "score", "text_key", "gram")
    result = with_contamination(docs, make_df(spark, benchmark, ITEMS_SCHEMA)).collect()
    expected = [(row[0], row in rows[: len(copies)]) for row in rows]
    assert_same_rows([(row.doc_id, row.contaminated) for row in result], expected)

    flagged = {row.doc_id: row for row in result if row.contaminated}
    assert (flagged[2].similarity, flagged[2].word_start, flagged[2].word_end) == (
        1,
        300,
        340,
    )
    assert flagged[3].score == reference_alignment_score(item, reworded)
    assert (flagged[7].n_items, flagged[7].item_id, flagged[6].item_id) == (2, 12, None)


def test_detects_copy_with_every_third_word_edited(spark):
    item = generate_text(1, 42).split()
    edits = [
        ["other" if i % 3 == 2 else word for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 3 != 2],
        [word for i in range(0, 42, 2) for word in (*item[i : i + 2], "other")],
    ]
    rows = [
        (i, f"{generate_text(50 + i, 900)} {' '.join(words)}")
        for i, words in enumerate(edits)
    ]
    docs = make_documents_df(spark, [*rows, (9, generate_text(9, 5000))])
    # The long item widens every candidate passage; this must not affect the short item's matches.
    benchmark = make_df(
        spark, [(1, " ".join(item)), (2, generate_text(2, 3000))], ITEMS_SCHEMA
    )
    leaks = find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "score", "word_start"
    )
    expected = [
        (i, 1, reference_alignment_score(item, words), 900)
        for i, words in enumerate(edits)
    ]
    assert_same_rows(leaks.collect(), expected)


def test_duplicate_items_report_min_id_and_one_leak_per_id(spark):
    text, ids = generate_text(1, 30), range(7, 40)
    benchmark = make_df(
        spark, [(n, text.upper() if n % 2 else text) for n in [*ids, 8]], ITEMS_SCHEMA
    )
    docs = make_documents_df(spark, [(1, text), (2, generate_text(2, 30))])
    result = with_contamination(docs, benchmark).select("doc_id", "n_items", "item_id")
    assert_same_rows(result.collect(), [(1, len(ids), 7), (2, 0, None)])
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id")
    assert_same_rows(leaks.collect(), [(1, item_id) for item_id in ids])


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(1, 20))]), ([(1, "a b c")] * 2, [])],
    ids=["docs", "items"],
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    clean_docs = drop_contaminated(
        make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert clean_docs.select("doc_id", "text").collect() == rows


def test_detects_passage_shared_by_many_items(spark):
    passage = generate_text(1, 200).split()
    instruction = generate_text(2, 15)
    items = {
        n: f"{instruction} {' '.join(passage)} {generate_text(n, 6 + n % 5)}"
        for n in range(10, 40)
    }
    copies = {
        1: passage,
        2: ["other" if i % 3 == 2 else word for i, word in enumerate(passage)],
        3: items[17].split(),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in copies.items()} | {
        4: instruction
    }
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(50 + doc_id, 900)} {texts[doc_id]}")
            for doc_id in texts
        ],
    )
    leaks = find_leaks(docs, make_df(spark, list(items.items()), ITEMS_SCHEMA))
    leaks = leaks.select("doc_id", "item_id", "score", "word_start").collect()
    assert len(leaks) == 90
    expected = [
        (doc_id, n, reference_alignment_score(items[n].split(), copies[doc_id]), 900)
        for doc_id in copies
        for n in items
    ]
    assert_same_rows(leaks, expected)


def test_detects_variants_when_distinguishing_word_is_edited(spark):
    prefix = generate_text(1, 14)
    suffix = generate_text(2, 15)
    benchmark = make_df(
        spark, [(n, f"{prefix} {n} {suffix}") for n in range(30)], ITEMS_SCHEMA
    )
    texts = [
        f"{prefix} 99 {suffix}",
        f"{prefix} {suffix}",
        f"{prefix} 7 {suffix}",
        prefix,
    ]
    docs = make_documents_df(
        spark,
        [(i, f"{generate_text(50 + i, 900)} {text}") for i, text in enumerate(texts)],
    )
    result = with_contamination(docs, benchmark).select(
        "doc_id", "n_items", "item_id", "score"
    )
    expected = [(0, 30, 0, 57), (1, 30, 0, 57), (2, 30, 7, 60), (3, 0, None, None)]
    assert sorted(map(tuple, result.collect())) == expected


def test_detects_items_in_script_without_spaces(spark):
    # The question and the surrounding sentences are synthetic.
    item = "小明有五个苹果，他吃了两个以后还剩下几个？"
    texts = [
        f"今天的练习是{item}请写出答案",
        item.replace("两", "三"),
        "小明有一只猫，它喜欢晒太阳。",
    ]
    leaks = find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    leaks = leaks.select("doc_id", "score", "word_start").collect()
    assert sorted(map(tuple, leaks)) == [(0, 38, 6), (1, 35, 0)]


def single_edits(words):
    """Yield the text with one substitution, deletion or insertion at each word position."""
    for i, word in enumerate(words):
        for replacement in (["other"], [], ["other", word]):
            yield " ".join([*words[:i], *replacement, *words[i + 1 :]])


def test_short_item_matches_with_one_edit_but_not_two(spark):
    items = {size: generate_text(size, size).split() for size in range(3, 9)}
    copies = [
        (size, text) for size in range(5, 9) for text in single_edits(items[size])
    ]
    copies += [(size, " ".join(items[size])) for size in (3, 4)]
    clean = [
        " ".join([*items[size][:3], "other", *items[size][4:-1]])
        for size in range(5, 9)
    ]
    clean += [" ".join(items[size][:-1]) for size in (3, 4)]
    texts = [*(text for _, text in copies), *clean]
    docs = make_documents_df(
        spark,
        [(i, f"{generate_text(50 + i, 40)} {text}") for i, text in enumerate(texts)],
    )
    benchmark = make_df(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id").collect()
    assert len(leaks) == len(copies)
    assert_same_rows(leaks, [(i, size) for i, (size, _) in enumerate(copies)])


@pytest.mark.parametrize("repeats", [20, 20_000])
def test_detects_edited_items_with_frequent_words_at_any_corpus_size(spark, repeats):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in (5, 8, 9, 21)}
    copies = [
        (size, text) for size, words in items.items() for text in single_edits(words)
    ]
    copies += [(21, " ".join(items[21][i : i + 9])) for i in range(13)]
    frequent = [
        word
        for size, words in items.items()
        for word in words
        if word != words[size // 2]
    ]
    texts = [
        *(text for _, text in copies),
        *(f"{word} " * repeats for word in frequent),
    ]
    benchmark = make_df(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    leaks = find_leaks(make_documents_df(spark, list(enumerate(texts))), benchmark)
    leaks = leaks.select("doc_id", "item_id").collect()
    assert len(leaks) == len(copies)
    assert_same_rows(leaks, [(i, size) for i, (size, _) in enumerate(copies)])


def test_drops_all_documents_from_fully_contaminated_corpus(spark):
    item = generate_text(1, 42)
    edited = " ".join(
        "other" if i % 3 == 2 else word for i, word in enumerate(item.split())
    )
    docs = make_documents_df(spark, [(1, item), (2, edited)])
    assert not drop_contaminated(
        docs, make_df(spark, [(1, item)], ITEMS_SCHEMA)
    ).collect()
