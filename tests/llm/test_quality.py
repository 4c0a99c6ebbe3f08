"""Test the quality ranker on held-out documents. The corrupted texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import quality
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.made_up import make_df

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 30),
)


def make_document_text(doc_id):
    text = generate_text(doc_id, 20 + doc_id % 90, "aa" if doc_id % 5 else "cc")
    return text if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3](text)


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
KNOWN_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    preference_diffs = np.where(first_preferred[:, None], feature_diffs, -feature_diffs)
    assert quality.minimise_pairwise_loss(preference_diffs, 1e-9) == pytest.approx(
        true_weights, abs=0.1
    )


def test_features_are_independent_of_batching():
    texts = pa.array(
        [text for _, text in make_edge_case_rows() + ROWS[:9]], pa.string()
    )
    unbatched_features = [
        quality.extract_text_features(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert np.array_equal(quality.extract_text_features(texts), unbatched_features)
    assert np.isfinite(unbatched_features).all() and not unbatched_features[0].any()


def test_classifies_unlabelled_documents(spark):
    labels_df = make_df(
        spark,
        [*KNOWN_LABELS, KNOWN_LABELS[0], (None, 0), (130, None), (5000, 0)],
        LABELS_SCHEMA,
    )
    docs_df = make_documents_df(
        spark, ROWS + make_edge_case_rows(), "strength", "quality", "score"
    )
    quality_filter = quality.fit_quality_filter(docs_df, labels_df)
    scores = quality_filter.scores(pass_mark=0.3).collect()
    assert len(scores) == docs_df.count()
    assert all(0 <= row.score <= 1 and (row.score >= 0.3) == row.kept for row in scores)
    assert all(
        row.kept == (row.doc_id % 4 > 0) for row in scores if row.doc_id in range(400)
    )

    filtered_df = quality_filter.apply(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id").collect(), [row[:1] for row in scores if row.kept]
    )


def test_rejects_requested_fraction_of_documents(spark):
    quality_filter = quality.fit_quality_filter(
        make_documents_df(spark, ROWS),
        make_df(spark, KNOWN_LABELS, LABELS_SCHEMA),
        0.601,
    )
    assert quality_filter.scores().filter("NOT kept").count() == 240


@pytest.mark.parametrize(
    "rows", [ROWS[:9], []], ids=["one kind of label", "no documents"]
)
def test_keeps_all_documents_without_preference_pairs(spark, rows):
    quality_filter = quality.fit_quality_filter(
        make_documents_df(spark, rows), make_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert quality_filter.scores().select("score", "kept").collect() == [
        (0.5, True)
    ] * len(rows)
