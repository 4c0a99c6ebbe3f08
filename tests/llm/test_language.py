"""Test GRU gradients against finite differences and language detection on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.gru import GruNetwork
from kerbline.llm.language import fit_language_model, with_language, with_language_spans
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.made_up import make_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 3 + seed, lang), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    rows += [
        *rows[:3] * 100,
        (None, "no text"),
        ("123", "no letter"),
        ("unlabelled", None),
    ]
    return fit_language_model(
        make_df(spark, rows, LABELLED_SCHEMA), max_documents=100, steps=40
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = GruNetwork(
        *(5 * param.astype(float) for param in GruNetwork.untrained(3, 2, rng))
    )
    segments = rng.integers(2, size=(6, 4), dtype=np.uint8)
    labels = np.array([0, 2, 1, 2])
    weights = rng.random((6, 4))

    def loss():
        return -(
            np.log(network.probabilities(segments)[labels, :, np.arange(4)]) * weights.T
        ).sum()

    for param, grad in zip(network, network.gradient(segments, labels, weights)):
        for index in np.ndindex(tuple(min(size, 3) for size in param.shape)):
            base_loss = loss()
            param[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(grad[index], abs=1e-4)


def test_predicts_language_of_held_out_and_edge_case_texts(spark, model):
    langs = list(SYLLABLES) * 30
    rows = [
        (doc_id, generate_text(100 + doc_id, 3 + doc_id, lang))
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        *make_edge_case_rows(),
        (950, "12 + 3 = ?"),
        (951, f"{generate_text(1, 400)} {generate_text(2, 900, 'bb')}"),
    ]
    predictions = with_language(
        make_documents_df(spark, rows, "lang", "score"), model
    ).collect()
    actual = {row.doc_id: (row.lang_pred, row.score) for row in predictions}

    assert model.languages == tuple(SYLLABLES) and len(predictions) == len(rows)
    assert [actual[doc_id][0] for doc_id in range(len(langs))] == langs
    assert {actual[doc_id] for doc_id in (900, 901, 902, 950)} == {("und", 0)}
    assert (
        actual[905][0] == "aa"
        and actual[951][0] == "bb"
        and actual[951][1] < actual[905][1] <= 1
    )


def test_spans_label_every_byte_of_mixed_language_text(spark, model):
    first = generate_text(1, 50)
    second = generate_text(2, 50, "cc")
    rows = [(1, f"{first} {second}"), (2, None)]
    mixed_doc, null_doc = (
        with_language_spans(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    labels = [span.lang for span in mixed_doc.lang_spans for _ in range(span.length)]
    expected = ["aa"] * (len(first) + 1) + ["cc"] * len(second.encode())
    assert np.mean(np.array(labels) == expected) > 0.9 and null_doc.lang_spans == []


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = pa.array([generate_text(1, 7), None, generate_text(2, 30, "bb")])
    batched = model.pooled(texts)[2].as_py()
    unbatched = model.pooled(texts[2:])[0].as_py()
    assert batched == pytest.approx(unbatched, abs=1e-6)


def test_handles_empty_training_set_and_empty_input(spark, model):
    unfitted = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        with_language(make_documents_df(spark, [(1, "word")]), unfitted)
        .first()
        .lang_pred
        == "und"
    )
    assert with_language(make_documents_df(spark, []), model).isEmpty()
