"""Test word spans and window hashes against pure-Python word splitting."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.runtime import iter_text_slices
from kerbline.llm.words import WordSpans
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\0", "abcdefgh", " ", " ", "\n", "\x0b", "\x1c"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


def decode_words(spans: WordSpans) -> list[str]:
    return [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS, width=st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    spans = WordSpans.between_spaces(pa.array(["sliced off", *texts], pa.string())[1:])
    words_per_text = [split_words(text) for text in texts]
    assert decode_words(spans) == [word for words in words_per_text for word in words]
    assert spans.counts.tolist() == [len(words) for words in words_per_text]

    windows = [
        tuple(words[i : i + width])
        for words in words_per_text
        for i in range(len(words) - width + 1)
    ]
    hashes = spans.window_hashes(spans.window_starts(width), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_normalised_words_ignore_case_and_punctuation():
    spans = WordSpans.normalised(pa.array(["«ÉTÉ», it’s\u00a0No.5", None]))
    assert decode_words(spans) == ["été", "it", "s", "no", "5"]


def test_scripts_without_spaces_are_split_per_character():
    spans = WordSpans.normalised(
        pa.array(["有12个，GPU吗？", "コピーOK・です", "ที่นี่", "한국어 да"])
    )
    assert (
        decode_words(spans)
        == "有 12 个 gpu 吗 コ ピ ー ok で す ที่ นี่ 한국어 да".split()
    )


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 500, None, "b" * 5000, "", "c" * 900, "d" * 900])
    assert list(iter_text_slices(texts, 1000)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert not list(iter_text_slices(texts[:0]))
