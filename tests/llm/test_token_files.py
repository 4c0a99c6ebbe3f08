"""Test token IDs against the reference tokenizer, and round-trip them through token files.

The corrupt files are created deliberately by the tests.
"""

import io
import json
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import tokenizing
from kerbline.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    make_documents_df,
    null_last,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aZ1.,!$'é \n\t\u00a0\u2003\u0301\x1c\x85Σİ",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    max_size=4,
)

load = cache(Vocabulary.load)
get_cached_tokenizer = cache(Tokenizer.from_str)


def reference_token_ids(vocabulary, text):
    encoded = get_cached_tokenizer(vocabulary.definition).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, vocabulary.end_id]


def assert_encodes_as_whole_texts(vocabulary, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [reference_token_ids(vocabulary, text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_encodes_as_whole_texts(load(name, 2), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(words=st.lists(st.text(st.characters(categories=["L"]), min_size=1), max_size=8))
def test_unicode_words_encode_correctly_when_reordered(name, words):
    texts = [" x ".join(ordered_words) for ordered_words in (words, words[::-1])]
    assert_encodes_as_whole_texts(load(name, 2), texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    for seed in (1, 2, 1):
        assert_encodes_as_whole_texts(
            load("word_bpe_49k.json", 2), [generate_text(seed, 100)]
        )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(load("byte_bpe_50k.json", 2).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_encodes_as_whole_texts(
        Vocabulary(json.dumps(definition), 2), ["one, two.", None]
    )


def make_small_token_file(id_bytes=2):
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes)
    for doc_id, token_ids in ((0, [7, 8, 9]), (None, [256**id_bytes - 1])):
        writer.add(doc_id, np.array(token_ids, "<u4"))
    writer.finish()
    return bytearray(stream.getvalue())


def open_frame_reader(content):
    return FrameReader(io.BytesIO(content), len(content))


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_standard_zstd_reader_decompresses_token_file(id_bytes):
    content = make_small_token_file(id_bytes)
    token_ids = [7, 8, 9, 256**id_bytes - 1]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == token_ids
    reader = open_frame_reader(content)
    assert (reader.doc_ids, reader.ids(1).tolist()) == ([0, None], token_ids[3:])


def test_corruption_is_detected_and_other_frames_remain_readable():
    content = make_small_token_file()
    content[content.index(b"\x07\x00\x08")] ^= 1
    assert open_frame_reader(content).ids(1).tolist() == [65535]
    with pytest.raises(CorruptFileError, match="checksum"):
        open_frame_reader(content).ids(0)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            open_frame_reader(truncated)


def test_round_trip_preserves_order_and_supports_random_access(spark, tmp_path):
    vocabulary = load("word_bpe_49k.json", 2)
    output_uri = f"file://{tmp_path}"
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(120)
    ] + make_edge_case_rows()
    write_token_files(
        make_documents_df(spark, rows, "start", "file"),
        output_uri,
        vocabulary,
        file_tokens=999,
    )
    (tmp_path / "frames" / "left-by-a-lost-task.zst").write_bytes(b"half a file")

    stored_rows = sorted(
        read_token_files(spark, output_uri).collect(), key=lambda row: row.start
    )
    actual = [
        (null_last(row.doc_id), np.frombuffer(row.ids, "<u4").tolist())
        for row in stored_rows
    ]
    expected = sorted(
        (null_last(doc_id), reference_token_ids(vocabulary, text))
        for doc_id, text in rows
    )
    assert sorted(actual) == expected
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    end_offsets = accumulate(len(token_ids) for _, token_ids in actual)
    assert [row.start + row.n_tokens for row in stored_rows] == list(end_offsets)

    max(tmp_path.glob("frames/tokens-*")).write_bytes(b"not opened for other documents")
    selected_rows = (
        read_token_files(spark, output_uri, [3, 77, 500]).orderBy("start").collect()
    )
    assert selected_rows == [row for row in stored_rows if row.doc_id in (3, 77)]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), output_uri, vocabulary)


def test_empty_input_round_trips_to_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), load("word_bpe_49k.json", 2)
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
