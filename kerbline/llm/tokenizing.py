"""Tokenize text with a ``tokenizers`` file, caching each distinct word's token ids per worker."""

import os
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbline.llm.arrays import lengths_to_offsets, from_binary, to_binary

ID_TYPE = np.dtype("<u4")

# Larger batches have fewer distinct words per byte, and each distinct word costs one cache lookup.
PORTION_BYTES = 4 * 2**20

_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 32
_WORDS_PER_CALL = 256
_ENDS_A_WORD = np.isin(np.arange(256), list(b'\n!"#$%&()*+,.:;=?'))
_TRIAL_TEXT = "It's a  test, of\n\nwords: 12 345; ΟΔΟΣ 龘 é\u00a0 x \u0301y.z!  \tEnd?\n a \nf(x)=b*c.\nNew"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(self.end_id, _get_encoder(self.definition).largest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets.

        ``end_id`` is appended to each text. Null texts are treated as empty.
        """
        token_ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    """Splits texts at word boundaries and caches the token ids of each word.

    This is valid only for tokenizers that never merge across words. If a tokenizer fails a check
    on sample text, e.g. because it adds a start-of-input marker, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self.largest_id = max(self._tokenizer.get_vocab().values())

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reversed_words = reversed(_TRIAL_TEXT.split(" "))
        sample_text = " ".join(
            [_TRIAL_TEXT, *(token.content for token in added_tokens), *reversed_words]
        )
        token_ids, _ = self._encode_by_word(pa.array([sample_text]))
        self._by_word = [token_ids.tobytes()] == self._ids_of([sample_text])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            return self._encode_by_word(texts)
        encoded_texts = self._ids_of(texts.fill_null("").to_pylist())
        return from_binary(pa.array(encoded_texts, pa.large_binary()), ID_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        split_points = _find_split_points(data, text_offsets)
        words = to_binary(data, split_points).view(pa.string()).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, offsets = from_binary(
            pa.array(encoded_words, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return token_ids, offsets[np.searchsorted(split_points, text_offsets)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded_words = list(map(self._known.get, words))
        alpha_misses, other_misses = [], []
        for idx in [
            idx for idx, token_ids in enumerate(encoded_words) if token_ids is None
        ]:
            is_alpha_word = words[idx][0] == " " and words[idx][1:].isalpha()
            (alpha_misses if is_alpha_word else other_misses).append(idx)
        encoded_misses = self._ids_of_plain([words[idx] for idx in alpha_misses])
        encoded_misses += self._ids_of([words[idx] for idx in other_misses])
        for idx, token_ids in zip(alpha_misses + other_misses, encoded_misses):
            encoded_words[idx] = token_ids
            if len(words[idx]) <= _LONGEST_REMEMBERED:
                self._known[words[idx]] = token_ids
        if len(self._known) > _REMEMBERED_WORDS:
            # Frequent words are cached early, so evict the newest entries first.
            while len(self._known) > 0.8 * _REMEMBERED_WORDS:
                self._known.popitem()
        return encoded_words

    def _ids_of_plain(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed alphabetic words, concatenated for speed, then split by offset."""
        encoded_words = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            token_ids, ends = array("I", encoding.ids).tobytes(), [
                end for _, end in encoding.offsets
            ]
            split_points = np.searchsorted(
                ends, lengths_to_offsets([*map(len, batch)]), side="right"
            )
            encoded_words += (
                token_ids[lo:hi]
                for lo, hi in pairwise((split_points * ID_TYPE.itemsize).tolist())
            )
        return encoded_words

    def _ids_of(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _WordEncoder:
    return _WordEncoder(definition)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits before a space adjacent to visible ASCII, at the end of a word, after a single newline,
    and at text boundaries.
    """
    is_visible = (data > 32) & (data < 127)
    is_space = data == 32
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & _ENDS_A_WORD.take(data[1:])
    )
    is_split[:-2] |= is_space[:-1] & is_visible[1:]
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
