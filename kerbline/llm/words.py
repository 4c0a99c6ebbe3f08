"""Vectorised tokenisation of text batches, with word and n-gram hashing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import lengths_to_offsets, from_binary, concat_ranges

# SplitMix64 constants: the increment and the two multipliers of its mixing function.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_LETTER_OR_DIGIT = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Non-ASCII whitespace and punctuation: the Latin-1, general, ideographic and full-width blocks,
# plus the sentence delimiters of other scripts written without spaces.
_WIDE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{30A0}\x{30FB}\x{FE10}-\x{FE1F}"
    r"\x{FE30}-\x{FE6F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}"
    r"\x{E4F}\x{E5A}\x{E5B}\x{F04}-\x{F14}\x{104A}\x{104B}\x{17D4}-\x{17D6}\x{17D8}-\x{17DA}]"
)

# One character of an unspaced script, or the Japanese long vowel mark, plus any combining marks.
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Javanese}\p{Balinese}\x{30FC}\x{FF70}]\p{M}*"
)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts, which are concatenated in ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Tokenise on ASCII whitespace without normalising. A null text has no words."""
        data, offsets = from_binary(texts)
        return cls._find(data, offsets, (data != 32) & ((data < 9) | (data > 13)))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenise into lowercase alphanumeric words, ignoring punctuation and case.

        In scripts written without spaces, each character is treated as a word.
        """
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
        )
        data, offsets = from_binary(
            pc.replace_substring_regex(cleaned, _UNSPACED_CHARACTER, r" \0 ")
        )
        return cls._find(data, offsets, _LETTER_OR_DIGIT.take(data))

    @classmethod
    def _find(cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Self:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
        return cls(data, offsets, starts, inclusive_ends + 1)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix_hash(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * _HASH_INCREMENT

        long_word_idx = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        chunk_hashes = _mix_hash(
            _mix_hash(tail_chunks) + chunk_offsets.astype(np.uint64) * _HASH_INCREMENT
        )
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
        )
        return _mix_hash(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(
        self, starts: np.ndarray, width: int, variant: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each start. Variants 0 and 1 are independent."""
        return self.spaced_hashes(starts, range(width), variant)

    def spaced_hashes(
        self, starts: np.ndarray, word_offsets: Sequence[int], variant: int = 0
    ) -> np.ndarray:
        """Hash the skip-gram formed by the words at ascending ``word_offsets`` from each start."""
        num_windows = max(len(self.hashes) - word_offsets[-1], 0)
        combined = self.hashes[word_offsets[0] :][:num_windows].copy()
        for offset in word_offsets[1:]:
            combined *= _MIX_MULTIPLIERS[variant]
            combined += self.hashes[offset : offset + num_windows]
        return _mix_hash(combined[starts])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = values ^ (values >> shift)
        values *= multiplier
    return values ^ (values >> 31)
