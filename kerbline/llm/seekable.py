"""The token file format: one Zstandard frame per document, and a seek table at the end.

It follows the public Zstandard seekable format, so any Zstandard tool can decompress a file into
the raw stream of token ids. All numbers are little-endian.

    frames      one per document, each compressed independently
    id frame    skippable: bytes per token id (1 byte), then each document's id and null flag
    seek table  skippable: each frame's compressed size, decompressed size and checksum; then the
                footer
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from kerbline.llm.arrays import lengths_to_offsets

# Seekable format magic numbers and checksum flag. The id frame uses an unassigned skippable magic.
_ID_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("id", "<i8"), ("null", "?")])


class CorruptFileError(OSError):
    """Raised when a token file is truncated or does not match its seek table."""


class FrameWriter:
    """Appends documents to a stream. The file is complete only after ``finish``."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        documents = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT
        )
        id_payload = bytes([self._id_bytes]) + documents.tobytes()
        self._write_frame(_pack_skippable_frame(_ID_FRAME_MAGIC, id_payload), b"")
        seek_table = np.array(self._entries, _ENTRY).tobytes()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Loads the seek table and id frame from the end of a file, then reads frames on demand.

    ``doc_ids`` lists the documents in frame order, and ``token_bounds`` holds their token offsets
    in the decompressed stream.
    """

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        num_frames, _, magic = _FOOTER.unpack(
            self._read(size - _FOOTER.size, _FOOTER.size)
        )
        if magic != _FOOTER_MAGIC:
            raise CorruptFileError("the file does not end in a seek table")
        table_size = num_frames * _ENTRY.itemsize
        table_start = size - _FOOTER.size - table_size
        self._entries = np.frombuffer(self._read(table_start, table_size), _ENTRY)
        self._offsets = lengths_to_offsets(self._entries["stored"]).tolist()
        if not num_frames or self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError("the seek table does not add up to the file's size")

        id_payload = self._frame(num_frames - 1)[_SKIPPABLE_HEADER.size :]
        self._id_bytes = id_payload[0]
        documents = np.frombuffer(id_payload[1:], _DOCUMENT)
        self.doc_ids = [
            None if is_null else doc_id for doc_id, is_null in documents.tolist()
        ]
        self.token_bounds = (
            lengths_to_offsets(self._entries["plain"][:-1]) // self._id_bytes
        )

    def ids(self, frame: int) -> np.ndarray:
        """Return one document's token ids, verified against the frame's checksum."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be unpacked") from error
        if _checksum(uncompressed) != self._entries["checksum"][frame]:
            raise CorruptFileError(f"frame {frame} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, frame: int) -> bytes:
        return self._read(
            self._offsets[frame], self._offsets[frame + 1] - self._offsets[frame]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
