"""Read and write token id files in the public Zstandard seekable format.

- One independent frame per document holds its token ids as little-endian integers.
- The directory, a skippable frame, holds the token id width in bytes and the id of each document.
- The seek table, a skippable frame, holds each preceding frame's compressed size, decompressed size
  and checksum (the low 32 bits of XXH64), and ends with the frame count.

Any zstd tool can decompress a file to the raw token ids. Readers that use the seek table get random
access and decompress only the documents they need.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from quoteyard.llm.batches import TEXT_BATCH_BYTES, chunk_slices, sizes_to_offsets

# The format's magic numbers, and its flag for a seek table with checksums.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Append documents to a stream. The file is readable only after ``finish`` is called."""

    def __init__(self, stream: pa.NativeFile, bytes_per_token: int, level: int):
        self._stream = stream
        self._id_type = f"<u{bytes_per_token}"
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._directory = bytearray([bytes_per_token])
        self._entries = bytearray()

    def __len__(self) -> int:
        return len(self._entries) // _SEEK_ENTRY_DTYPE.itemsize

    def _write_frame(self, frame_bytes: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame_bytes)
        self._entries += struct.pack(
            "<III", len(frame_bytes), len(uncompressed), _checksum(uncompressed)
        )

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._directory += struct.pack("<q?", doc_id or 0, doc_id is None)

    def finish(self) -> None:
        # The directory ends with a checksum of its contents and the documents' seek table entries.
        self._directory += struct.pack(
            "<I", _checksum(bytes(self._directory + self._entries))
        )
        self._write_frame(
            _build_skippable_frame(_DIRECTORY_MAGIC, self._directory), b""
        )
        footer = _FOOTER.pack(len(self), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )


class FrameReader:
    """Load the metadata at the end of a file, then read documents by frame index.

    ``doc_ids`` holds the id of each document. ``bounds`` holds each document's starting token
    offset, followed by the total token count.
    """

    def __init__(self, file: pa.NativeFile):
        self._file, self._unread = file, file.size()
        n_frames, flags, magic = _FOOTER.unpack(self._from_end(_FOOTER.size))
        if magic != _FOOTER_MAGIC or flags != _CHECKSUM_FLAG or not n_frames:
            raise CorruptFileError("the file does not end with a seek table")
        entries = np.frombuffer(
            self._from_end(n_frames * _SEEK_ENTRY_DTYPE.itemsize), _SEEK_ENTRY_DTYPE
        )
        directory = self._from_end(int(entries["stored"][-1]) + _HEADER.size)
        directory = directory[_HEADER.size : -_HEADER.size]
        self._entries = entries[:-1]
        if (
            struct.pack("<I", _checksum(directory[:-4] + self._entries.tobytes()))
            != directory[-4:]
        ):
            raise CorruptFileError(
                "the directory or the seek table does not match its checksum"
            )
        self._id_type = np.dtype(f"<u{directory[0]}")
        self._offsets = sizes_to_offsets(self._entries["stored"])
        self._decompressor = zstandard.ZstdDecompressor()
        documents = np.frombuffer(directory[1:-4], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["id"].copy(), mask=documents["is_null"].copy()
        )
        self.bounds = sizes_to_offsets(self._entries["plain"]) // self._id_type.itemsize

    def _from_end(self, size: int) -> bytes:
        self._unread -= size
        if self._unread < 0:
            raise CorruptFileError("the file is shorter than its seek table says")
        return self._file.read_at(size, self._unread)

    def _plain(self, frame: int, compressed: bytes) -> bytes:
        _, size, checksum = self._entries[frame].item()
        try:
            if zstandard.frame_content_size(compressed) == size:
                decompressed = self._decompressor.decompress(compressed)
                if _checksum(decompressed) == checksum:
                    return decompressed
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        raise CorruptFileError(f"frame {frame} does not match its checksum")

    def read(self, frames: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(frame indices, token ids)`` in chunks. ``frames`` must be in ascending order.

        Adjacent frames are coalesced into a single read.
        """
        for chunk in chunk_slices(self._entries["plain"][frames], TEXT_BATCH_BYTES):
            chunk_frames, parts = frames[chunk], []
            for adjacent_frames in np.split(
                chunk_frames, np.flatnonzero(np.diff(chunk_frames) != 1) + 1
            ):
                offsets = self._offsets[
                    adjacent_frames[0] : adjacent_frames[-1] + 2
                ].tolist()
                base_offset = offsets[0]
                compressed = self._file.read_at(offsets[-1] - base_offset, base_offset)
                for frame, start, end in zip(
                    adjacent_frames.tolist(), offsets, offsets[1:]
                ):
                    parts.append(
                        self._plain(
                            frame, compressed[start - base_offset : end - base_offset]
                        )
                    )
            yield chunk_frames, np.frombuffer(b"".join(parts), self._id_type)
