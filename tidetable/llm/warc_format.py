"""WARC 1.1 records and the ``.warc.zst`` file format.

A file starts with a skippable Zstandard frame containing a compression dictionary. Each record is
stored in its own frame to allow random access, and the dictionary recovers the compression ratio
that small frames would otherwise lose.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 6

# Magic numbers for the skippable dictionary frame and for a regular Zstandard frame.
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_ZSTD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
# Dictionary training needs a minimum number of samples and does not benefit from long ones.
_MIN_SAMPLES = 8
_SAMPLE_BYTES = 64 << 10


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: Mapping[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return a header field's value by case-insensitive name, or None if it is missing."""
        if name in self.fields:
            return self.fields[name]
        return next(
            (v for k, v in self.fields.items() if k.lower() == name.lower()), None
        )

    @property
    def payload(self) -> bytes:
        """The content block, with HTTP headers stripped if it is an HTTP message."""
        is_http = (self.field("Content-Type") or "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block

    def to_bytes(self) -> bytes:
        """Serialize the record in uncompressed WARC format."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), self.block)


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used for WARC payloads."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def start_archive(file: BinaryIO, records: Sequence[bytes]) -> zstandard.ZstdCompressor:
    """Write a dictionary frame trained on ``records`` and return a compressor that uses it."""
    samples = [record[:_SAMPLE_BYTES] for record in records]
    samples *= -(-_MIN_SAMPLES // len(samples))
    dict_size = min(DICTIONARY_BYTES, max(sum(map(len, samples)) // 16, 1024))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=COMPRESSION_LEVEL
    )
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    file.write(
        _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed
    )
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary, write_checksum=True)


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Yield an archive's records, starting at the beginning or at the frame at ``offset``.

    Raises ``ValueError`` or ``zstandard.ZstdError`` if a record is corrupt.
    """
    dictionary = None
    if file.read(4) == _DICTIONARY_FRAME_MAGIC:
        dict_bytes = file.read(*struct.unpack("<I", file.read(4)))
        if dict_bytes.startswith(_ZSTD_FRAME_MAGIC):
            dict_bytes = zstandard.decompress(dict_bytes)
        dictionary = zstandard.ZstdCompressionDict(dict_bytes)
    else:
        file.seek(0)
    if offset is not None:
        file.seek(offset)
    dctx = zstandard.ZstdDecompressor(dictionary)
    stream = io.BufferedReader(
        dctx.stream_reader(file, read_across_frames=True, closefd=False)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        content_length = Record(fields, b"").field("Content-Length")
        block = stream.read(int(content_length or 0))
        if content_length is None or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"WARC record {fields.get('WARC-Record-ID')} is cut off")
        yield Record(fields, block)
