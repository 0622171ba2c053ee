"""Serialization of WARC 1.1 records in the Zstandard container format specified by the IIPC.

A file starts with a skippable frame containing a dictionary. Each record is compressed with that
dictionary into a separate frame, which allows random access by offset.
"""

import struct
from collections.abc import Iterator, Mapping
from io import BufferedReader
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
MIN_TRAINING_RECORDS = 16
VERSION_LINE = b"WARC/1.1\r\n"
END_OF_RECORD = b"\r\n\r\n"


class DamagedArchive(ValueError):
    """Raised when an archive is corrupt, malformed or truncated."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, adding a ``Content-Length`` header for its block."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return b"".join((VERSION_LINE, header, block, END_OF_RECORD))


def train_dictionary(
    records: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary of at most ``max_bytes``.

    The size is also capped at a tenth of the training data or 1 KiB, whichever is larger. The
    trainer needs several samples, so the records are repeated if there are too few.
    """
    max_bytes = min(max_bytes, max(sum(map(len, records)) // 10, 1024))
    samples = records * -(-MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0, level=level
    )


class ArchiveWriter:
    """Writes the dictionary frame followed by records. ``size`` tracks the bytes written."""

    def __init__(
        self, stream: BinaryIO, dictionary: zstandard.ZstdCompressionDict, level: int
    ) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        )
        dict_data = dictionary.as_bytes()
        self.size = stream.write(
            struct.pack("<II", DICTIONARY_MAGIC, len(dict_data)) + dict_data
        )

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        offset = self.size
        length = self._stream.write(self._compressor.compress(record))
        self.size += length
        return offset, length


class ArchiveReader:
    """Reads a seekable archive, whose dictionary may be uncompressed, compressed or absent."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._first_frame = 0
        dictionary = None
        magic, size = struct.unpack("<II", stream.read(8).ljust(8, b"\0"))
        if magic == DICTIONARY_MAGIC:
            dict_data = stream.read(size)
            self._first_frame = stream.tell()
            if dict_data.startswith(zstandard.FRAME_HEADER):
                dict_data = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
                )
            dictionary = zstandard.ZstdCompressionDict(dict_data)
        self._decompressor = zstandard.ZstdDecompressor(dictionary)

    def records(self, offset: int | None = None) -> Iterator[Record]:
        """Yield records starting from the frame at ``offset``, or from the beginning by default."""
        self._stream.seek(self._first_frame if offset is None else offset)
        reader = BufferedReader(
            self._decompressor.stream_reader(
                self._stream, read_across_frames=True, closefd=False
            )
        )
        try:
            while version_line := reader.readline():
                yield _read_record(version_line, reader)
        except zstandard.ZstdError as error:
            raise DamagedArchive(str(error)) from error


def _read_record(version_line: bytes, reader: BinaryIO) -> Record:
    fields = {}
    while line := reader.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    if (
        not version_line.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise DamagedArchive("a record lacks its version or its length")
    block = reader.read(int(fields["content-length"]))
    if reader.read(len(END_OF_RECORD)) != END_OF_RECORD:
        raise DamagedArchive("a record is cut off")
    return Record(fields, block)
