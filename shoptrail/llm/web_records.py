"""Web archive record formats: legacy ARC versions 1 and 2, and WARC 1.1 (ISO 28500)."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

# ARC record header patterns by version. Old crawlers left spaces in URLs and content types.
_ARC_COMMON_FIELDS_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12,14}) (?P<content_type>.*)"
)
_ARC_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) "
    r"(?P<offset>\d+) (?P<filename>\S+)"
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(
        rf"{_ARC_COMMON_FIELDS_PATTERN} (?P<length>\d{{1,18}})\r?\n", re.ASCII
    ),
    2: re.compile(
        rf"{_ARC_COMMON_FIELDS_PATTERN} {_ARC_V2_FIELDS_PATTERN} (?P<length>\d{{1,18}})\r?\n",
        re.ASCII,
    ),
}
_FILE_HEADER = "filedesc://"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20


class ArchiveReader:
    """Byte reader for a plain or gzipped archive. Corrupt gzip data is treated as an early EOF."""

    def __init__(self, stream: BinaryIO):
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        self._stream = (
            gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
        )
        self.position = 0
        self.skipped_bytes = 0
        self.is_cut_off = False

    def _take(self, read: Callable[[int], bytes], size: int) -> bytes:
        try:
            data = b"" if self.is_cut_off else read(size)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            data, self.is_cut_off = b"", True
        self.position += len(data)
        return data

    def line(self) -> bytes:
        """Read the next line, including its terminator. Return empty bytes at EOF."""
        return self._take(self._stream.readline, _READ_BYTES)

    def block(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so an invalid length cannot over-allocate."""
        chunks = []
        while length > 0 and (
            chunk := self._take(self._stream.read1, min(length, _READ_BYTES))
        ):
            chunks.append(chunk)
            length -= len(chunk)
        self.is_cut_off |= length > 0
        return b"".join(chunks)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with its ``offset`` in the uncompressed file and its header ``fields``."""

    offset: int
    fields: dict[str, str]
    date: datetime
    block: bytes

    @property
    def is_file_header(self) -> bool:
        """Whether this is the version block at the start of a file."""
        return self.fields["url"].startswith(_FILE_HEADER)

    @property
    def is_http(self) -> bool:
        """Whether the block is an HTTP response with a status line."""
        return self.fields["url"].lower().startswith("http") and self.block.startswith(
            b"HTTP/"
        )

    @property
    def is_truncated(self) -> bool:
        """Whether the block is shorter than its declared length."""
        return len(self.block) < int(self.fields["length"])


def _parse_arc_header(
    line: bytes, version: int
) -> tuple[dict[str, str], datetime] | None:
    # Percent-encode bytes outside printable ASCII, regardless of their original encoding.
    text = re.sub(
        rb"[^ -~\r\n]|\r(?!\n)", lambda match: b"%%%02X" % match[0][0], line
    ).decode()
    if not (header := _ARC_HEADER_PATTERNS[version].fullmatch(text)):
        return None
    digits = header["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").replace(tzinfo=UTC)
    except ValueError:
        return None
    return header.groupdict(), date


def iter_arc_records(reader: ArchiveReader) -> Iterator[ArcRecord]:
    """Yield ARC records. Invalid header lines are skipped and counted in ``reader.skipped_bytes``.

    Each version block sets the format of subsequent headers, so concatenated files are supported.
    """
    version = 1
    while line := reader.line():
        offset = reader.position - len(line)
        version_line = b""
        if line.startswith(_FILE_HEADER.encode()):
            version_line = reader.line()
            version = 2 if version_line.startswith(b"2 ") else 1
        if header := _parse_arc_header(line, version):
            block = version_line + reader.block(
                int(header[0]["length"]) - len(version_line)
            )
            yield ArcRecord(offset, *header, block)
        elif line.strip():
            reader.skipped_bytes += len(line) + len(version_line)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the trailing blank line, and its payload."""
    head_end = (
        separator.end() if (separator := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def compute_digest(data: bytes) -> str:
    """Return the Base32 SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_warc_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding headers for the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def iter_warc_records(reader: ArchiveReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a WARC file, with lowercase header names."""
    while line := reader.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"no WARC record begins at byte {reader.position - len(line)}"
            )
        head = b"".join(iter(lambda: reader.line().lstrip(b"\r\n"), b"")).decode(
            errors="replace"
        )
        fields = (
            field.partition(":")
            for field in re.sub(r"\r?\n[ \t]+", " ", head).split("\n")
        )
        headers = {name.lower(): value.strip() for name, _, value in fields if name}
        yield headers, reader.block(int(headers.get("content-length", 0)))
    if reader.is_cut_off:
        raise ValueError(f"the archive breaks off at byte {reader.position}")
