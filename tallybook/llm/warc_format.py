"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed WARC record. `fields` is keyed by lowercase header name."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) for each record. Raise an error if the archive is corrupt."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse_record(b"".join(chunks), offset)
        offset += length


def _parse_record(record: bytes, offset: int) -> Record:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"The gzip member at offset {offset} is not exactly one WARC record."
        )
    return Record(fields, body[:length])
