"""WARC record serialization and the Zstandard container (IIPC, "Zstandard Compression for WARC Files 1.0").

An archive may start with a skippable frame containing a compression dictionary. Each record is then stored in
its own frame, which allows random access by offset. This module provides the per-file I/O for `warc`.
"""

import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from math import inf
from struct import pack
from typing import BinaryIO, NamedTuple

import zstandard

_DICTIONARY_FRAME = pack("<I", 0x184D2A5D)
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 1 << 16
_TRAINING_BYTES = 1 << 20
_SEARCH_BYTES = 1 << 16
# Maximum size of a single Spark column value.
_MAX_RECORD_BYTES = (1 << 31) - 16


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """The parsed frame at `offset`: either `headers` (keyed by lowercase name) and `payload`, or an `error`."""

    offset: int
    length: int
    headers: dict[str, str] | None
    payload: bytes | None
    error: str | None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{b32encode(digest).decode()}"


def serialize(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> None:
    """Write a compression dictionary trained on the first records (if there are enough), then one frame per record."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, sample_bytes // 10), samples, k=512, d=8, f=16
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            _DICTIONARY_FRAME + pack("<I", len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(samples, records):
        stream.write(compressor.compress(record))


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"{header_name} does not match")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into headers and payload, validating the version, mandatory headers, length and digests."""
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if version not in _VERSIONS:
        raise CorruptRecordError("no WARC version line")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptRecordError("malformed header line")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptRecordError(f"missing {', '.join(missing)}")
    block = rest[: -len(_BLANK_LINE)]
    if not rest.endswith(_BLANK_LINE) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptRecordError("content-length does not match")
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise CorruptRecordError("the file ends inside a frame")
    return content


def _read_frame(stream: BinaryIO) -> bytes:
    """Read a full frame by walking its block headers (RFC 8878). The magic number must already have been consumed."""
    prefix = zstandard.FRAME_HEADER + _read_exactly(stream, 1)
    parts = [
        prefix,
        _read_exactly(stream, zstandard.frame_header_size(prefix) - len(prefix)),
    ]
    is_last_block = False
    while not is_last_block:
        parts.append(_read_exactly(stream, 3))
        header = int.from_bytes(parts[-1], "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        parts.append(_read_exactly(stream, 1 if is_rle_block else header >> 3))
    has_checksum = prefix[-1] & 4
    return b"".join([*parts, _read_exactly(stream, 4 if has_checksum else 0)])


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    chunks, size = [], 0
    for chunk in decompressor.read_to_iter(frame):
        chunks.append(chunk)
        if (size := size + len(chunk)) > _MAX_RECORD_BYTES:
            raise CorruptRecordError("the record is larger than a column can hold")
    return b"".join(chunks)


def _read_skippable_frame(stream: BinaryIO) -> bytes:
    return _read_exactly(stream, int.from_bytes(_read_exactly(stream, 4), "little"))


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = _decompress(zstandard.ZstdDecompressor(), dict_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _seek_next_frame(stream: BinaryIO, position: int) -> None:
    while True:
        stream.seek(position)
        chunk = stream.read(_SEARCH_BYTES)
        if (magic_index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(position + magic_index)
        if magic_index >= 0 or len(chunk) < _SEARCH_BYTES:
            return
        position += _SEARCH_BYTES - len(zstandard.FRAME_HEADER)


def read_archive(
    stream: BinaryIO, start: int = 0, stop: float = inf
) -> Iterator[Record]:
    """Yield records from byte offset `start` through the last frame that begins before `stop`.

    A corrupt byte range yields an error record, and reading resumes at the next frame. A corrupt
    dictionary is reported only when `start` is 0.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = start
    stream.seek(0)
    if start and stream.read(4) == _DICTIONARY_FRAME:
        with suppress(CorruptRecordError, zstandard.ZstdError):
            decompressor = _build_decompressor(_read_skippable_frame(stream))
    stream.seek(start)
    while offset < stop and (magic := stream.read(4)):
        record = None
        try:
            if magic == zstandard.FRAME_HEADER:
                record = _decompress(decompressor, _read_frame(stream))
                yield Record(
                    offset, stream.tell() - offset, *parse_record(record), None
                )
            elif magic[1:] == _DICTIONARY_FRAME[1:] and magic[0] >> 4 == 5:
                frame_data = _read_skippable_frame(stream)
                if magic == _DICTIONARY_FRAME and offset == 0:
                    decompressor = _build_decompressor(frame_data)
            else:
                raise CorruptRecordError("not a Zstandard frame")
        except (CorruptRecordError, zstandard.ZstdError) as error:
            if record is None:
                _seek_next_frame(stream, offset + 1)
            yield Record(offset, stream.tell() - offset, None, None, str(error))
        offset = stream.tell()
