"""Read and write pages as Zstandard-compressed WARC archives.

Each task streams its own files one record at a time, on any file system that PyArrow supports:
local or mounted directories, HDFS, S3 and GCS. Pages are shuffled only if there are very many duplicate payloads.
Oversized archives are split on frame boundaries so that multiple tasks can read them in parallel.
"""

import io
import uuid
from collections import deque
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matchmart.llm.batches import SLICE_BYTES, SLICE_ROWS, encode_utf8
from matchmart.llm.warc_format import (
    CorruptRecordError,
    format_sha1_digest,
    read_archive,
    serialize,
    write_archive,
)
from matchmart.operators.skew import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    spread,
)
from matchmart.runtime import materialize_as_table
from matchmart.sinks.folders import qualify_path

MIN_REVISIT_BYTES = 1000
PAGE_ID_HEADER = "page-id"
# Twice the conventional archive size, so that typical archives are read only once.
SPLIT_BYTES = 2 << 30

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_MAX_PROBE_OFFSETS = 4096
_RECORD_TYPE = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _resolve_uri(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style URI to a file system and a path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the rows to write, setting `refers_to` where the payload is stored in another page's record."""
    records = pages.select(
        "page_id", F.col("url").cast("string"), encode_utf8("html").alias("payload")
    )
    records = records.withColumn("digest", F.unhex(F.sha1("payload")))
    records = records.withColumn(
        "record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    dedup_candidates = records.where(F.length("payload") >= min_revisit_bytes)
    latest_by_digest = dedup_candidates.groupBy("digest").agg(
        F.max(F.struct("page_id", "record_id")).alias("original"),
        F.count("*").alias("n"),
    )
    duplicate_digests = materialize_as_table(
        latest_by_digest.where(F.col("n") > 1).drop("n")
    )
    records = records.join(
        broadcast_if_small(duplicate_digests, duplicate_digests.count()),
        "digest",
        "left",
    )
    is_duplicate = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return records.withColumn(
        "refers_to", F.when(is_duplicate, F.col("original.record_id"))
    ).drop("original")


def _serialize_page(page: dict, date: str) -> bytes:
    record_urn, original_urn = (
        hex_id and f"urn:uuid:{uuid.UUID(hex_id, version=3)}"
        for hex_id in (page["record_id"], page["refers_to"])
    )
    headers = {
        "WARC-Type": "revisit" if original_urn else "response",
        "WARC-Record-ID": f"<{record_urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or record_urn, safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "WARC-Refers-To": original_urn and f"<{original_urn}>",
        "WARC-Profile": original_urn and _REVISIT_PROFILE,
        PAGE_ID_HEADER.title(): page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if original_urn else page["payload"]),
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to `folder`, which must not already exist.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest page id becomes a response
    record and the others become revisit records that refer to it. Rows tied on that id are all responses.
    Null HTML is written as an empty payload, a null id sorts lowest, and a null URL is replaced by the record id.
    Pages are never truncated, other columns are ignored, and empty input produces an empty folder.

    Each archive is written to a temporary file and renamed when complete, so task retries create no duplicates.
    """
    folder = qualify_path(pages.sparkSession, folder)
    fs, root = _resolve_uri(folder)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(folder)
    fs.create_dir(root)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, SLICE_ROWS)
            for batch in batches
            for start in range(0, len(batch), SLICE_ROWS)
        )
        records = (
            _serialize_page(page, date) for rows in slices for page in rows.to_pylist()
        )
        if first_record := next(records, None):
            task_fs, _ = _resolve_uri(folder)
            temp_path = f"{root}/.{uuid.uuid4().hex}.open"
            path = f"{root}/part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
            with task_fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                write_archive(stream, chain([first_record], records))
            task_fs.move(temp_path, path)
            yield pa.record_batch({"path": [path]})

    written_paths = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()


def _open(path: str) -> io.BufferedReader:
    fs, fs_path = _resolve_uri(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


def _probe_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Speculatively read each split from its first byte, adding the first record `offsets` and the end offset `ends`."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(split["path"]) as stream:
            records = read_archive(stream, split["start"], split["stop"])
            offsets = [record.offset for record in islice(records, _MAX_PROBE_OFFSETS)]
            deque(records, maxlen=0)
            yield pa.RecordBatch.from_pylist(
                [{**split, "offsets": [*offsets, stream.tell()], "ends": stream.tell()}]
            )


def _plan_frame_aligned_splits(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Return byte ranges (`path`, `start`, `stop`) that together yield the same records as a sequential read.

    Payload bytes can look like a frame, so scanning alone cannot find a split boundary. However, once a split's
    probe hits the offset where the previous split ended, it is frame-aligned and its own end offset is a valid
    boundary. From the first split that fails this check, the rest of the file is read as a single range.
    """
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = archives.select("path", "length", starts).withColumn(
        "stop", F.col("start") + split_bytes
    )
    schema = "path string, length bigint, start bigint, stop bigint, offsets array<bigint>, ends bigint"
    file_window = Window.partitionBy("path").orderBy("start")
    probes = spread(splits, "path", "start").mapInArrow(_probe_splits, schema)
    probes = probes.withColumn("cut", F.lag("ends", default=0).over(file_window))
    is_misaligned = (F.col("start") != F.col("cut")) & ~F.array_contains(
        "offsets", F.col("cut")
    )
    prior_misaligned_count = F.count_if(is_misaligned).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    verified_splits = probes.withColumn("strays_before", prior_misaligned_count).where(
        F.col("strays_before") == 0
    )
    ranges = verified_splits.select(
        "path", "cut", F.coalesce(F.lead("cut").over(file_window), "length")
    )
    return spread(ranges.toDF("path", "start", "stop"), "path", "start")


def read_warc(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all records from the `*.warc.zst` files in `folder`. The result is empty if there are no such files.

    The columns are the frame's `path`, `offset` and `length`, the `headers` keyed by lowercase name, and the
    `payload` without HTTP headers. If a frame cannot be decoded, or its record has an invalid version, length
    or digest or lacks a mandatory header, `error` is set instead of `headers` and `payload`. With `strict`,
    such a record fails the job.

    Files larger than `split_bytes` are read twice, in splits of about that size. This does not affect the output.
    """

    def read_split(path: str, start: int, stop: int) -> Iterator[tuple]:
        with _open(path) as stream:
            for record in read_archive(stream, start, stop):
                if strict and record.error:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.error}"
                    )
                yield record

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in read_split(**split):
                rows.append((split["path"], *record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    archives = listing.select("path", "length")
    is_oversized = F.col("length") > split_bytes
    ranges = archives.where(~is_oversized).select(
        "path", F.lit(0).alias("start"), F.col("length").alias("stop")
    )
    if not archives.where(is_oversized).isEmpty():
        ranges = ranges.union(
            _plan_frame_aligned_splits(archives.where(is_oversized), split_bytes)
        )
    return ranges.mapInArrow(read_partition, from_arrow_type(_RECORD_TYPE))


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index from `read_warc` output, resolving each revisit to the record it refers to.

    `payload_bytes` and `payload_digest` are computed from the stored payload, so they are null for a
    revisit whose response is missing. `path` and `offset` locate the page's own record.
    """
    headers = F.col("headers")
    is_response = headers["warc-type"] == "response"
    page_id = headers[PAGE_ID_HEADER].try_cast("bigint").alias("page_id")
    content = F.struct(
        page_id,
        F.length("payload").cast("bigint").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    index = records.where(headers["warc-type"].isin("response", "revisit")).select(
        page_id,
        headers["warc-type"].alias("record_type"),
        F.when(is_response, headers["warc-record-id"])
        .otherwise(headers["warc-refers-to"])
        .alias("holder"),
        F.when(is_response, content).alias("content"),
        "path",
        "offset",
    )
    index = materialize_as_table(index)
    payload_lookup = index.groupBy("holder").agg(F.max("content").alias("stored"))
    return index.join(
        prepare_skew_join_lookup(payload_lookup), "holder", "left"
    ).select(
        "page_id",
        F.col("stored.bytes").alias("payload_bytes"),
        F.col("stored.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored.page_id")).alias(
            "refers_to"
        ),
        "path",
        "offset",
    )
