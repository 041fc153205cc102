"""Test that WARC archives round-trip exactly and the reader reports corruption. The corrupt records are synthetic."""

import io
import random
import struct
from hashlib import sha1

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from matchmart.llm.queries import archived_pages
from matchmart.llm.statements import ARCHIVED_PAGES_SQL
from matchmart.llm.warc import index_pages, read_warc, write_warc
from matchmart.llm.warc_format import read_archive, serialize, write_archive
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"X-Note: folded\r\n line\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % sha1(b"hello").hexdigest().encode()


def read(*frames: bytes) -> list:
    return list(read_archive(io.BytesIO(b"".join(frames))))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_third_party_archive_with_raw_or_compressed_dictionary(pack):
    dictionary = zstandard.train_dictionary(
        1000, [RECORD + random_text(seed, 9).encode() for seed in range(200)]
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_bytes = pack(dictionary.as_bytes())
    extension = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    first, second = read(
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)),
        dictionary_bytes,
        frame,
        extension,
        frame,
    )
    assert (first.offset, first.length, first.headers["x-note"]) == (
        8 + len(dictionary_bytes),
        len(frame),
        "folded line",
    )
    assert first.payload == second.payload == b"hello"
    assert read(frame)[0].error


@pytest.mark.parametrize(
    ("frame", "error"),
    [
        (zstandard.compress(RECORD.replace(b"WARC/1.0", b"WARC/9")), "version"),
        (
            zstandard.compress(RECORD.replace(b"WARC-Date", b"Date")),
            "missing warc-date",
        ),
        (zstandard.compress(RECORD.replace(b"X-Note:", b"X-Note")), "malformed"),
        (
            zstandard.compress(RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (zstandard.compress(RECORD + RECORD), "content-length"),
        (zstandard.compress(RECORD.replace(b"hello", b"jello")), "digest"),
        (zstandard.compress(RECORD)[:40], ""),
        (b"junk" * 50_000, "not a Zstandard frame"),
    ],
    ids=range(8),
)
def test_reports_corruption_and_reads_next_record(frame, error):
    valid_frame = zstandard.compress(RECORD)
    before, corrupt, after = read(valid_frame, frame, valid_frame)
    assert before.payload == after.payload == b"hello"
    assert error in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(valid_frame),
        len(frame),
    )


def test_strict_read_raises_with_corrupt_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(zstandard.compress(RECORD)[:-3])
    assert (
        read_warc(spark, str(tmp_path)).first().error == "the file ends inside a frame"
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte 0"):
        read_warc(spark, str(tmp_path), strict=True).collect()


def resource(block: bytes) -> bytes:
    return serialize(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:2>", "WARC-Date": "2020"},
        block,
    )


def make_uncompressed_frame(record: bytes) -> bytes:
    """Build a frame with one uncompressed block, so frames nested in the payload look like top-level frames."""
    return (
        zstandard.FRAME_HEADER
        + b"\x00\x58"
        + (len(record) << 3 | 1).to_bytes(3, "little")
        + record
    )


def make_archive(blocks: list[bytes]) -> bytes:
    write_archive(stream := io.BytesIO(), map(resource, blocks))
    return stream.getvalue()


@pytest.mark.parametrize("split_bytes", [97, 1500, 20_000])
def test_split_read_matches_sequential_read(spark, tmp_path, split_bytes):
    random_bytes = random.Random(1).randbytes
    valid_frame = zstandard.compress(RECORD)
    archive = make_archive(
        [
            *(random_text(seed, 80).encode() for seed in range(150)),
            random_bytes(9000),
            b"",
        ]
    )
    inner_frames = b"".join(
        zstandard.compress(resource(random_bytes(700))) for _ in range(40)
    )
    skippable_header = struct.pack("<II", 0x184D2A50, 30_000)
    nested = make_uncompressed_frame(resource(inner_frames))
    misleading = make_uncompressed_frame(
        resource(inner_frames + skippable_header + random_bytes(9000))
    )
    files = {
        "whole": archive,
        "damaged": archive[:20_000] + random_bytes(3000) + archive[20_010:-5],
        "nested": valid_frame * 9 + nested + valid_frame * 9,
        "misleading": misleading + valid_frame * 300,
        "small": valid_frame[:50],
    }
    for name, content in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = (
        read_warc(spark, str(tmp_path), split_bytes=split_bytes)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for name, content in files.items():
        file_rows = sorted(
            (row for row in rows if row.path.endswith(f"/{name}.warc.zst")),
            key=lambda row: row.offset,
        )
        assert [row[1:-1] for row in file_rows] == read(content)
        assert name != "whole" or len({row.task for row in file_rows}) > 1


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        RECORD.decode(),
        random_text(0, 300_000),
        *(random_text(seed, 99) for seed in range(300)),
    ]
    urls = [None, "http://a.example/é b\r\nWARC-Type: revisit", ""]
    pages_df = table(
        spark,
        [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    output_dir = tmp_path / "new 100%"
    write_warc(with_conflicting_columns(pages_df), str(output_dir))
    actual = {
        int(row.headers["page-id"]): row.payload
        for row in read_warc(spark, str(output_dir), strict=True).collect()
    }
    assert actual == {
        page_id: (html or "").encode() for page_id, html in enumerate(htmls)
    }
    assert {file.read_bytes()[:4] for file in output_dir.iterdir()} == {
        struct.pack("<I", 0x184D2A5D)
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, large_html),
        (9, large_html),
        (9, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
    ]
    write_warc(
        table(
            spark,
            [(page_id, "http://a.example/", html) for page_id, html in rows],
            PAGES_SCHEMA,
        ),
        f"file://{tmp_path}/w",
    )
    records_df = read_warc(spark, f"{tmp_path}/w")
    assert sorted(len(row.payload) for row in records_df.collect()) == [
        0,
        0,
        999,
        999,
        1000,
        1000,
    ]
    types_and_targets = [
        ("revisit", 9),
        ("response", None),
        ("response", None),
        ("revisit", 9),
        *[("response", None)] * 2,
    ]
    expected = [
        (page_id, len(html.encode()), sha1(html.encode()).hexdigest(), *type_and_target)
        for (page_id, html), type_and_target in zip(rows, types_and_targets)
    ]
    assert_rows_equal(index_pages(records_df).drop("path", "offset"), expected)


def test_handles_empty_input(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/w")
    assert index_pages(read_warc(spark, f"{tmp_path}/w")).isEmpty()


def test_pages_with_many_duplicate_payloads_match_reference(spark, tmp_path):
    rng = random.Random(7)
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        *(random_text(seed, 10 * seed) for seed in range(60)),
    ]
    pages = {
        page_id: rng.choice(bodies) for page_id in rng.sample(range(-500, 500), 200)
    }
    rows = [(page_id, f"//{page_id}", html) for page_id, html in pages.items()]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, html in pages.items():
        payload = (html or "").encode()
        canonical_id = max(other_id for other_id in pages if pages[other_id] == html)
        type_and_target = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and canonical_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_target)
        )
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        assert_rows_equal(
            archived_pages(spark, sample), connection.sql(ARCHIVED_PAGES_SQL).fetchall()
        )
