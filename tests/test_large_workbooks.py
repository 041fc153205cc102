"""Tests for large sheets and the workbook file data source. The corrupt workbooks are synthetic."""

import io
import random
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from matchmart.sources.queries import scan_workbook_files
from matchmart.steps.reading import scan_xlsx
from tests.building import make_mapping_file, read_rows, make_workbook
from tests.comparing import assert_rows_equal, to_sorted_rows


def edit_workbook(content: bytes, replacements: dict[str, str]) -> bytes:
    """Return a copy of the workbook with the string replacements applied to its XML."""
    result = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        result, "w", zipfile.ZIP_DEFLATED
    ) as target:
        for name in source.namelist():
            text = source.read(name).decode()
            for old, new in replacements.items():
                text = text.replace(old, new)
            target.writestr(name, text)
    return result.getvalue()


def make_large_workbook(row_count: int, trailing_xml: str = "") -> bytes:
    """Build a workbook with a header row, where row n + 2 holds the shared string `Name_n`."""
    shared_strings = "".join(
        f"<si><t>Name_{index}</t></si>" for index in range(row_count)
    )
    rows_xml = "".join(
        f'<row><c t="s"><v>{index + 1}</v></c></row>' for index in range(row_count)
    )
    return edit_workbook(
        make_workbook({1: ["key"]}),
        {
            "</sst>": f"{shared_strings}</sst>",
            "</sheetData>": f"{rows_xml}{trailing_xml}</sheetData>",
        },
    )


def test_scan_xlsx_reads_million_row_sheet_in_full(run_on):
    result_df = run_on(
        scan_xlsx,
        mapping_files=[
            make_mapping_file("long", "players", make_large_workbook(1_000_000))
        ],
    )
    is_correct = F.expr(
        "cells = array('Name_' || (sheet_row - 2)) AND header = array('key')"
    )
    assert result_df.agg(
        F.count("*"), F.count_if(is_correct), F.max("sheet_row")
    ).first() == (10**6, 10**6, 10**6 + 1)


def test_data_source_matches_table_scan(spark, sample, tmp_path):
    for file in read_rows(sample, "mapping_files"):
        (tmp_path / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["file_path"]).write_bytes(file["file_bytes"])
    result_df = scan_workbook_files(spark, str(tmp_path))
    assert_rows_equal(
        result_df.where("sheet_row > 0"), to_sorted_rows(scan_xlsx(spark, sample))
    )
    assert result_df.select(F.spark_partition_id()).distinct().count() > 1


def test_data_source_supports_sheet_name_single_file_and_empty_directory(
    spark, tmp_path
):
    data_dir = tmp_path / "100% new"
    (data_dir / "empty").mkdir(parents=True)
    notes_xml = '<sheetData><row r="3"><c><v>7</v></c></row></sheetData>'
    replacements = {'r:id="a"': 'r:id="a" name="Notes"', "<sheetData/>": notes_xml}
    (data_dir / "a b.XLSX").write_bytes(
        edit_workbook(make_workbook({1: ["key"], 2: ["first"]}), replacements)
    )
    (data_dir / "cut.xlsx").write_bytes(b"PK")
    first_sheet_row = ("a b.XLSX", 2, ["key"], ["first"])
    corrupt_file_row = ("cut.xlsx", 0, None, None)
    assert to_sorted_rows(scan_workbook_files(spark, str(data_dir), "Notes")) == [
        ("a b.XLSX", 3, None, ["7"]),
        corrupt_file_row,
    ]
    assert to_sorted_rows(scan_workbook_files(spark, str(data_dir / "a b.XLSX"))) == [
        first_sheet_row
    ]
    assert scan_workbook_files(spark, str(data_dir / "empty")).isEmpty()
