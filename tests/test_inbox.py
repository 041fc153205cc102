"""Tests for ingesting submitted CSV files and workbooks. The corrupted files are synthetic."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from html import unescape
from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.steps import reading
from tests.building import (
    make_mapping_file,
    read_rows,
    make_workbook,
    write_input_folder,
)
from tests.comparing import to_sorted_rows

HEADER = "Team_Name,Team_ID,Team_Code"


def run_job(spark, tmp_path, job, files, **tables):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    return (
        job(
            spark,
            write_input_folder(tmp_path / "in", mapping_files=files, **tables),
            warehouse,
        ),
        warehouse,
    )


def read_sheets_with_regex(data_dir: str, kind: str):
    """Yield each sample workbook's path, header and data rows by column letter, as an independent reference."""

    def strip_markup(markup: str) -> str:
        return unescape(re.sub("<[^>]*>", "", markup))

    for file in read_rows(data_dir, "mapping_files"):
        if file["kind"] != kind or not zipfile.is_zipfile(
            io.BytesIO(file["file_bytes"])
        ):
            continue
        with zipfile.ZipFile(io.BytesIO(file["file_bytes"])) as workbook:
            parts = {
                name.removeprefix("xl/"): workbook.read(name).decode()
                for name in workbook.namelist()
            }
        rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
        sheet = parts[
            re.search(
                rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"]
            )[1]
        ]
        shared_strings = [
            strip_markup(item)
            for item in re.findall("<si>(.*?)</si>", parts.get("sharedStrings.xml", ""))
        ]
        rows = defaultdict(dict)
        for letter, row_number, attrs, markup in re.findall(
            r'<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>', sheet
        ):
            text = strip_markup(markup)
            rows[int(row_number)][letter] = (
                shared_strings[int(text)]
                if 't="s"' in attrs
                else text if "Str" in attrs else float(text)
            )
        yield file["file_path"], {
            name: letter for letter, name in rows.pop(1, {}).items()
        }, rows


def whole(value: float | str | None) -> int | None:
    return (
        int(value)
        if value is not None
        and (value.isdigit() if isinstance(value, str) else value % 1 == 0)
        else None
    )


def test_round_trip_preserves_raw_fields_and_cells(spark, tmp_path):
    files = [
        make_mapping_file(
            "list", "teams", f'{HEADER}\n"Up, Town",007,tbc\n\n,1'.encode()
        ),
        make_mapping_file(
            "book",
            "players",
            make_workbook({1: ["any", None, "heading"], 3: [None, 4.5, " Zoë "]}),
        ),
        make_mapping_file("no header", "fixtures", make_workbook({2: [44778]})),
        make_mapping_file("damaged", "fixtures", b"PK"),
    ]
    data_dir = write_input_folder(tmp_path, mapping_files=files)
    assert to_sorted_rows(reading.scan_csv(spark, data_dir)) == [
        ("list", 1, "Up, Town", "007", "tbc", False),
        ("list", 2, None, "1", None, True),
    ]
    assert to_sorted_rows(reading.scan_xlsx(spark, data_dir)) == [
        ("book", 3, ["any", None, "heading"], [None, "4.5", " Zoë "]),
        ("no header", 2, None, ["44778"]),
    ]
