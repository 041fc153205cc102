"""Builders for small test inputs. All names, pages and documents are synthetic."""

import io
import json
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchmart.schemas import INPUT_SCHEMAS, to_ddl

BASE_TIME = datetime(2022, 8, 1, 12)
REPORTS_URL = "https://reports.example/en/matches/"
POSITIONS = ("GKP", "DEF", "MID", "FWD")
REPORT_HEADER = ("Player", "Nation", "Pos", "Min", "Gls", "Ast", "xG", "npxG", "xA")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns default to null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_SCHEMAS[name])
    )


def write_input_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_response(
    fetch_id: int, url: str, body: str | None, day: float = 0, status: int | None = 200
) -> dict:
    fetched_at = BASE_TIME + timedelta(days=day)
    return dict(
        fetch_id=fetch_id,
        url=url,
        fetched_at=fetched_at,
        status=status,
        body=body,
        competition="Top-League",
    )


def player_url(player_id: int) -> str:
    return f"https://game.example/api/element-summary/{player_id}/"


def make_html_table(
    header: Sequence[str], rows: Iterable[Sequence], group_header: str = ""
) -> str:
    header_cells = "".join(f"<th>{name}</th>" for name in header)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table><thead>{group_header}<tr>{header_cells}</tr></thead><tbody>{body}</tbody></table>"


def make_report_link(code: str) -> str:
    return f'<a href="/en/matches/{code}">Match Report</a>'


def make_schedule_page(*rows: Sequence) -> str:
    return make_html_table(
        ("Wk", "Date", "Home", "xG", "Score", "xG", "Away", "Match Report"), rows
    )


def make_report_line(
    player: str, mins=90, xg=0.0, xa=0.0, pos="CM", nation="XAA"
) -> tuple:
    return player, nation, pos, mins, 0, 0, xg, xg, xa


def make_report_page(
    home: Iterable[Sequence],
    away: Iterable[Sequence] = (),
    header: Sequence[str] = REPORT_HEADER,
) -> str:
    filler_table = make_html_table(["Other"], [])
    group_header = f'<tr><th colspan="{len(header)}">Performance</th></tr>'
    return (
        filler_table * 3
        + make_html_table(header, home, group_header)
        + filler_table * 6
        + make_html_table(header, away, group_header)
    )


def make_element(
    player_id: int | None,
    team: int = 1,
    element_type: int = 3,
    now_cost: int | None = 50,
    **fields,
) -> dict:
    return dict(
        id=player_id, team=team, element_type=element_type, now_cost=now_cost, **fields
    )


def snapshot(*elements: dict, teams: Sequence[dict] = ()) -> str:
    element_types = [
        dict(id=type_id, singular_name_short=code)
        for type_id, code in enumerate(POSITIONS, 1)
    ]
    return json.dumps(dict(elements=elements, teams=teams, element_types=element_types))


def make_history_entry(
    player_id: int,
    gw: int = 1,
    opponent: int = 7,
    kickoff: str = "2022-08-05T19:00:00Z",
    **fields,
) -> dict:
    return dict(
        element=player_id,
        fixture=gw,
        opponent_team=opponent,
        round=gw,
        kickoff_time=kickoff,
        **fields,
    )


def history(*entries: dict) -> str:
    return json.dumps(dict(history=entries))


def make_staged_row(row_id: int, key: str | None, batch_id: int = 1, **fields) -> dict:
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "appearance_key": key,
        "extract_date": date(2022, 9, 1),
        **fields,
    }


def make_workbook(rows: dict[int, Sequence]) -> bytes:
    """Build an XLSX file whose first sheet is `sheet2.xml`. Strings cycle through shared, inline and rich text."""
    shared_strings, sheet_xml = [], ""
    for row_number, cells in rows.items():
        sheet_xml += f'<row r="{row_number}">'
        for col_index, value in enumerate(cells):
            cell_ref = (
                ("A" * (col_index // 26))
                + chr(ord("A") + col_index % 26)
                + str(row_number)
            )
            if isinstance(value, str) and (row_number + col_index) % 3 == 0:
                sheet_xml += f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif isinstance(value, str):
                rich_text = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r><rPh><t>hint</t></rPh>"
                shared_strings.append(
                    rich_text
                    if (row_number + col_index) % 3 == 1
                    else f"<t>{escape(value)}</t>"
                )
                sheet_xml += (
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
                )
            elif value is not None:
                sheet_xml += f'<c r="{cell_ref}"><v>{value}</v></c>'
        sheet_xml += "</row>"
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet sheetId="2" r:id="b"/>'
        '<sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_mapping_file(path: str, kind: str, content: bytes, day: int = 0) -> dict:
    return dict(
        file_path=path,
        kind=kind,
        modified_at=BASE_TIME + timedelta(days=day),
        file_bytes=content,
    )


def make_player_fact(player_id: int, fixture_id: int, **fields) -> dict:
    """Build a player archive row. Consecutive fixtures are one week apart."""
    kickoff = datetime(2021, 8, 7, 15) + timedelta(weeks=fixture_id % 100)
    defaults = dict(
        league_id=1,
        competition="Top-League",
        gw=fixture_id % 100,
        team_id=1,
        opponent_id=2,
    )
    return {
        "player_id": player_id,
        "fixture_id": fixture_id,
        "kickoff_time": kickoff,
        **defaults,
        **fields,
    }


def random_matches(count: int, teams: int = 12, seed: int = 1) -> list[dict]:
    """Generate a match archive skewed towards league 1, with nulls, tied dates and teams playing themselves."""
    rng = random.Random(seed)

    def maybe_null(value):
        return value if rng.random() > 0.06 else None

    return [
        dict(
            fixture_id=fixture_id,
            league_id=1 if fixture_id % 8 else 2,
            competition="Top-League",
            gw=maybe_null(rng.randint(1, 4)),
            match_date=maybe_null(
                date(2021, 8, 1) + timedelta(days=rng.randint(0, 60))
            ),
            home_id=rng.randint(1, teams),
            away_id=rng.randint(1, teams),
            home_goals=maybe_null(rng.choice([0, 0, 1, 1, 2, 3, 12])),
            away_goals=maybe_null(rng.randint(0, 3)),
            home_xg=maybe_null(rng.randint(-1, 35) / 10),
            away_xg=maybe_null(rng.randint(0, 25) / 10),
        )
        for fixture_id in range(count)
    ]


def random_facts(
    num_players: int = 24, num_fixtures: int = 12, seed: int = 1
) -> list[dict]:
    """Generate a player archive with nulls, ties and duplicates. Player 0 is a hot key with a third of the rows."""
    rng = random.Random(seed)

    def maybe_null(value):
        return value if rng.random() > 0.08 else None

    keys = [
        (player, fixture)
        for player in range(1, num_players)
        for fixture in range(num_fixtures)
    ]
    keys += [
        (0, i % num_fixtures + 100 * (i // num_fixtures)) for i in range(len(keys) // 2)
    ]
    rows = [
        make_player_fact(
            player,
            fixture,
            competition="Top-League" if player % 7 else "top-league",
            gw=fixture % 100 // 2,
            was_home=maybe_null(fixture % 2 == 0),
            position_code=maybe_null([*POSITIONS, "MID", "DEF", "mid"][player % 7]),
            price=maybe_null(rng.choice([0, 40, 45, 90])),
            selected=maybe_null(rng.randint(0, 6)),
            minutes=maybe_null(rng.choice([0, 30, 60, 90, 90, 90, 90, 90])),
            points=maybe_null(2 if player == 5 else rng.randint(-2, 9)),
            goals_scored=maybe_null(rng.choice([0, 0, 0, 0, 0, 0, 1])),
            assists=maybe_null(rng.choice([0, 0, 0, 0, 0, 0, 0, 0, 1])),
            clean_sheets=maybe_null(rng.randint(0, 1)),
            ict_index=maybe_null(rng.randint(0, 400) / 10),
            xg=maybe_null(rng.randint(0, 9) / 10),
            xa=maybe_null(rng.randint(0, 5) / 10),
        )
        for player, fixture in keys
    ]
    return rows + rng.sample(rows, len(rows) // 10)
