"""Fuzz tests with synthetic, randomly corrupted documents: parsers must return a verdict and never raise."""

import json
import random

from matchmart.sources.game_api import extract_history_rows, parse_histories
from matchmart.sources.reports import parse_reports, report_lines
from matchmart.sources.schedules import parse_schedules, schedule_rows
from tests.building import make_history_entry, history, make_response, table
from tests.comparing import to_sorted_rows
from tests.season import make_season_tables


def make_corrupted_copies(original, replacements, count: int = 1500) -> list:
    """Return copies of a string or bytes, each truncated or with a short slice replaced by one of `replacements`."""
    rng, copies = random.Random(9), []
    for _ in range(count):
        offset = rng.randrange(len(original) + 1)
        suffix = rng.choice(replacements) + original[offset + rng.randint(0, 3) :]
        copies.append(
            original[:offset] + suffix if rng.random() < 0.8 else original[:offset]
        )
    return copies


def make_response_log(spark, table_name: str, bodies: list[str]):
    return table(
        spark,
        table_name,
        [
            make_response(fetch_id, str(fetch_id), body)
            for fetch_id, body in enumerate(bodies)
        ],
    )


def test_json_verdicts_and_values_match_stdlib_parser(spark):
    original = history(
        make_history_entry(1, minutes=90, extra={"a": [1, "b"]}),
        make_history_entry(1, gw=2, minutes=-7),
    )
    bodies = make_corrupted_copies(
        original, ["", *"{}[],:\"\\'0.e-x \n", "null", "{}", "[]"], count=4000
    )
    expected_verdicts, expected_minutes = [], []
    for fetch_id, body in enumerate(bodies):
        try:
            document = json.loads(body)
        except ValueError:
            expected_verdicts.append((fetch_id, "not_json"))
            continue
        entries = document.get("history") if isinstance(document, dict) else None
        expected_verdicts.append(
            (fetch_id, "ok" if isinstance(entries, list) else "missing_array")
        )
        for entry_no, record in enumerate(entries if isinstance(entries, list) else []):
            value = record.get("minutes") if isinstance(record, dict) else None
            expected_minutes.append(
                (fetch_id, entry_no, value if type(value) is int else None)
            )
    parsed_df = parse_histories(make_response_log(spark, "player_docs", bodies))
    assert to_sorted_rows(parsed_df, "fetch_id", "verdict") == expected_verdicts
    assert (
        to_sorted_rows(
            extract_history_rows(parsed_df, "fetch_id"),
            "fetch_id",
            "entry_no",
            "minutes",
        )
        == expected_minutes
    )


def test_corrupted_pages_yield_rows_or_error_verdict(spark):
    replacements = [
        "",
        *"<>&\"'=/",
        "<td",
        "<tr>",
        "</table>",
        "<table>",
        "<thead>",
        "<!--",
        " rowspan=3",
        "&#xD800;",
    ]
    replacements += [" colspan=99999999999", f"&#{'9' * 5000};"]
    parsers = {
        "schedule_pages": (parse_schedules, schedule_rows),
        "report_pages": (parse_reports, report_lines),
    }
    for table_name, (parse, flatten) in parsers.items():
        parsed_df = parse(
            make_response_log(
                spark,
                table_name,
                make_corrupted_copies(
                    make_season_tables()[table_name][0]["body"], replacements
                ),
            )
        )
        too_large_df = parsed_df.where("verdict = 'too_large'")
        assert to_sorted_rows(
            too_large_df.select(too_large_df.body.contains("colspan=9999")).distinct()
        ) == [(True,)]
        verdicts = {
            verdict for (verdict,) in to_sorted_rows(parsed_df.select("verdict"))
        }
        assert verdicts == {"ok", "missing_table", "missing_column", "too_large"}
        assert to_sorted_rows(flatten(parsed_df))
