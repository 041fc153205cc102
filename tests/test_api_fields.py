"""Tests for JSON flattening against a reference built on the stdlib parser. The edge-case documents are synthetic."""

import json
import math
import re

from matchmart.runtime import session_settings
from matchmart.sources import json_fields, json_leaves
from matchmart.sources.queries import (
    api_field_inventory,
    api_field_values,
    json_history_rows,
)
from tests.building import BASE_TIME, make_history_entry, history, make_response
from tests.comparing import assert_rows_equal, to_sorted_rows, run_reference_sql
from tests.test_damage import make_corrupted_copies

KINDS = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def reference_leaves(node, path: str = ""):
    children = (
        node.items()
        if isinstance(node, dict)
        else enumerate(node) if isinstance(node, list) else ()
    )
    for key, child in children:
        yield from reference_leaves(
            child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
        )
    if path and not (node and isinstance(node, dict | list)):
        text, number, boolean = (
            node if type(node) is value_type else None
            for value_type in (str, float, bool)
        )
        yield path, KINDS[type(node)], text, (
            None if number is None or math.isinf(number) else number
        ), boolean


def reference_field_values(body: str) -> list[tuple]:
    try:
        document = json.loads(body, parse_int=float, parse_constant=int)
    except ValueError:
        return []
    return list(reference_leaves(document)) if isinstance(document, dict) else []


def assert_matches_reference(run_on, bodies: list[str]) -> None:
    actual_df = run_on(
        api_field_values,
        player_docs=[make_response(n, str(n), body) for n, body in enumerate(bodies)],
    )
    expected = [
        ("player_docs", str(n), *leaf)
        for n, body in enumerate(bodies)
        for leaf in reference_field_values(body)
    ]
    assert set(to_sorted_rows(actual_df)) == set(expected) and actual_df.count() == len(
        expected
    )


def test_edge_case_keys_values_and_nesting_match_reference(run_on):
    assert_matches_reference(
        run_on,
        [
            r'{"a/b": {"~1": 1, "": {"": []}, "\u00e9\n": {}, "A": null, "a": "null", "😀": true, "\uffff": false}}',
            ' \n{"twice": {"gone": 1}, "other": [{"x": 1, "x": [2]}], "twice": "7"}\r\n',
            '{"n": [0, -0.0, 0.1, 1e999, -1E-999, 1.5e3, 9007199254740993, 0.1234567890123456789012345]}',
            f'{{"long": [{"9" * 37}, {"9" * 60}, {"9" * 400}], "text": [" 1 ", "", "{{}}", "{"é" * 100_000}"]}}',
            '{"deep":' + '[{"a":' * 20 + "1" + "}]" * 20 + "}",
            *(
                "{}",
                "[]",
                '[{"a": 1}]',
                "null",
                '"a"',
                "",
                '{"a": 1} x',
                '{"a": 1}, {"b": 2}',
                '{"a": 1}]}',
            ),
            *(
                '{"a": 1',
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 01}',
                '{"a": 1,}',
                '\ufeff{"a": 1}',
            ),
        ],
    )


def test_corrupted_documents_match_reference(run_on):
    original = history(
        make_history_entry(1, extra={"a": [1, "b"]}),
        make_history_entry(1, gw=2, minutes=-7.5),
    )
    assert_matches_reference(
        run_on,
        make_corrupted_copies(
            original, ["", *"{}[],:\"\\'0.e-x \n", "null", "{}", "[]"]
        ),
    )


def test_documents_exceeding_variant_limits_are_fully_parsed(run_on):
    long_key = "n/" * 30_000
    long_number = "0." + "1" * 1200
    bodies = [
        f'{{"a": [{long_number}, {{}}], "a": [true, {long_number}]}}',
        f'{{"{long_key}": null, "b": []}}',
    ]
    bodies += [
        f'{{"a": "{"x" * 20_000_001}", "b": 2}}',
        f'{{"{long_key}": {{"cut": 1}}',
        '{"ordinary": 1}',
    ]
    assert_matches_reference(run_on, bodies)
    depths = (1000, 100_000)
    nested_docs = [
        make_response(
            depth, "deep" * (depth // 1000), '{"a":' * depth + "7" + "}" * depth
        )
        for depth in depths
    ]
    actual_df = run_on(
        api_field_values,
        player_docs=[*nested_docs, make_response(0, "cut", '{"a":' * 100_000 + "7}")],
    )
    assert to_sorted_rows(actual_df, "path", "number_value") == [
        ("/a" * depth, 7.0) for depth in depths
    ]


def test_fallback_parser_matches_stdlib_parser():
    original = history(
        make_history_entry(1, extra={"a/~": [1, "b", [], {}, None, False]}),
        make_history_entry(1, gw=2, minutes=-7.5),
    )
    for body in [
        original,
        *make_corrupted_copies(
            original, ["", *"{}[],:\"\\'0.e-x \n", "null", "NaN", "1e999", "{}", "[]"]
        ),
    ]:
        assert {
            (path, *rest) for path, _, *rest in json_leaves.iter_leaves(body)
        } == set(reference_field_values(body))


def test_oversized_undeclared_field_does_not_affect_declared_fields(run_on):
    extras = ["[" * 2000 + "]" * 2000, "1" * 2000]
    bodies = [
        f'{{"extra": {extra}, {history(make_history_entry(player_id))[1:]}'
        for player_id, extra in enumerate(extras)
    ]
    actual_df = run_on(
        json_history_rows,
        player_docs=[make_response(n, str(n), body) for n, body in enumerate(bodies)],
    )
    assert to_sorted_rows(actual_df, "player_id") == [(0,), (1,)]


def test_sample_is_parsed_without_python_udfs(spark, sample, monkeypatch):
    plans = []
    original_materialize = json_fields.materialize_as_table

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(json_fields, "materialize_as_table", capture_plan)
    documents = [
        row
        for row in run_reference_sql("good_responses", sample).to_pylist()
        if row["is_current"]
    ]
    expected = [
        (row["source_table"], row["url"], *leaf)
        for row in documents
        for leaf in reference_field_values(row["body"])
    ]
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert_rows_equal(api_field_values(spark, sample), expected)
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert (
        len(plans) == 1
        and "Python" not in plans[0]
        and plans[0].count("parseJson") == 1
    )


def test_inventory_reports_new_fields_and_type_changes(run_on):
    old_body = history(dict(minutes=90), dict(minutes=None))
    new_body = history(*[dict(minutes="90", xg={"0": 0.1})] * 2)
    log = [
        make_response(1, "a", old_body),
        make_response(2, "a", new_body, day=3),
        make_response(3, "b", new_body, day=5),
    ]
    actual = to_sorted_rows(
        run_on(api_field_inventory, player_docs=log + log).drop("source_table")
    )
    assert [
        (*row[:5], *((seen_at - BASE_TIME).days for seen_at in row[5:]))
        for row in actual
    ] == [
        ("/history/*/minutes", "null", "declared", 1, 1, 0, 0),
        ("/history/*/minutes", "number", "declared", 1, 1, 0, 0),
        ("/history/*/minutes", "string", "other_kind", 2, 4, 3, 5),
        ("/history/*/xg/0", "number", "undeclared", 2, 4, 3, 5),
    ]


def test_inventory_counts_documents_without_grouping_by_field_and_fetch_id(
    run_on, capsys
):
    records = {step: {f"f{n}": 1 for n in range(0, 200, step)} for step in range(1, 6)}
    log = [
        make_response(step, "a", history(record, record))
        for step, record in records.items()
    ]
    actual_df = run_on(api_field_inventory, player_docs=log, snapshot_docs=log[:1])
    actual_df.explain()
    assert not re.search(r"keys=\[[^]]*field#[^]]*fetch_id", capsys.readouterr().out)
    document_counts = {
        ("player_docs", n): sum(n % step == 0 for step in records) for n in range(200)
    }
    document_counts |= {("snapshot_docs", n): 1 for n in range(200)}
    expected = [
        (source, f"/history/*/f{n}", count, 2 * count)
        for (source, n), count in document_counts.items()
    ]
    assert_rows_equal(
        actual_df.select("source_table", "field", "documents", "occurrences"), expected
    )
