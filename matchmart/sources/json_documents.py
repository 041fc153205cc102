"""Strict parsing of JSON objects containing record arrays, using only built-in Spark functions."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.reshape import with_column_evaluated_once
from matchmart.schemas import to_ddl
from matchmart.sources.responses import USABLE

_STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "flaw",
}
# Maximum field name length accepted by Spark's JSON parsers. This limit is not configurable.
_MAX_FIELD_NAME_LENGTH = 50_000

# Randomized so that a body cannot close its envelope early and forge the sentinel.
_SENTINEL = f"seal{uuid.uuid4().hex}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL}":true}}'

RecordArrays = Mapping[str, dict[str, str]]


def _wrap_in_envelope(body: Column) -> Column:
    """Wrap a body in an array ending in a sentinel to detect trailing content, which Spark's JSON functions ignore."""
    return F.concat(F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f",{_SENTINEL_OBJECT}]}}"))


def _parse_with_envelope(body: Column, value_type: str) -> Column:
    return F.from_json(
        _wrap_in_envelope(body),
        f"{_SENTINEL} array<{value_type}>, flaw string",
        _STRICT_JSON_OPTIONS,
    )


def _has_single_value(
    envelope: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    return (
        envelope["flaw"].isNull()
        & (F.size(envelope[_SENTINEL]) == 2)
        & is_sentinel(F.get(envelope[_SENTINEL], 1))
    )


def _parse_per_entry(body: Column, array_schemas: RecordArrays) -> Column:
    """Parse entries individually so one bad entry cannot invalidate its array. Slow fallback for schema mismatches."""
    raw_arrays = F.from_json(
        body,
        to_ddl(dict.fromkeys(array_schemas, "array<string>")),
        _STRICT_JSON_OPTIONS,
    )

    def parse_records(name: str) -> Column:
        return F.transform(
            raw_arrays[name],
            lambda entry: F.from_json(
                entry, to_ddl(array_schemas[name]), _STRICT_JSON_OPTIONS
            ),
        )

    is_json = _has_single_value(
        _parse_with_envelope(body, "string"), lambda last: last == _SENTINEL_OBJECT
    )
    return F.when(
        is_json, F.struct(*(parse_records(name).alias(name) for name in array_schemas))
    )


def parse_record_arrays(responses: DataFrame, array_schemas: RecordArrays) -> DataFrame:
    """Parse the JSON `body`, adding one column per named array and a `verdict`.

    `array_schemas` maps each array name to its record schema. Missing fields and type mismatches
    become null. Documents that conform to the schema are parsed only once.
    """
    body = F.col("body")
    envelope = F.col("_envelope")
    document = F.col("_document")
    schema_ddl = to_ddl(
        {
            name: f"array<struct<{to_ddl(fields)}>>"
            for name, fields in array_schemas.items()
        }
    )
    parsed = with_column_evaluated_once(
        responses,
        "_envelope",
        _parse_with_envelope(body, f"struct<{schema_ddl}, {_SENTINEL} boolean>"),
    )
    fast_path = F.when(
        _has_single_value(envelope, lambda last: last[_SENTINEL]),
        envelope[_SENTINEL][0].dropFields(_SENTINEL),
    )
    content = F.coalesce(fast_path, _parse_per_entry(body, array_schemas))
    verdict = F.when(document.isNull(), "not_json")
    for name in array_schemas:
        verdict = verdict.when(document[name].isNull(), "missing_array")
    return with_column_evaluated_once(parsed, "_document", content).select(
        *responses.columns, "_document.*", verdict.otherwise(USABLE).alias("verdict")
    )


def parse_objects(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each `body` that is a single complete JSON object into a VARIANT `value`, after `passthrough_cols`.

    VARIANT limits document size and depth, and the length of keys, numbers and strings. A body that may have
    failed only because of those limits has a null `value` and is returned in `refused` for a fallback parser.
    """
    body = F.col("body")
    objects = responses.where(body.rlike(r"^\s*\{"))
    parsed = with_column_evaluated_once(
        objects, "_envelope", F.try_parse_json(_wrap_in_envelope(body))
    )
    has_sentinel = F.try_variant_get(
        "_envelope", f"$.{_SENTINEL}[1].{_SENTINEL}", "boolean"
    )
    is_json = F.exists(
        F.array(_parse_with_envelope(body, f"struct<{_SENTINEL} boolean>")),
        lambda envelope: _has_single_value(envelope, lambda last: last[_SENTINEL]),
    )
    may_be_json = F.when(
        F.length(body) > _MAX_FIELD_NAME_LENGTH,
        F.rtrim(body, F.lit(" \t\r\n")).endswith("}"),
    )
    parse_result = F.struct(
        F.when(
            has_sentinel, F.variant_get("_envelope", f"$.{_SENTINEL}[0]", "variant")
        ).alias("value"),
        F.when(
            F.col("_envelope").isNull() & may_be_json.otherwise(is_json), body
        ).alias("refused"),
    )
    return parsed.select(*passthrough_cols, F.inline(F.array(parse_result))).dropna(
        how="all", subset=["value", "refused"]
    )
