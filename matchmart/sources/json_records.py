"""Convert JSON record arrays to tables with one column per field, inferring the schema from the data."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLUMNS = 500
OTHER_FIELDS = "other_fields"

# A double can represent every integer below this magnitude exactly.
_MAX_EXACT_INTEGER = 2**53
# Leaves room for a suffix within the 63-character identifier limit of SQL databases.
_MAX_COLUMN_NAME_LENGTH = 56


class Field(NamedTuple):
    """Maps a `member` (a JSON Pointer relative to its record) to a column `name` and `type`."""

    member: str
    name: str
    type: str


def _select_array_members(
    values: DataFrame, array_name: str, document_key_cols: Sequence[str]
) -> DataFrame:
    """Select the field values under a top-level array, each with its `entry_no` and record-relative pointer."""
    entry_prefix = "/" + array_name.replace("~", "~0").replace("/", "~1") + "/*"
    entry_path = F.substring_index("path", "/", 3)
    array_values = values.where(
        F.col("field").startswith(entry_prefix) & ~entry_path.startswith(entry_prefix)
    )
    member = F.substr("path", F.length(entry_path) + 1)
    number = F.col("number_value")
    is_exact_integer = (number == F.rint(number)) & (F.abs(number) < _MAX_EXACT_INTEGER)
    string_value = F.coalesce(
        "text_value",
        F.when(is_exact_integer, number.try_cast("bigint").cast("string")).otherwise(
            number.cast("string")
        ),
        F.col("boolean_value").cast("string"),
        F.when(F.col("kind") == "array", "[]").when(F.col("kind") == "object", "{}"),
    )
    inferred_type = (
        F.when(is_exact_integer, "bigint")
        .when(F.col("kind") == "number", "double")
        .when(F.col("kind") == "boolean", "boolean")
        .when(F.col("kind") != "null", "string")
    )
    return array_values.select(
        *document_key_cols,
        F.substring_index(entry_path, "/", -1).try_cast("int").alias("entry_no"),
        member.alias("member"),
        (
            (member != "") & (F.col("field") == F.concat(F.lit(entry_prefix), member))
        ).alias("is_named"),
        inferred_type.alias("type"),
        string_value.alias("value"),
    )


def _common_type(types: set[str]) -> str:
    if types == {"bigint", "double"}:
        return "double"
    return min(types) if len(types) == 1 else "string"


def _fields(
    members: DataFrame, used_names: Iterable[str], max_columns: int
) -> list[Field]:
    """Infer columns for the most frequent named members, sorted by name. On a collision, the rarer gets a suffix."""
    type_counts = members.where("is_named").groupBy("member", "type").count()
    member_stats = type_counts.groupBy("member").agg(
        F.collect_set("type"), F.sum("count").alias("records")
    )
    fields, used_names = [], {name.lower() for name in used_names}
    for member, types, _ in (
        member_stats.orderBy(F.desc("records"), "member").limit(max_columns).collect()
    ):
        base_name = (
            re.sub(r"\W", "_", member[1:].lower())[:_MAX_COLUMN_NAME_LENGTH] or "_"
        )
        candidates = (
            f"{base_name}_{suffix}" if suffix else base_name for suffix in count()
        )
        used_names.add(
            name := next(
                candidate for candidate in candidates if candidate not in used_names
            )
        )
        fields.append(Field(member, name, _common_type(set(types))))
    return sorted(fields, key=lambda field: field.name)


def _build_partial_records(
    members: DataFrame, key_cols: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Pivot each run of consecutive members with the same key to one row: a string per field, plus a list of the rest.

    A record's members are usually contiguous, so this produces roughly one row per record without a sort.
    """
    field_index = F.lit(None).cast("int")
    if fields:
        index_by_member = F.map_from_arrays(
            F.lit([field.member for field in fields]), F.lit(list(range(len(fields))))
        )
        field_index = F.try_element_at(index_by_member, "member")
    indexed = members.withColumn("_number", field_index)
    cells = indexed.select(
        *key_cols,
        "_number",
        F.when(F.isnull("_number"), F.col("member")).alias("member"),
        "value",
    )
    field_names = [field.name for field in fields]

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = [
                np.asarray(
                    pc.not_equal(batch[name][1:], batch[name][:-1]).fill_null(True)
                )
                for name in key_cols
            ]
            is_run_start = np.append(True, np.any(key_changes, axis=0))
            run_ids = is_run_start.cumsum() - 1
            col_indices = np.asarray(batch["_number"].fill_null(len(field_names)))
            row_indices = np.full((len(field_names) + 1, run_ids[-1] + 1), -1, np.int32)
            row_indices[col_indices, run_ids] = np.arange(len(batch))
            value_arrays = [
                batch["value"].take(pa.array(indices, mask=indices < 0))
                for indices in row_indices[:-1]
            ]
            overflow_indices = np.flatnonzero(col_indices == len(field_names))
            offsets = pa.array(
                np.searchsorted(run_ids[overflow_indices], np.arange(run_ids[-1] + 2)),
                pa.int32(),
            )
            pairs = (
                batch.select(["member", "value"])
                .take(overflow_indices)
                .to_struct_array()
            )
            arrays = [
                *batch.select(key_cols).filter(is_run_start).columns,
                *value_arrays,
                pa.ListArray.from_arrays(offsets, pairs),
            ]
            yield pa.record_batch(arrays, [*key_cols, *field_names, OTHER_FIELDS])

    null_string = F.lit(None).cast("string")
    null_pairs = F.lit(None).cast("array<struct<member string, value string>>")
    schema_template = cells.select(
        *key_cols,
        *(null_string.alias(name) for name in field_names),
        null_pairs.alias(OTHER_FIELDS),
    )
    return cells.mapInArrow(pivot_batches, schema_template.schema.toNullable())


def build_record_table(
    values: DataFrame,
    array_name: str,
    *document_key_cols: str,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Pivot `extract_field_values` output to one row per entry of the top-level array `array_name`.

    The result has `document_key_cols`, which uniquely identify a document, then `entry_no`, then one column for
    each field found in any entry (null where missing). Names are lowercased, with `_` replacing punctuation and
    separating nested object levels; collisions are suffixed with `_1`, `_2` and so on. A column is `bigint`,
    `double` or `boolean` if all its values are, and `string` otherwise. Numbers are parsed as doubles, so an
    integer of 2^53 or more is rounded and widens its column to `double`.

    No data is dropped: nested array contents, entries without fields, and the least frequent fields beyond
    `max_columns` go to `other_fields`, a JSON object of strings keyed by pointer. Only column metadata is
    collected to the driver.
    """
    members = _select_array_members(values, array_name, document_key_cols)
    key_cols = [*document_key_cols, "entry_no"]
    fields = _fields(members, [*key_cols, OTHER_FIELDS], max_columns)
    records = (
        _build_partial_records(members, key_cols, fields)
        .groupBy(*key_cols)
        .agg(
            *(
                F.max(F.col(field.name).cast(field.type)).alias(field.name)
                for field in fields
            ),
            F.sort_array(F.flatten(F.collect_list(OTHER_FIELDS))).alias(OTHER_FIELDS),
        )
    )
    other_fields_json = F.when(
        F.size(OTHER_FIELDS) > 0, F.to_json(F.map_from_entries(OTHER_FIELDS))
    )
    return records.withColumn(OTHER_FIELDS, other_fields_json)
