"""Flatten JSON documents into path/value rows without a predefined schema.

Documents are parsed as VARIANT and exploded level by level, entirely in the JVM and without a shuffle.
A Python worker starts only if some documents exceed VARIANT's limits, and parses only those documents.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.batching import SizedValues, expand_rows
from matchmart.operators.reshape import with_column_evaluated_once
from matchmart.operators.skew import broadcast_if_small
from matchmart.runtime import materialize_as_table, session_settings
from matchmart.sources.json_documents import RecordArrays, parse_objects
from matchmart.sources.json_leaves import iter_leaves

# Nesting levels exploded per pass. The first pass covers record arrays; later passes process only deeper nodes.
_FIRST_LEVELS, _FURTHER_LEVELS = 4, 16

# Spark type names mapped to JSON types. All other types are numbers.
_KINDS = {
    "string": "string",
    "boolean": "boolean",
    "void": "null",
    "array<void>": "array",
    "object<>": "object",
}

_LEAF_FIELDS = {
    **dict.fromkeys(("path", "field", "kind", "text_value"), pa.string()),
    "number_value": pa.float64(),
    "boolean_value": pa.bool_(),
}


def _explode_level(nodes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each array and object into its members. Nodes without members are kept and flagged `is_leaf`."""
    members = nodes.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    key_segment = F.concat(
        F.lit("/"),
        F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")),
    )
    index_segment = F.concat(F.lit("/"), F.col("pos").cast("string"))
    return nodes.lateralJoin(members).select(
        *passthrough_cols,
        F.concat_ws("", "path", F.coalesce(key_segment, index_segment)).alias("path"),
        F.concat_ws(
            "", "field", F.coalesce(key_segment, F.when(F.col("pos").isNotNull(), "/*"))
        ).alias("field"),
        F.coalesce("value", "node").alias("node"),
        F.col("pos").isNull().alias("is_leaf"),
    )


def _cast_leaf_values(nodes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Add `kind` and typed value columns for leaves. Only non-leaf rows keep their `node`."""
    typed_nodes = with_column_evaluated_once(
        nodes, "type", F.when(F.col("is_leaf"), F.lower(F.schema_of_variant("node")))
    )
    kind_by_type = F.map_from_arrays(F.lit(list(_KINDS)), F.lit(list(_KINDS.values())))
    kind = F.when(
        F.col("is_leaf"),
        F.coalesce(F.try_element_at(kind_by_type, F.col("type")), F.lit("number")),
    )

    def cast_if_kind(expected_kind: str, spark_type: str) -> Column:
        return F.when(
            F.col("kind") == expected_kind, F.try_variant_get("node", "$", spark_type)
        )

    number = cast_if_kind("number", "double")
    return typed_nodes.withColumn("kind", kind).select(
        *(*passthrough_cols, "path", "field", "kind"),
        cast_if_kind("string", "string").alias("text_value"),
        F.when(F.abs(number) < float("inf"), number).alias("number_value"),
        cast_if_kind("boolean", "boolean").alias("boolean_value"),
        F.when(~F.col("is_leaf"), F.col("node")).alias("node"),
    )


def _extract_leaves_fallback(
    documents: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract leaves in Python from the `refused` bodies, which could not be parsed as VARIANT."""

    def parse_batch(batch: pa.RecordBatch) -> SizedValues:
        for row_index, body in enumerate(batch["refused"]):
            for path, field, kind, text, *other_values in iter_leaves(body.as_py()):
                yield (row_index, path, field, kind, text, *other_values), len(
                    path
                ) + len(field) + len(text or "")

    return expand_rows(
        documents.select(*passthrough_cols, "refused"),
        parse_batch,
        passthrough_cols,
        _LEAF_FIELDS,
    )


def extract_field_values(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten each `body` that is a single complete JSON object to one row per leaf, prefixed with `passthrough_cols`.

    `path` is the leaf's JSON Pointer, such as `/history/0/minutes`; `field` is the same with `*` for array indices.
    `kind` is `string`, `number`, `boolean`, `null`, or `array` or `object` for an empty container. The value is in
    `text_value`, `number_value` (if finite) or `boolean_value`. For duplicate keys in an object, the last is kept.

    There is no limit on document size or depth. Parsing is eager, and the result is materialized to shared storage.
    """
    retained_cols = [*passthrough_cols, "refused"]
    with session_settings(
        responses.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        roots = parse_objects(responses, *passthrough_cols).withColumnRenamed(
            "value", "node"
        )
        nodes, pass_results = (
            roots.withColumns({"path": F.lit(""), "field": F.lit("")}),
            [],
        )
        while not pass_results or not nodes.isEmpty():
            for _ in range(_FURTHER_LEVELS if pass_results else _FIRST_LEVELS):
                nodes = _explode_level(nodes, retained_cols)
            pass_results.append(
                materialize_as_table(_cast_leaf_values(nodes, retained_cols))
            )
            nodes = pass_results[-1].where(F.col("kind").isNull())
    leaves = reduce(DataFrame.union, pass_results).where(
        F.col("kind").isNotNull() & (F.col("path") != "")
    )
    values = leaves.select(*passthrough_cols, *_LEAF_FIELDS)
    rejected = pass_results[0].where(F.col("refused").isNotNull())
    return (
        values
        if rejected.isEmpty()
        else values.union(
            materialize_as_table(_extract_leaves_fallback(rejected, passthrough_cols))
        )
    )


def _count_documents_per_field(values: DataFrame) -> DataFrame:
    """Count the distinct `documents` that contain each `field_no`.

    Field presence is packed into 64-bit bitmaps, so a document needs only a row or two instead of one per field.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("field_no") % 64).cast("int")
    )
    per_document = values.groupBy(
        "fetch_id", "fetched_at", F.shiftright("field_no", 6).alias("word")
    )
    bitmap_counts = (
        per_document.agg(F.bit_or(bit_mask).alias("bits"))
        .groupBy("word", "bits")
        .count()
    )
    set_bits = bitmap_counts.withColumn(
        "place", F.explode(F.lit(list(range(64))))
    ).where(F.getbit("bits", "place") == 1)
    field_no = (F.col("word") * 64 + F.col("place")).alias("field_no")
    return set_bits.groupBy(field_no).agg(F.sum("count").alias("documents"))


def build_field_inventory(
    values: DataFrame, declared_schemas: Mapping[str, RecordArrays]
) -> DataFrame:
    """Aggregate `extract_field_values` output to counts and first/last seen per `source_table`, `field` and `kind`.

    `status` is `declared` if a declared field has the expected type or is null, `other_kind` on a type mismatch, and
    `undeclared` if no table reads the field. This surfaces schema drift in the API: new fields and type changes.
    """
    expected_kinds = {
        f"{log}/{array}/*/{name}": _KINDS.get(spark_type, "number")
        for log, array_schemas in declared_schemas.items()
        for array, fields in array_schemas.items()
        for name, spark_type in fields.items()
    }
    kind_by_field = F.map_from_arrays(
        F.lit(list(expected_kinds)), F.lit(list(expected_kinds.values()))
    )
    expected_kind = F.try_element_at(kind_by_field, F.concat("source_table", "field"))
    matches_schema = F.col("kind").isin(expected_kind, F.lit("null"))
    key_cols = ["source_table", "field", "kind"]
    totals = values.groupBy(*key_cols).agg(
        F.count("*").alias("occurrences"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    totals = materialize_as_table(
        totals.orderBy(*key_cols).withColumn(
            "field_no", F.monotonically_increasing_id()
        )
    )
    field_ids = totals.select(
        "field_no", *(F.col(name).alias(f"_{name}") for name in key_cols)
    )
    join_condition = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols]
    document_counts = _count_documents_per_field(
        values.join(broadcast_if_small(field_ids, totals.count()), join_condition)
    )
    return totals.join(document_counts, "field_no").select(
        *key_cols,
        F.when(expected_kind.isNull(), "undeclared")
        .when(matches_schema, "declared")
        .otherwise("other_kind")
        .alias("status"),
        *("documents", "occurrences", "first_seen", "last_seen"),
    )
