"""Name normalisation for fuzzy matching."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_name_text(name: str) -> str:
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char)[0] != "M"
    )
    return " ".join("".join(base_chars).lower().split())


def fold_name(name: Column) -> Column:
    """Lowercase a name, strip accents and normalise whitespace. Null becomes an empty string.

    Uses a Python UDF because Spark SQL has no Unicode decomposition.
    """

    @F.arrow_udf("string")
    def fold_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [_normalize_name_text(text or "") for text in names.to_pylist()],
            pa.string(),
        )

    return fold_names(name)
