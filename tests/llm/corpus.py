"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Straße ÉCOLE İ 😀 a\xa0b c\x1cd e\x85f \0",
    "same words",
    "same words",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row size part shard slot position first key0 fingerprint root component_id n_words probability kept score
label spans digest matches findings row_no owner host parts identity blocks payload family words count n""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, with at most `num_partitions` partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(num_partitions)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or could collide with an operator's internal columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def random_text(seed: int, num_words: int) -> str:
    """Generate synthetic words mixed with stop words. Different seeds are unlikely to share long n-grams."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
