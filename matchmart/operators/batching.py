"""Size-bounded output batches for Python workers, regardless of how much one input row produces."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000

# Pairs of (value, estimated size in bytes).
SizedValues = Iterable[tuple[Any, int]]


def bounded_batches(values: SizedValues) -> Iterator[list]:
    """Yield the values in batches, flushing as soon as a batch reaches `BATCH_BYTES` or `BATCH_ROWS`."""
    batch, total_bytes = [], 0
    for value, size in values:
        batch.append(value)
        total_bytes += size
        if total_bytes >= BATCH_BYTES or len(batch) == BATCH_ROWS:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch


def expand_rows(
    df: DataFrame,
    expand_fn: Callable[[pa.RecordBatch], SizedValues],
    keep_cols: Sequence[str],
    new_cols: Mapping[str, pa.DataType],
) -> DataFrame:
    """Apply a table function. `expand_fn` yields sized tuples of an input row's index in its batch and `new_cols`."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for output_rows in bounded_batches(expand_fn(batch)):
                indices, *columns = map(
                    pa.array, zip(*output_rows), (pa.int32(), *new_cols.values())
                )
                yield pa.record_batch(
                    [*batch.select(keep_cols).take(indices).columns, *columns],
                    [*keep_cols, *new_cols],
                )

    schema = StructType(
        [*df.select(*keep_cols).schema, *from_arrow_schema(pa.schema(new_cols))]
    )
    return df.mapInArrow(expand_batches, schema)
