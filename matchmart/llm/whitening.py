"""PCA whitening for embeddings: project onto the principal components and scale to unit variance.

The first pass computes the mean. In the second, each task sums the outer products of its centred vectors, and
Spark aggregates the partial sums into the covariance matrix. Only that matrix is collected, and its size depends
only on the dimension. The leading components are broadcast, so projection needs no shuffle.
"""

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.eigenpairs import leading_eigenpairs
from matchmart.operators.reshape import with_column_evaluated_once

_BLOCK_ENTRIES = 1 << 20
# Components below this explained variance ratio are treated as rounding error.
_MIN_VARIANCE_RATIO = 1e-13


class WhiteningModel(NamedTuple):
    """PCA whitening model fitted on `count` vectors.

    `components` has one unit-norm column per entry of `variances`, which is sorted in descending order.
    For integer vectors, `sums` are exact, or null on overflow.
    """

    count: int
    sums: list[int | float | None]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def project(self, block: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of a matrix of row vectors. Zero-variance components map to 0."""
        return (block - self.mean) @ (
            self.components / np.sqrt(np.where(self.variances, self.variances, np.inf))
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers. The result is never null."""
    # Spark orders NaN above infinity.
    is_bounded = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    # A finite vector has no NaN, so array_contains returns null if any element is null and false otherwise.
    has_no_nulls = ~F.array_contains(vector, float("nan"))
    return F.coalesce(has_no_nulls & F.coalesce(is_bounded, F.lit(True)), F.lit(False))


def quantize(vector: Column, scale: int = 256) -> Column:
    """Multiply a finite vector by `scale`, floor it and clamp it to 64 bits, so near-duplicates become equal."""
    return F.transform(vector, lambda value: F.floor(value.cast("double") * scale))


def _blocks(vectors: pa.Array, dim: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size, zero-padded or truncated to `dim` columns."""
    rows_per_block = max(1, _BLOCK_ENTRIES // max(dim, 1))
    for start in range(0, len(vectors), rows_per_block):
        chunk = vectors.slice(start, rows_per_block)
        lengths = chunk.value_lengths().fill_null(0).to_numpy()
        block = np.zeros((len(chunk), max(dim, lengths.max())))
        block[np.arange(block.shape[1]) < lengths[:, None]] = chunk.flatten().to_numpy()
        yield block[:, :dim]


def _mean_outer_product(
    vectors: DataFrame,
    model: WhiteningModel,
    centre_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the mean outer product of the vectors after `centre_fn`. Each task emits only the upper triangle."""
    input_dim = len(model.mean)
    output_dim = centre_fn(np.zeros((0, input_dim))).shape[1]

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((output_dim, output_dim))
        for batch in batches:
            for centred in map(centre_fn, _blocks(batch["vector"], input_dim)):
                partial_sum += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(partial_sum))
        yield pa.record_batch(
            {"cell": flat_indices, "product": partial_sum.ravel()[flat_indices]}
        )

    sums = (
        vectors.mapInArrow(sum_outer_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((output_dim, output_dim))
    upper.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return (upper + np.triu(upper, 1).T) / max(model.count, 1)


def _select_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("vector")).where(is_finite(F.col("vector")))


def fit_whitening(df: DataFrame, column: str, num_components: int) -> WhiteningModel:
    """Fit up to `num_components` principal components on the vectors in `column`, using the population covariance.

    Null vectors and vectors with null or non-finite elements are skipped, and shorter vectors are zero-padded to
    the maximum length. Rows are not deduplicated. Tied variances get an arbitrary orthonormal basis of their
    eigenspace, and constant directions have variance 0. Empty input produces a model with no components.
    The input is scanned twice, and other columns are ignored.
    """
    vectors = _select_finite_vectors(df, column)
    by_position = vectors.select(F.posexplode_outer("vector")).groupBy("pos")
    stats = by_position.agg(
        F.count("*").alias("n"),
        F.try_sum("col").alias("sum"),
        F.avg("col").alias("mean"),
    ).collect()
    count = sum(row.n for row in stats if not row.pos)
    stats = sorted(row for row in stats if row.pos is not None)
    mean = np.array([row.mean * (row.n / count) for row in stats])
    model = WhiteningModel(
        count,
        [row.sum for row in stats],
        mean,
        np.zeros((len(mean), 0)),
        np.zeros(0),
        0.0,
    )

    covariance = _mean_outer_product(vectors, model, lambda block: block - mean)
    variances, eigenvectors = leading_eigenpairs(covariance, num_components)
    variances[variances <= _MIN_VARIANCE_RATIO * covariance.trace()] = 0
    return model._replace(
        components=eigenvectors,
        variances=variances,
        total_variance=float(covariance.trace()),
    )


def whiten(df: DataFrame, column: str, model: WhiteningModel) -> DataFrame:
    """Filter to rows with a finite vector in `column` and add its whitened coordinates as the array `whitened`.

    Vectors are zero-padded or truncated to the fitted dimension. Duplicate rows and other columns are preserved,
    except that an existing `whitened` column is overwritten. Empty input produces empty output.
    """
    # Broadcast a plain tuple: classes are pickled by module name, and executors may not have this module.
    broadcast_model = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("array<double>")
    def project_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = WhiteningModel(*broadcast_model.value)
        for batch in batches:
            for block in map(
                local_model.project, _blocks(batch, len(local_model.mean))
            ):
                yield pa.ListArray.from_arrays(
                    np.arange(len(block) + 1) * block.shape[1], block.ravel()
                )

    finite_df = with_column_evaluated_once(df, column, F.col(column)).where(
        is_finite(F.col(column))
    )
    return with_column_evaluated_once(finite_df, "whitened", project_vectors(column))


def compute_whitening_error(df: DataFrame, column: str, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    `df` must be the data the model was fitted on. Zero-variance components cannot be whitened and should remain 0.
    """
    covariance = _mean_outer_product(
        _select_finite_vectors(df, column), model, model.project
    )
    return float(np.abs(covariance - np.diag(model.variances > 0)).max(initial=0))


def scaled_squared_distance(
    vector: Column, model: WhiteningModel, data_type: str = "bigint"
) -> Column:
    """Return an integer vector's squared distance from the mean, multiplied by the squared count.

    The result is exact, or null if it overflows `data_type`.
    """

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(
                F.coalesce(value, F.lit(0)).cast(data_type), F.lit(model.count)
            ),
            total,
        )
        return F.try_multiply(deviation, deviation)

    squares = F.zip_with(
        vector, F.lit(model.sums).cast("array<bigint>"), squared_deviation
    )
    return F.aggregate(squares, F.lit(0).cast(data_type), F.try_add)


def write_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save a model to a new `folder`, so that later vectors, such as search queries, get the same transform."""
    json_values = [
        value.tolist() if isinstance(value, np.ndarray) else value for value in model
    ]
    spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(dict(zip(model._fields, json_values))))
    ).write.text(folder)


def read_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a model saved by `write_whitening`. The round trip is lossless."""
    model_dict = json.loads(spark.read.text(folder).first()[0])
    mean = np.array(model_dict["mean"])
    variances = np.array(model_dict["variances"])
    components = np.reshape(model_dict["components"], (len(mean), len(variances)))
    return WhiteningModel(**model_dict)._replace(
        mean=mean, components=components, variances=variances
    )
