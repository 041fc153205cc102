"""Fit linear models with Spark ML and convert them to native column expressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.runtime import materialize

# Task completion order affects a fitted weight's least significant bits; rounding makes runs reproducible.
_WEIGHT_DECIMALS = 7


def split_examples(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    features: Sequence[Column | str],
    label_column: str,
    cutoff: date,
    stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Assemble the features and split by `day` into training rows (before `cutoff`) and rows to predict.

    Features are materialized once, unless `stored` says `df` already is; then they are recomputed on each read.
    """
    inputs = F.array(*features).cast("array<double>").alias("inputs")
    examples = df.select(
        *passthrough_columns,
        "day",
        inputs,
        F.col(label_column).cast("double").alias("label")
    )
    examples = examples if stored else materialize(examples)
    training = examples.where(F.col("day") < cutoff).select(
        array_to_vector("inputs").alias("features"), "label"
    )
    return training, examples.where(F.col("day") >= cutoff)


def _linear_predictor(intercept: float, weights: Sequence[float]) -> Column:
    terms = (
        F.col("inputs")[index] * round(float(weight), _WEIGHT_DECIMALS)
        for index, weight in enumerate(weights)
    )
    return sum(terms, F.lit(round(float(intercept), _WEIGHT_DECIMALS)))


def fit_ridge_regression(training: DataFrame, reg_param: float = 0.02) -> Column:
    """Fit a ridge regression in one pass and return its prediction column, or 0 if `training` is empty."""
    if training.isEmpty():
        return F.lit(0.0)
    model = GeneralizedLinearRegression(family="gaussian", regParam=reg_param).fit(
        training
    )
    return _linear_predictor(model.intercept, model.coefficients.toArray())


def fit_logistic_regression(
    training: DataFrame, classes: int, reg_param: float = 0.02
) -> list[Column]:
    """Fit a logistic regression and return class probabilities, or smoothed frequencies if any class is absent."""
    class_counts = training.agg(
        *(F.count_if(F.col("label") == label) for label in range(classes))
    ).first()
    if not all(class_counts):
        return [
            F.lit((count + 1) / (sum(class_counts) + classes)) for count in class_counts
        ]
    model = LogisticRegression(regParam=reg_param, maxIter=15).fit(training)
    logits = [
        _linear_predictor(*class_params)
        for class_params in zip(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )
    ]
    if classes == 2:
        logits.insert(0, F.lit(0.0))
    return [
        1
        / sum(
            (
                F.exp(other_logit - logit)
                for other_logit in logits
                if other_logit is not logit
            ),
            F.lit(1.0),
        )
        for logit in logits
    ]
