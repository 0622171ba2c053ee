"""Shared ML training utilities. Examples have ``service_date`` and ``is_training`` columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    get,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    zeroifnull,
)

FOLDS = 4
PRIOR_EXAMPLES = 5
REGULARIZATION = 0.01

# Floating-point sums across partitions vary slightly between runs; rounding keeps weights stable.
WEIGHT_DIGITS = 6


def with_group_mean(
    examples: DataFrame,
    source: DataFrame,
    output_col: str,
    keys: Sequence[str],
    value_col: str,
    prior: Column,
) -> DataFrame:
    """Add the per-key mean of the integer ``value_col`` over the training rows of ``source``.

    This is smoothed target encoding: the mean shrinks toward ``prior`` for small groups and equals
    ``prior`` for unseen keys. Training dates are split into folds, and each training example gets
    the out-of-fold mean to prevent target leakage.
    """
    fold = pmod(unix_date("service_date"), lit(FOLDS))
    fold_values = [
        when(fold != held_out, col(value_col)) for held_out in range(FOLDS)
    ] + [col(value_col)]
    totals = (
        struct(F.sum(value).alias("sum"), count(value).alias("count"))
        for value in fold_values
    )
    group_stats = (
        source.where("is_training").groupBy(*keys).agg(array(*totals).alias("_totals"))
    )
    group_stats = group_stats.select(struct(*keys).alias("_group"), "_totals")
    fold_stats = get("_totals", when(col("is_training"), fold).otherwise(FOLDS))
    smoothed_mean = (zeroifnull(fold_stats["sum"]) + PRIOR_EXAMPLES * prior) / (
        zeroifnull(fold_stats["count"]) + PRIOR_EXAMPLES
    )
    joined = examples.join(group_stats, struct(*keys) == col("_group"), "left")
    return joined.withColumn(output_col, smoothed_mean).drop("_group", "_totals")


def compute_training_mean(examples: DataFrame, value_col: str) -> float | None:
    """Return the mean of a column over the training examples, or None if there are none."""
    return examples.where("is_training").agg(avg(value_col)).first()[0]


def fit_linear(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a ridge regression to the training examples and return its prediction expression."""
    return _fit(
        LinearRegression(regParam=REGULARIZATION, solver="normal"),
        examples,
        feature_cols,
        label_col,
    )


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression to the training examples and return its probability expression."""
    estimator = LogisticRegression(regParam=REGULARIZATION, family="binomial", tol=1e-4)
    return 1 / (1 + exp(-_fit(estimator, examples, feature_cols, label_col)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> Column:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.setLabelCol(label_col).fit(
        assembler.transform(examples.where("is_training"))
    )
    terms = (
        round(float(weight), WEIGHT_DIGITS) * col(name)
        for weight, name in zip(model.coefficients.toArray(), feature_cols)
    )
    return sum(terms, lit(round(model.intercept, WEIGHT_DIGITS)))
