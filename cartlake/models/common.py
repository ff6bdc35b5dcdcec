"""Shared helpers for predictive models: date filters, feature transforms and a classifier."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, zeroifnull

from cartlake.functions.numbers import lenient_int, price_amount
from cartlake.functions.time import utc_midnight
from cartlake.operators.copies import union_all
from cartlake.sources.scratch import materialize


def events_before(events: DataFrame, cutoff: date) -> DataFrame:
    """Return events before ``cutoff``, excluding null timestamps, which could be from any time."""
    return events.filter(col("timestamp") < utc_midnight(cutoff))


def events_between(events: DataFrame, start: date, end: date) -> DataFrame:
    """Return events from ``start`` (inclusive) to ``end`` (exclusive)."""
    return events_before(events, end).filter(col("timestamp") >= utc_midnight(start))


def offer_features(available: Column, price: Column) -> dict[str, Column]:
    """Build feature columns from an item's raw availability and price values."""
    amount = price_amount(price)
    return {
        "sold_out": lenient_int(available).eqNullSafe(0).cast("double"),
        "unpriced": amount.isNull().cast("double"),
        "log_price": log_count(amount),
    }


def log_count(count: Column | str) -> Column:
    """Apply log1p to dampen outliers such as best sellers and crawlers, treating null as 0."""
    return log1p(zeroifnull(count))


def to_micro_units(value: Column) -> Column:
    """Convert to integer millionths, making sums order-independent and tie-breaks deterministic."""
    return (value * 1e6).cast("bigint")


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label_col`` on numeric features.

    One all-zero example per class is added, as in Laplace smoothing. The effect on real data is
    negligible, but it allows training when the input is empty or has only one class.
    """
    labelled = train_df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    prior = train_df.sparkSession.range(2, numPartitions=1).toDF("label")
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        # With few features this converges in a few iterations; LogisticRegression takes dozens.
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="probability"
        ),
    ]
    return Pipeline(stages=stages).fit(
        union_all([materialize(labelled, "examples"), prior]).fillna(0.0)
    )


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a :func:`fit_classifier` model."""
    return model.transform(df).drop("features")
