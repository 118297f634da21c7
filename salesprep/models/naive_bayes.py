"""Naive Bayes for binary classification with categorical features.

Training is one aggregation and scoring is a few lookup joins. The model is a plain table of
weights that can be inspected to explain any prediction.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit, log, when, zeroifnull

from salesprep.operators.joins import Lookup

# Intercept feature present in every row. Its weight is the prior log-odds of the positive class.
PRIOR = "prior"

# Pseudo-count that shrinks each value's rate toward the prior, limiting the effect of rare values.
_SMOOTHING_ROWS = 20


def train(
    examples: DataFrame,
    outcome: Column,
    segment: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Compute the log-odds ``weight`` for each ``value`` of each ``feature``.

    A separate model is trained per ``segment``. Null values are ignored and get no weight.
    """
    values = _feature_values(features)
    counts = Lookup.measure(
        examples.select(
            segment.alias("segment"), outcome.alias("outcome"), *values.values()
        )
        .toDF("segment", "outcome", *values)
        .unpivot(["segment", "outcome"], list(values), "feature", "value")
        .dropna(subset="value")
        .groupBy("segment", "feature", "value")
        .agg(count("*").alias("rows"), count_if("outcome").alias("positives"))
    )
    row_count = col("rows")
    positives = col("positives")
    prior = col("prior_rate")
    is_prior = col("feature") == PRIOR
    priors = counts.narrow(
        lambda table: table.filter(is_prior).select(
            col("segment").alias("_segment"),
            ((positives + 1) / (row_count + 2)).alias("prior_rate"),
        )
    )
    rate = (positives + prior * _SMOOTHING_ROWS) / (row_count + _SMOOTHING_ROWS)
    weight = when(is_prior, _log_odds(prior)).otherwise(
        _log_odds(rate) - _log_odds(prior)
    )
    weighted = priors.join(counts.rows, {"_segment": col("segment")}).withColumn(
        "weight", weight
    )
    return weighted.drop("prior_rate")


def score(
    df: DataFrame,
    model: DataFrame,
    segment: Column,
    features: Mapping[str, Column],
    name: str,
) -> DataFrame:
    """Add the positive-class probability. It is never null, as unseen values get zero weight."""
    weights = Lookup.measure_stored(
        model.select("segment", "feature", "value", "weight")
    )
    df = df.withColumn(name, lit(0.0))
    for feature, value in _feature_values(features).items():
        df = (
            _feature_weights(weights, feature)
            .join(df, {"_segment": segment, "_value": value})
            .withColumn(name, col(name) + zeroifnull("_weight"))
            .drop("_weight")
        )
    return df.withColumn(name, 1 / (1 + exp(-col(name))))


def _feature_values(features: Mapping[str, Column]) -> dict[str, Column]:
    return {PRIOR: lit("")} | {
        name: value.cast("string") for name, value in features.items()
    }


def _feature_weights(weights: Lookup, feature: str) -> Lookup:
    return weights.narrow(
        lambda table: table.filter(col("feature") == feature)
        .select("segment", "value", "weight")
        .toDF("_segment", "_value", "_weight")
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
