"""Predict labels that rules cannot impute: the sales channel, and items that share a price."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from salesprep.functions.dates import day_name, nullify_placeholder_date, month_name
from salesprep.functions.labels import nullify_missing_label, is_known
from salesprep.metrics import observe_metrics
from salesprep.models import naive_bayes
from salesprep.operators.joins import Lookup
from salesprep.rules import LOCATIONS, ITEMS_BY_SHARED_PRICE
from salesprep.schema import KEY
from salesprep.sources.store import TableStore


@dataclass(frozen=True)
class BinaryLabelSpec:
    """A binary label and the features used to predict it.

    Attributes:
        column: The label column to predict.
        first, second: The two candidate classes for a sale; null if the sale is out of scope.
        features: Feature expressions, assumed conditionally independent given the label.
        baseline_column: The grouping column for the majority-class baseline.
    """

    column: str
    first: Column
    second: Column
    features: Mapping[str, Column]
    baseline_column: str


def channel_choice() -> BinaryLabelSpec:
    """Build the spec for predicting in-store or takeaway from item, weekday and payment method."""
    item_or_price = coalesce(
        nullify_missing_label(col("item")), col("price_per_unit").cast("string")
    )
    features = {
        "item_or_price": item_or_price,
        "weekday": day_name(nullify_placeholder_date(col("transaction_date"))),
        "payment_method": nullify_missing_label(col("payment_method")),
    }
    return BinaryLabelSpec(
        "location", *map(lit, LOCATIONS), features, baseline_column="item"
    )


def staple_choice() -> BinaryLabelSpec:
    """Build the spec for predicting one of two equally priced items from the channel and month."""
    price = col("price_per_unit")
    first, second = (
        coalesce(
            *(
                when(price == shared_price, pair[i])
                for shared_price, pair in ITEMS_BY_SHARED_PRICE.items()
            )
        )
        for i in (0, 1)
    )
    channel, payment = (
        nullify_missing_label(col(name)) for name in ("location", "payment_method")
    )
    # The payment method is only a proxy for the channel, so using both would double-count it.
    features = {
        "channel_or_payment": coalesce(channel, payment),
        "month": month_name(nullify_placeholder_date(col("transaction_date"))),
    }
    return BinaryLabelSpec("item", first, second, features, baseline_column="location")


def predict_label(
    store: TableStore, sales: DataFrame, spec: BinaryLabelSpec, holdout_from: date
) -> DataFrame:
    """Train on labelled sales, then score the unlabelled sales and the holdout set.

    Labelled sales dated ``holdout_from`` or later are held out. The model is stored as
    ``<column>_model`` and read back for scoring. The returned table ``<column>_predictions`` has
    the ``actual`` label for holdout rows, the ``predicted`` label, and ``second_chance``, the
    probability of the second class. The record of the same name holds the holdout accuracy of the
    model and of the baseline.
    """
    label = col(spec.column)
    actual = col("actual")
    first, second = col("first"), col("second")
    eligible_df = (
        sales.withColumns({"first": spec.first, "second": spec.second})
        .filter(first.isNotNull())
        .withColumn("actual", when(label.isin(first, second), label))
    )
    is_holdout = (col("transaction_date") >= holdout_from.isoformat()).eqNullSafe(True)
    training_df = eligible_df.filter(actual.isNotNull() & ~is_holdout)
    scoring_df = eligible_df.filter(
        (actual.isNotNull() & is_holdout) | ~is_known(label)
    )

    baseline_key = struct(first, spec.baseline_column)
    second_is_majority = 2 * count_if(actual == second) > count("*")
    baseline = Lookup.measure(
        training_df.groupBy(baseline_key.alias("_group")).agg(
            second_is_majority.alias("favours_second")
        )
    )

    model_table = f"{spec.column}_model"
    predictions_table = f"{spec.column}_predictions"
    with store.update() as update:
        update.replace(
            model_table,
            naive_bayes.train(training_df, actual == second, first, spec.features),
        )
        weights = update.read(model_table)
        scored_df = naive_bayes.score(
            scoring_df, weights, first, spec.features, "second_chance"
        )
        prediction_columns = {
            "predicted": when(col("second_chance") > 0.5, second).otherwise(first),
            "baseline": when(col("favours_second"), second).otherwise(first),
        }
        predictions_df, observation = observe_metrics(
            baseline.join(scored_df, {"_group": baseline_key})
            .withColumns(prediction_columns)
            .select(
                KEY, "price_per_unit", "actual", *prediction_columns, "second_chance"
            ),
            held_out_rows=count(actual),
            accuracy=avg((col("predicted") == actual).cast("int")),
            baseline_accuracy=avg((col("baseline") == actual).cast("int")),
        )
        update.replace(predictions_table, predictions_df)
        update.records[predictions_table] = observation.get
    return update.read(predictions_table)
