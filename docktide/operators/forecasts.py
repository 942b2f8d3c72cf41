"""Forecast each station's hourly occupancy and stockout risk from the previous hour.

A single model covers all stations. It is trained on the hours before the test day and scores each
hour of that day using only readings from before the predicted hour.
"""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.operators.fact import BIKES
from docktide.session import materialize

_REGULARISATION = 1e-4


def build_hourly_examples(fact: DataFrame) -> DataFrame:
    """Pair each station-hour (`outcome`) with the previous one (`before`); drop unpaired hours."""
    # Weights double every minute, so the hour's last few readings dominate the weighted mean.
    weight = F.pow(2.0, F.pmod("last_reported", F.lit(clock.HOUR)) / clock.MINUTE)
    hour_start = clock.period_start("last_reported", clock.HOUR).alias("hour_start")
    hourly = fact.groupBy("station_id", hour_start).agg(
        F.struct(
            F.avg("occupancy_rate").alias("occupancy"),
            F.avg("is_empty").alias("empty_share"),
            F.min(BIKES).alias("fewest_bikes"),
            F.max(BIKES).alias("most_bikes"),
            (F.sum(weight * F.col("occupancy_rate")) / F.sum(weight)).alias(
                "closing_occupancy"
            ),
            (F.sum(weight * F.col(BIKES)) / F.sum(weight)).alias("closing_bikes"),
        ).alias("measured")
    )
    roles = F.array(
        F.struct(F.col("hour_start").alias("target"), F.lit("outcome").alias("role")),
        F.struct(
            (F.col("hour_start") + clock.HOUR).alias("target"),
            F.lit("before").alias("role"),
        ),
    )
    paired = (
        hourly.select("station_id", "measured", F.inline(roles))
        .groupBy(F.col("target").alias("hour_start"), "station_id")
        .agg(
            F.max(F.when(F.col("role") == "outcome", F.col("measured"))).alias(
                "outcome"
            ),
            F.max(F.when(F.col("role") == "before", F.col("measured"))).alias("before"),
        )
    )
    return paired.dropna()


def occupancy_forecast(fact: DataFrame, test_day: date) -> DataFrame:
    """Return previous, actual and predicted mean occupancy for each station-hour of `test_day`."""
    previous_occupancy = F.col("before.occupancy")
    predictions = _fit_and_predict(
        fact,
        test_day,
        F.col("outcome.occupancy"),
        "gaussian",
        untrained=previous_occupancy,
    )
    return predictions.select(
        "station_id",
        "hour_timestamp",
        previous_occupancy.alias("previous_occupancy"),
        F.col("outcome.occupancy").alias("actual_occupancy"),
        F.col("prediction").alias("predicted_occupancy"),
    )


def stockout_risk(fact: DataFrame, test_day: date) -> DataFrame:
    """Return the actual stockout flag and predicted risk for each station-hour of `test_day`."""
    had_stockout = (F.col("outcome.empty_share") > 0).cast("int")
    previous_empty_share = F.col("before.empty_share")
    predictions = _fit_and_predict(
        fact, test_day, had_stockout, "binomial", untrained=previous_empty_share
    )
    return predictions.select(
        "station_id",
        "hour_timestamp",
        had_stockout.alias("ran_empty"),
        F.col("prediction").alias("risk"),
    )


def _fit_and_predict(
    fact: DataFrame, test_day: date, label: Column, family: str, untrained: Column
) -> DataFrame:
    """Fit a GLM and return the test day's examples with a `prediction` in [0, 1].

    Falls back to `untrained` if the training set is empty or its labels are constant.
    """
    test_start = clock.to_epoch_seconds(test_day)
    features = _feature_columns()
    examples = build_hourly_examples(
        fact.filter(F.col("last_reported") < test_start + clock.DAY)
    )
    examples = materialize(examples).withColumns(
        {**features, "label": _clamp_to_unit_interval(label)}
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    train_set = examples.filter(F.col("hour_start") < test_start)
    test_set = examples.filter(F.col("hour_start") >= test_start)

    if train_set.agg(F.max("label") > F.min("label")).first()[0]:
        estimator = GeneralizedLinearRegression(
            family=family, regParam=_REGULARISATION, tol=1e-2
        )
        test_set = estimator.fit(train_set).transform(test_set)
    else:
        test_set = test_set.withColumn("prediction", untrained)
    return test_set.withColumns(
        {
            "hour_timestamp": F.timestamp_seconds("hour_start"),
            "prediction": _clamp_to_unit_interval(F.col("prediction")),
        }
    )


def _feature_columns() -> dict[str, Column]:
    previous_hour = F.col("before")
    angle = clock.hour_of_day("hour_start") * (2 * math.pi / 24)

    def log_transform(count: Column) -> Column:
        return F.log1p(F.greatest(count, F.lit(0)))

    return {
        "occupancy": _clamp_to_unit_interval(previous_hour.occupancy),
        "closing_occupancy": _clamp_to_unit_interval(previous_hour.closing_occupancy),
        "empty_share": previous_hour.empty_share,
        "closing_bikes": log_transform(previous_hour.closing_bikes),
        "fewest_bikes": log_transform(previous_hour.fewest_bikes),
        "swing": log_transform(
            previous_hour.most_bikes.cast("long") - previous_hour.fewest_bikes
        ),
        "hour_sine": F.sin(angle),
        "hour_cosine": F.cos(angle),
    }


def _clamp_to_unit_interval(value: Column) -> Column:
    """Clamp to [0, 1], since negative counts in the feed can push occupancy out of range."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
