"""Metrics for rule-based baselines, used to benchmark trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.functions.nulls import all_not_null
from airside.functions.operations import is_late
from airside.operators import metrics
from airside.operators.joins import add_missing_labels
from airside.operators.rolling import (
    AIRPORT_DELAYS,
    CARRIER_DELAYS,
    compute_daily_history,
    with_rolling_features,
)
from airside.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-carrier metrics for the baseline that predicts a late arrival for every late departure."""
    flights = read_table(spark, data_dir, "flights").where(
        all_not_null("op_unique_carrier", "dep_delay", "arr_delay")
    )
    label = is_late(col("arr_delay"))
    prediction = is_late(col("dep_delay"))
    return metrics.binary_scores(
        flights, label, prediction, ["op_unique_carrier"]
    ).drop("roc_auc")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC for departure delay, taxi-out time and late departure as predictors of late arrival."""
    score_cols = ["dep_delay", "taxi_out", "departed_late"]
    flights = read_table(spark, data_dir, "flights").withColumns(
        {
            "arrived_late": is_late(col("arr_delay")),
            "departed_late": is_late(col("dep_delay")).cast("double"),
        }
    )
    scores = flights.unpivot("arrived_late", score_cols, "score_name", "score")
    auc_df = metrics.area_under_roc(scores, "arrived_late", "score", ["score_name"])
    return add_missing_labels(auc_df, "score_name", score_cols).fillna(
        {"n_positive": 0, "n_negative": 0}
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive forecasts of arrival delay: departure delay and the lagged airport and carrier means."""
    forecast_cols = [
        "dep_delay",
        "airport_30d_avg_arr_delay",
        "carrier_30d_avg_arr_delay",
    ]
    flights = read_table(spark, data_dir, "flights")
    features = with_rolling_features(
        flights,
        history=compute_daily_history(flights, (AIRPORT_DELAYS, CARRIER_DELAYS)),
    )
    forecasts = features.unpivot("arr_delay", forecast_cols, "forecast", "minutes")
    scores = metrics.regression_scores(
        forecasts, col("arr_delay"), col("minutes"), ["forecast"]
    )
    return add_missing_labels(
        scores.drop("mean_prediction"), "forecast", forecast_cols
    ).fillna({"n": 0})
