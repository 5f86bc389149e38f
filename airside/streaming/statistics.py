"""Daily means and rolling statistics, updated incrementally from a stream of flight reports.

Reports can arrive months late and must still be included, so there is no watermark. The state is one row of sums
and counts per key and day, regardless of the number of flights.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, bool_or, count, lit

from airside.functions.nulls import all_not_null
from airside.operators.rolling import (
    DEFAULT_LAG,
    RollingWindow,
    SeriesSpec,
    daily_means,
    roll_observed_days,
)
from airside.sources.workspace import materialize
from airside.streaming.daily_table import DailyTable
from airside.streaming.running import run_stream


def maintain_airport_daily_means(
    flights: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert each origin airport's daily flight count, mean delays and mean taxi-out time into ``airport_days``."""
    keys = ["origin_airport_id", "fl_date"]
    mean_exprs = [
        avg(name).alias(f"avg_{name}")
        for name in ("dep_delay", "arr_delay", "taxi_out")
    ]
    daily_df = (
        flights.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_flights"), *mean_exprs)
    )
    table = DailyTable.open(
        flights.sparkSession, f"{output_dir}/airport_days", daily_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        table.upsert(batch_id, lambda: updates_df)

    run_stream(
        daily_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        interval,
    )
    return table.read()


def _recompute_affected_days(
    existing_df: DataFrame,
    updates_df: DataFrame,
    series: SeriesSpec,
    lag: RollingWindow,
) -> DataFrame:
    """Recompute statistics for the updated days and for later days whose rolling window they affect."""
    unchanged_df = existing_df.select(*updates_df.columns).join(
        updates_df, series.day_keys, "left_anti"
    )
    merged_df = unchanged_df.withColumn("changed", lit(False)).unionByName(
        updates_df.withColumn("changed", lit(True))
    )
    lookback_window = (
        Window.partitionBy(*series.keys)
        .orderBy("fl_date")
        .rowsBetween(lag.bounds[0], 0)
    )
    rolling_df = roll_observed_days(merged_df, series, lag).withColumn(
        "affected", bool_or("changed").over(lookback_window)
    )
    return materialize(rolling_df.where("affected").drop("changed", "affected"))


def maintain_rolling_statistics(
    flights: DataFrame,
    series: SeriesSpec,
    output_dir: str,
    lag: RollingWindow = DEFAULT_LAG,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the daily means and lagged statistics for ``series`` into a table named ``series.name``.

    When a late report updates or adds an earlier day, every affected later day is recomputed.
    """
    daily_df = daily_means(flights, series)
    schema = daily_df.withColumns(dict.fromkeys(series.features, lit(0.0))).schema
    table = DailyTable.open(
        flights.sparkSession, f"{output_dir}/{series.name}", schema, series.day_keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        table.upsert(
            batch_id,
            lambda: _recompute_affected_days(table.read(), updates_df, series, lag),
        )

    run_stream(
        daily_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        interval,
    )
    return table.read().select(*series.day_keys, *series.features)
