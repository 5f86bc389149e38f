"""The whole study in one run: from CSV files to the answers to its ten questions."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from airside.operators.reshape import explode_variants, union_all
from airside.plans.analyses import (
    carriers,
    delays,
    distribution,
    times_of_day,
    traffic,
    weather,
)
from airside.session import run_concurrently
from airside.sources.csv_tables import CsvSource, import_tables
from airside.sources.tables import resolve_path, save_table
from airside.sources.workspace import resolve_output_dir

# The analyses, with the columns that identify a row of their result.
QUESTIONS = {
    distribution.delay_distribution: ["cleaning"],
    delays.monthly_delay: ["month"],
    weather.weather_delay: ["weather_code"],
    times_of_day.taxi_by_time: ["direction", "bin_hours"],
    delays.delay_propagation: [],
    traffic.state_traffic: ["state"],
    delays.speed_when_late: [],
    times_of_day.haul_peak_hour: ["haul", "take_off_hr"],
    traffic.busiest_airports: ["year", "airport_id"],
    carriers.fuel_vs_delay: [],
}


def _unpivot_result(analysis: str, result: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per cell of a result outside its key."""
    cells = explode_variants(
        {
            "figure": lit(name),
            "number_value": (lit(None) if kind == "string" else col(name)).cast(
                "double"
            ),
            "text_value": (col(name) if kind == "string" else lit(None)).cast("string"),
        }
        for name, kind in result.dtypes
        if name not in key
    )
    return result.select(
        lit(analysis).alias("analysis"), concat_ws("|", *key).alias("row_key"), cells
    )


def run_study(
    spark: SparkSession, sources: Mapping[str, CsvSource], output: str
) -> DataFrame:
    """As :func:`study_from_csv`, with the five sources given by table name."""
    import_tables(spark, sources, f"{output}/tables")

    def answer(
        analysis: Callable[[SparkSession, str], DataFrame], key: Sequence[str]
    ) -> DataFrame:
        result = save_table(
            analysis(spark, f"{output}/tables"), f"{output}/results/{analysis.__name__}"
        )
        return _unpivot_result(analysis.__name__, result, key)

    return union_all(
        run_concurrently(
            spark, [partial(answer, *question) for question in QUESTIONS.items()]
        )
    )


def study_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    flights: str,
    passengers: str,
    fuel: str,
    weather_sheet: str,
    airports: str,
    output: str | None = None,
) -> DataFrame:
    """Answer the ten study questions from CSV files. Each source is a file, folder or pattern in the data folder.

    Writes the typed ``tables`` with their quarantine, and one table per analysis under ``results``. Returns all
    their figures in one long table: ``analysis``, ``row_key``, ``figure``, and ``number_value`` or ``text_value``.
    """
    names = ("flights", "passengers", "fuel_consumption", "weather", "airport_lookup")
    paths = [
        resolve_path(data_dir, path)
        for path in (flights, passengers, fuel, weather_sheet, airports)
    ]
    return run_study(
        spark,
        dict(zip(names, paths)),
        resolve_output_dir(spark, "study_from_csv", output),
    )
