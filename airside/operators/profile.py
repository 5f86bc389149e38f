"""Multi-column data profiles, each computed in a single scan of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit

from airside.functions.aggregates import percent
from airside.operators.frequencies import Frequencies
from airside.operators.joins import add_missing_labels
from airside.operators.reshape import explode_variants, union_all


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column, also as a percentage of all rows and of non-null rows."""
    n_rows = col("n_rows")
    n_non_null = col("n_present")
    return (
        df.selectExpr(
            "count(*) AS n_rows",
            *[f"count(`{name}`) AS `{name}`" for name in df.columns],
        )
        .unpivot("n_rows", None, "column_name", "n_present")
        .select(
            "column_name",
            n_rows,
            (n_rows - n_non_null).alias("n_null"),
            percent(n_rows - n_non_null, n_rows).alias("pct_of_rows"),
            percent(n_rows - n_non_null, n_non_null).alias("pct_of_non_null"),
        )
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    counts = df.agg(*[count_distinct(name).alias(name) for name in columns])
    return counts.unpivot([], list(columns), "column_name", "n_distinct")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    measures = df.unpivot([], list(columns), "column_name", "measure")
    summary = Frequencies.of(measures, "measure", ["column_name"]).summary()
    return add_missing_labels(summary, "column_name", columns).select(
        "column_name",
        coalesce("n", lit(0)).alias("n"),
        col("mean").alias("mean_value"),
        col("sd").alias("sd_value"),
        col("min").alias("min_value"),
        "q1",
        col("median").alias("median_value"),
        "q3",
        col("max").alias("max_value"),
    )


def group_stats(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``min``, ``max`` and ``mean`` of the non-null values for each group and ``measure``."""
    stats = {"n": count, "min": F.min, "max": F.max, "mean": avg}
    wide = df.groupBy(*keys).agg(
        *[
            aggregate(measure).alias(f"{name}_{measure}")
            for measure in measures
            for name, aggregate in stats.items()
        ]
    )
    per_measure = explode_variants(
        {"measure": lit(measure), **{name: col(f"{name}_{measure}") for name in stats}}
        for measure in measures
    )
    return wide.select(*keys, per_measure)


def symmetric_difference(**tables: DataFrame) -> DataFrame:
    """Return the distinct rows found in exactly one of the named tables, with that table's name as ``only_in``."""
    tagged = union_all(
        df.withColumn("source", lit(index)) for index, df in enumerate(tables.values())
    )
    columns = tagged.drop("source").columns
    sources = tagged.groupBy(*columns).agg(
        F.min("source").alias("first"), F.max("source").alias("last")
    )
    return sources.where(col("first") == col("last")).select(
        *columns, lit(list(tables))[col("first")].alias("only_in")
    )
