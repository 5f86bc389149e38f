"""Read and write the airline tables, enforcing their declared schemas on read."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.sources import schemas

SQL_TABLES = ("flights", "flights_test", "passengers", "fuel_consumption")

# Per-type sentinels that never occur in real data. Streaming reads use them as defaults for missing columns.
_MISSING_COLUMN_SENTINELS = {
    schemas.BIGINT: "-9223372036854775783L",
    schemas.INT: "-2147483629",
    schemas.DOUBLE: "-1.7976931348623E308D",
    schemas.DATE: "DATE'+5000000-01-01'",
    schemas.STRING: "'<column absent from file>'",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def resolve_path(data_dir: str, path: str) -> str:
    """Resolve a relative path against ``data_dir``. Absolute paths and URLs are returned unchanged."""
    return path if re.match(r"/|\w+:/", path) else f"{data_dir}/{path}"


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns raise an error instead of being null-filled."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in actual_cols]
    if missing_cols:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing_cols)}")
    return df.to(schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data from ``path`` and enforce ``schema``."""
    return enforce_schema(spark.read.parquet(path), schema, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` and enforce its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide weather sheet, which can have any number of city columns."""
    path = table_path(data_dir, "weather")
    weather_df = spark.read.parquet(path)
    return enforce_schema(
        weather_df, schemas.weather_sheet_schema(weather_df.columns), path
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the named table as a stream of the Parquet files that arrive in its directory.

    If a file is missing a column that the job uses, its micro-batch fails and is not committed. Spark would
    otherwise read that column as nulls, so each column has a sentinel default that is used to detect it.
    """
    read_schema, validation_exprs = StructType(), []
    for field in schemas.TABLES[name]:
        sentinel = _MISSING_COLUMN_SENTINELS[field.dataType]
        error_expr = f"raise_error(concat(_metadata.file_path, ' lacks the column {field.name}'))"
        read_schema.add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
        )
        validation_exprs.append(
            f"if({field.name} = {sentinel}, {error_expr}, {field.name}) AS {field.name}"
        )
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, name)).selectExpr(*validation_exprs)


def run_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against ``SQL_TABLES``. Only the tables named in the query need to exist."""
    for name in SQL_TABLES:
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing output, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_partitioned_table(
    spark: SparkSession, path: str, partition_col: str
) -> None:
    """Create a partitioned table's directory if it does not exist, so that the table can be read while empty."""
    empty_df = spark.range(0, numPartitions=1)
    empty_df.withColumn(partition_col, empty_df.id).write.parquet(
        path, mode="ignore", partitionBy=partition_col
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def save_settings(spark: SparkSession, settings: Mapping[str, Any], path: str) -> None:
    """Write a model's settings as JSON to any file system that Spark supports."""
    create_small_df(spark, [[json.dumps(settings)]], "json string").write.mode(
        "overwrite"
    ).text(f"{path}/settings")


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the settings written by :func:`save_settings`, or return an empty dict if the write was interrupted."""
    row = spark.read.text(f"{path}/settings").first()
    return json.loads(row[0]) if row else {}
