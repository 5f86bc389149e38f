"""Helpers that build small tables and compare results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airside.sources import schemas
from airside.sources.tables import create_small_df

TABLE_NAMES = (*schemas.TABLES, "weather")
ID_COLUMNS = ("flight_id", "line_id", "row_no")


def arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling in missing IDs with row numbers."""
    if name == "weather":
        cities = dict.fromkeys(
            key for row in rows for key in row if key not in schemas.WEATHER_DAYS.names
        )
        schema = pa.schema(
            [
                *to_arrow_schema(schemas.WEATHER_DAYS),
                *[(city, pa.string()) for city in cities],
            ]
        )
    else:
        schema = to_arrow_schema(schemas.TABLES[name])
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [dict.fromkeys(ID_COLUMNS, i) | row for i, row in enumerate(rows, 1)], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name in TABLE_NAMES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_stream_file(data_dir: Path, name: str, rows: Sequence[Mapping]) -> str:
    """Add a Parquet file to a table's streaming source directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def points(
    spark: SparkSession,
    vectors: Sequence[Sequence[float]],
    labels: Sequence[int] | None = None,
) -> DataFrame:
    """Create a DataFrame of labelled feature vectors with sequential IDs starting at 0."""
    rows = zip(
        range(len(vectors)),
        np.asarray(vectors, dtype=float).tolist(),
        labels or [0] * len(vectors),
    )
    return create_small_df(spark, rows, "id long, vector array<double>, label int")


def index_by_flight_id(table: pa.Table) -> pd.DataFrame:
    return table.to_pandas().set_index("flight_id").sort_index()


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def save_extract_files(data_dir: str, output_dir: Path) -> list[str]:
    """Recreate the raw extract files from ``flight_extract_lines`` and return all lines."""
    output_dir.mkdir()
    rows = sorted(
        read_rows(data_dir, "flight_extract_lines"),
        key=itemgetter("file_name", "line_no"),
    )
    for name, lines in groupby(rows, itemgetter("file_name")):
        (output_dir / Path(name).name).write_text(
            "".join(f"{line['line_text']}\n" for line in lines), encoding="utf-8"
        )
    return [row["line_text"] for row in rows]


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _normalize_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert _normalize_column_types(actual) == _normalize_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sortable = [field for field in actual.schema if not pa.types.is_list(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda field: _is_inexact(field.type))
    ]
    for field, actual_col, expected_col in zip(
        actual.schema, actual.sort_by(order).columns, expected.sort_by(order).columns
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        if _is_inexact(field.type):
            actual_col, expected_col = (
                np.array(col.drop_null().to_pylist())
                for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


@contextmanager
def started[T](
    steps: Mapping[str, Callable[[], T]],
) -> Iterator[Mapping[str, Future[T]]]:
    """Run steps in a thread pool and yield their futures. Small jobs mostly wait, so concurrency saves time."""
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(step) for name, step in steps.items()}
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes for a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
