"""Pearson correlation matrices with pairwise deletion of nulls."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from airside.functions.aggregates import total
from airside.operators.line_fit import pearson
from airside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SIDE_MOMENTS = ("mean", "ss", "min", "max")
_PARTITION_MOMENTS_SCHEMA = "pair long, n long, sxy double, " + ", ".join(
    f"{moment}_{side} double" for moment in _SIDE_MOMENTS for side in "ab"
)


def _partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of moments per pair of columns.

    Entry ``[a, b]`` of each matrix describes column ``a`` over the rows where ``b`` is also non-null. A few
    matrix products replace thousands of SQL aggregates.
    """
    n, sums, sum_squares, sum_products = np.zeros((4, width, width))
    shift, (mins, maxs) = np.full((width, 1), np.nan), np.full(
        (2, width, width), np.nan
    )
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        # Shift each column by one of its own values to avoid catastrophic cancellation with large values.
        shift = np.where(
            np.isnan(shift),
            np.fmin.reduce(values, axis=1, keepdims=True, initial=np.nan),
            shift,
        )
        shifted = np.where(not_null, values - shift, 0.0)
        mask = not_null.astype(float)
        n += mask @ mask.T
        sums += shifted @ mask.T
        sum_squares += shifted**2 @ mask.T
        sum_products += shifted @ shifted.T
        # Min and max are only used to detect constant columns, so stop updating them once they differ.
        for a, b in np.argwhere(~(mins < maxs)):
            paired_values = values[a, not_null[b]]
            mins[a, b] = np.fmin.reduce(paired_values, initial=mins[a, b])
            maxs[a, b] = np.fmax.reduce(paired_values, initial=maxs[a, b])

    shifted_mean = sums / np.maximum(n, 1)
    moments = {
        "pair": np.arange(n.size).reshape(n.shape),
        "n": n.astype(np.int64),
        "sxy": sum_products - shifted_mean * sums.T,
    }
    for name, matrix in zip(
        _SIDE_MOMENTS,
        (shift + shifted_mean, sum_squares - shifted_mean * sums, mins, maxs),
    ):
        moments |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
    yield pa.record_batch(
        {name: matrix[np.triu(n > 0)] for name, matrix in moments.items()}
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with ``pearson_r`` over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant over those rows.
    """
    n = col("n")
    pair_window = Window.partitionBy("pair")
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    moments_df = numeric_df.mapInArrow(
        partial(_partition_moments, width=len(columns)), _PARTITION_MOMENTS_SCHEMA
    ).withColumns(
        {
            f"gap_{side}": col(f"mean_{side}")
            - F.sum(n * col(f"mean_{side}")).over(pair_window)
            / F.sum(n).over(pair_window)
            for side in "ab"
        }
    )

    def merge_sum_squares(side: str) -> Column:
        sum_squares = F.sum(col(f"ss_{side}") + n * col(f"gap_{side}") ** 2)
        return when(F.min(f"min_{side}") < F.max(f"max_{side}"), sum_squares)

    sum_products = F.sum(col("sxy") + n * col("gap_a") * col("gap_b"))
    correlations_df = moments_df.groupBy("pair").agg(
        total(n).alias("n"),
        pearson(sum_products, merge_sum_squares("a"), merge_sum_squares("b")).alias(
            "r"
        ),
    )

    names, width = lit(list(columns)), len(columns)
    a = (col("id") / width).cast("int")
    b = (col("id") % width).cast("int")
    entries_df = df.sparkSession.range(width * width, numPartitions=1)
    all_pairs_df = entries_df.withColumn("pair", least(a, b) * width + greatest(a, b))
    return all_pairs_df.join(correlations_df, "pair", "left").select(
        names[a].alias("column_a"),
        names[b].alias("column_b"),
        coalesce(n, lit(0)).alias("n"),
        when((a == b) & isnotnull("r"), 1.0).otherwise(col("r")).alias("pearson_r"),
    )
