"""Global row indexes and running totals without a single-partition sort.

Rows are range-partitioned into *slices*, each small enough for a task. A row's global index is
the total size of all preceding slices plus its index within its own slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from airside.functions.aggregates import percent
from airside.sources.workspace import materialize

SLICE_COLUMN = "_slice"
SLICE_OFFSET_COLUMN = "_slice_start"


def slice_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and add ``SLICE_COLUMN``. Materialized because Spark resamples the bounds on every evaluation."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return ``SLICE_OFFSET_COLUMN`` per group and slice: the group's row count, or weight, in preceding slices."""
    sizes = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("_size")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    return sizes.select(
        *keys, SLICE_COLUMN, (cumulative_size - col("_size")).alias(SLICE_OFFSET_COLUMN)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Sort the rows and add a 0-based row index as the first column. The result stays sorted."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    # The lower 33 bits of monotonically_increasing_id() hold the row's index within its partition.
    row_index = col(SLICE_OFFSET_COLUMN) + col("_serial").bitwiseAND((1 << 33) - 1)
    # The offsets are small enough to broadcast: one row per shuffle partition.
    return sliced.join(broadcast(compute_slice_offsets(sliced)), SLICE_COLUMN).select(
        row_index.alias(index_col), *df.columns
    )


def cumulative_shares(
    totals: DataFrame, label_col: str, amount_col: str, threshold_pct: float
) -> DataFrame:
    """Rank a small table of totals, such as one row per state, and flag the rows within a cumulative percentage.

    Adds ``pct_of_total``, ``rank``, ``cumulative_pct`` and ``within_threshold``, which is false starting at the
    row that crosses the threshold. Ties are broken by ``label_col``.
    """
    window = Window.orderBy(desc(amount_col), label_col)
    running_total = F.sum(amount_col).over(window)
    grand_total = F.sum(amount_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return totals.withColumns(
        {
            "pct_of_total": percent(col(amount_col), grand_total),
            "rank": row_number().over(window),
            "cumulative_pct": percent(running_total, grand_total),
            "within_threshold": running_total * 100
            <= grand_total * lit(threshold_pct).cast("decimal(12, 9)"),
        }
    )
