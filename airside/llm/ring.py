"""A circular ordering of documents by descending id, giving each document access to its successor.

Documents are range-partitioned at id quantiles into slices, each a separate window partition. The first document
of each slice is replicated to the preceding slice as an overlap row, flagged by ``_guest``. This requires one
shuffle and no join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    desc,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    sequence,
    when,
)

from airside.functions.constants import typed_literal
from airside.session import shuffle_partitions

_MIN_LONG = -(1 << 63)


def _count_below(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the elements of the ascending ``bounds`` array that are less than ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(n_bounds.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(get(bounds, n + step - 1) < value, n + step).otherwise(n),
    )


@dataclass(frozen=True)
class Ring:
    """A ring of documents. Ties on id are broken by text, null ids sort last, and a sole document succeeds itself."""

    _seated: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> "Ring":
        """Build a ring from the ``doc_id`` and ``text`` columns, replacing null text with an empty string."""
        sort_key = coalesce(col("doc_id").cast("long"), lit(_MIN_LONG))
        keyed_df = documents.select(
            "doc_id", coalesce("text", lit("")).alias("text"), sort_key.alias("_rank")
        )
        n_slices = 4 * shuffle_partitions(documents.sparkSession)
        probabilities = typed_literal(
            [(i + 1) / n_slices for i in range(n_slices)], "array<double>"
        )
        quantiles = array_append(
            percentile_approx("_rank", probabilities, 10 * n_slices), F.max("_rank")
        )
        upper_bounds = sorted(set(keyed_df.agg(quantiles).first()[0] or [_MIN_LONG]))
        bounds = typed_literal(upper_bounds, "array<long>")
        slice_id = col("_slice")
        df = keyed_df.withColumn(
            "_slice", _count_below(col("_rank"), bounds, len(upper_bounds))
        )
        df = df.withColumn(
            "_guest",
            explode(sequence(lit(0), (bounds[slice_id] == col("_rank")).cast("int"))),
        )
        return cls(
            df.withColumn("_slice", (slice_id + col("_guest")) % len(upper_bounds))
        )

    def with_column(self, name: str, value: Column) -> "Ring":
        """Add a column that depends only on the current document or on columns added by :meth:`with_next`."""
        return Ring(self._seated.withColumn(name, value))

    def with_next(self, input_col: str, output_col: str) -> "Ring":
        """Add the next document's ``input_col`` as ``output_col``. The input must not depend on other documents."""
        slice_window = Window.partitionBy("_slice").orderBy(
            "_guest", desc("_rank"), "text"
        )
        return self.with_column(output_col, lead(input_col).over(slice_window))

    def rows(self) -> DataFrame:
        """Return one row per document, dropping overlap rows and helper columns."""
        return self._seated.where("_guest = 0").drop("_rank", "_slice", "_guest")
