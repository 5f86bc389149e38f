"""Categorical encoding and polynomial feature expansion."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from airside.operators.joins import Lookup
from airside.operators.ordering import with_row_index


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that assigns zero-based codes in sorted order. All unseen values map to ``n_known``."""

    known: Lookup
    n_known: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "CategoryCodes":
        return cls.from_table(
            with_row_index(df.select(column).dropna().distinct(), [column], "code"),
            column,
        )

    @classmethod
    def from_table(cls, codes_df: DataFrame, column: str) -> "CategoryCodes":
        lookup = Lookup.of(codes_df, [column])
        return cls(lookup, lookup.rows.count())

    def encode(self, df: DataFrame, output_col: str, spread_by: str) -> DataFrame:
        """Add the category code as ``output_col``. Null values get a null code."""
        code = when(isnotnull(*self.known.keys), coalesce("code", lit(self.n_known)))
        return (
            self.known.attach(df, spread_by)
            .withColumn(output_col, code.cast("int"))
            .drop("code")
        )


def one_hot_encode(column: str, categories: Mapping[str, object]) -> dict[str, Column]:
    """Return a 0/1 indicator column per category for ``withColumns``, including categories absent from the data."""
    value = col(column)
    return {
        name: (value == category).cast("int") for name, category in categories.items()
    }


def polynomial_terms(columns: Sequence[str], degree: int) -> Column:
    """Return an array of all polynomial terms up to ``degree``, ordered by degree and starting with the constant 1."""
    terms = [
        " * ".join(factors)
        for n_factors in range(1, degree + 1)
        for factors in combinations_with_replacement(columns, n_factors)
    ]
    return expr(f"array({', '.join(['1D', *terms])})")
