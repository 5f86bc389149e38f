"""Tail probabilities and normal quantiles.

Tail probabilities are only evaluated on aggregated rows and use the Commons Math library bundled with Spark.
The normal quantile is evaluated per observation, so it uses native expressions that support Spark codegen.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnotnull,
    java_method,
    least,
    lit,
    ln,
    signum,
    sqrt,
    try_divide,
    when,
)

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, tail probabilities have converged and evaluating them loses precision.
_LIMITING_DF = 1e9

# Wichura (1988), algorithm AS 241: numerator and denominator coefficients, constant term first.
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` using Horner's method. Coefficients start with the constant term."""
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[-2::-1],
        lit(coefficients[-1]),
    )


def normal_quantile(p: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for ``0 < p < 1``."""

    def rational(
        x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
    ) -> Column:
        return evaluate_polynomial(x, coefficients[0]) / evaluate_polynomial(
            x, coefficients[1]
        )

    q = p - 0.5
    r = sqrt(-ln(least(p, 1 - p)))
    tail = when(r <= 5, rational(r - 1.6, _TAIL_COEFFICIENTS)).otherwise(
        rational(r - 5, _FAR_TAIL_COEFFICIENTS)
    )
    return when(
        F.abs(q) <= 0.425, q * rational(0.180625 - q * q, _CENTRAL_COEFFICIENTS)
    ).otherwise(signum(q) * tail)


def _special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    value = java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    )
    return when(
        reduce(Column.__and__, map(isnotnull, double_args)), value.cast("double")
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the upper-tail probability of the standard normal distribution at ``z``."""
    return _special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def normal_two_sided(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return 2 * normal_upper_tail(F.abs(z))


def f_upper_tail(f: Column, numerator_dof: Column, denominator_dof: Column) -> Column:
    """Return the upper-tail probability of the F distribution at ``f``."""
    capped_dof = least(denominator_dof, lit(_LIMITING_DF))
    x = try_divide(capped_dof, capped_dof + numerator_dof * f)
    return _special_function(
        "Beta", "regularizedBeta", x, capped_dof / 2, numerator_dof / 2
    )


def t_two_sided(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""
    return f_upper_tail(t * t, lit(1), dof)


def reported_p_value(p: Column) -> Column:
    """Report p-values below ``MIN_P_VALUE`` as 0, since their digits are not meaningful."""
    return when(p < MIN_P_VALUE, 0.0).otherwise(p)
