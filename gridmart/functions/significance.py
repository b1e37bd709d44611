"""Student's t distribution and significance labels as column expressions.

Spark SQL has no t distribution, but it bundles Apache Commons Math and can call its static methods,
which keeps significance tests in the JVM. The tests run once per group, after aggregation.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    exp,
    lit,
    log1p,
    reflect,
    sqrt,
    try_divide,
    when,
)

from gridmart.functions.text import ColumnOrName, column

SIGNIFICANCE_LEVEL = 0.05

# Conventional significance stars and their exclusive p-value thresholds.
SIGNIFICANCE_MARKS = {"***": 0.001, "**": 0.01, "*": 0.05}
NOT_SIGNIFICANT = "ns"

_NEWTON_STEPS = 16


def _beta(method: str, *args: Column) -> Column:
    result = reflect(lit("org.apache.commons.math3.special.Beta"), lit(method), *args)
    return result.cast("double")


def _two_tailed_probability(x: Column, dof: Column) -> Column:
    """Return P(|T| > t), where `x` is dof / (dof + t^2) (Abramowitz and Stegun, 26.7.1)."""
    is_defined = x.isNotNull() & (dof > 0)
    return when(is_defined, _beta("regularizedBeta", x, dof / 2.0, lit(0.5)))


def t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t statistic with `dof` degrees of freedom."""
    t, dof = column(t), column(dof)
    return _two_tailed_probability(try_divide(dof, dof + t * t), dof)


def correlation_p_value(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided p-value of a correlation over `n` pairs: 0 if |r| = 1, null if n < 3."""
    r = column(r)
    return _two_tailed_probability((1 - r) * (1 + r), column(n) - 2)


def t_critical(dof: ColumnOrName, confidence: float = 0.95) -> Column:
    """Return the critical t value for a two-sided confidence interval.

    Uses Newton's method starting at the normal quantile. The tail is convex, so it converges from below.
    """
    dof = column(dof)
    alpha = 1 - confidence

    def newton_step(t: Column, _: Column) -> Column:
        log_density = -(dof + 1) / 2 * log1p(t * t / dof) - _beta(
            "logBeta", dof / 2.0, lit(0.5)
        )
        return t + (t_p_value(t, dof) - alpha) * sqrt(dof) / (2 * exp(log_density))

    initial_guess = lit(NormalDist().inv_cdf(1 - alpha / 2))
    return when(
        dof > 0,
        aggregate(array_repeat(lit(0), _NEWTON_STEPS), initial_guess, newton_step),
    )


def significance_mark(p: ColumnOrName) -> Column:
    """Return one to three stars for a significant p-value, or `ns` if it is null or not significant."""
    marks = (
        when(column(p) < threshold, mark)
        for mark, threshold in SIGNIFICANCE_MARKS.items()
    )
    return coalesce(*marks, lit(NOT_SIGNIFICANT))


def direction(r: ColumnOrName) -> Column:
    """Return `negative` if r < 0, `positive` if r >= 0, or null if r is null."""
    return when(column(r) < 0, "negative").when(column(r) >= 0, "positive")
