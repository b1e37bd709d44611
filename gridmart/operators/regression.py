"""Grouped least squares regression, solved in closed form from mergeable moments."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    cbrt,
    col,
    count,
    covar_pop,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    sequence,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from gridmart.functions.significance import correlation_p_value, t_critical, t_p_value
from gridmart.operators.correlation import pearson_from_moments, pearson
from gridmart.operators.series import SeriesWindow
from gridmart.runtime import materialize

# At or above this R-squared, residuals are only rounding noise, so statistical tests are meaningless.
PERFECT_FIT_THRESHOLD = 1 - 1e-12
# A predictor is collinear when the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def _compute_ols_stats(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute the moments, OLS coefficients (null if x is constant) and r from each group's complete pairs."""
    x_value = when(isnotnull(y), col(x))
    y_value = when(isnotnull(x), col(y))
    n = count(x_value)
    y_varies = F.min(y_value) < F.max(y_value)
    moments = df.groupBy(*by).agg(
        n.alias("n"),
        F.min(x_value).alias("x_min"),
        F.max(x_value).alias("x_max"),
        avg(x_value).alias("x_mean"),
        avg(y_value).alias("y_mean"),
        when(F.min(x_value) < F.max(x_value), var_pop(x_value) * n).alias("sxx"),
        when(y_varies, var_pop(y_value) * n).otherwise(0.0).alias("syy"),
        when(y_varies, covar_pop(x, y) * n).otherwise(0.0).alias("sxy"),
    )
    slope = try_divide("sxy", "sxx")
    fits = moments.withColumns(
        {
            "slope": slope,
            "intercept": col("y_mean") - slope * col("x_mean"),
            "r": pearson_from_moments(col("sxy"), col("sxx"), col("syy")),
        }
    )
    return fits.selectExpr("*", "syy * (1 - r) * (1 + r) AS sse").selectExpr(
        "*", "sqrt(try_divide(sse, (n - 2) * sxx)) AS slope_se"
    )


def fit_line(
    df: DataFrame, by: Sequence[str], x: str, y: str, least_pairs: int = 3
) -> DataFrame:
    """Regress y on x per group and return `n`, `slope`, `intercept`, `slope_se`, `r` and `p`.

    Every group is returned. All statistics except `n` are null if there are too few pairs or x or y is constant.
    """
    is_testable = (col("n") >= least_pairs) & isnotnull("r")
    estimates = (
        when(is_testable, col(name)).alias(name)
        for name in ("slope", "intercept", "slope_se", "r")
    )
    return (
        _compute_ols_stats(df, by, x, y)
        .select(*by, "n", *estimates)
        .withColumn("p", correlation_p_value("r", "n"))
    )


def compute_trend_line(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    num_points: int = 100,
    least_pairs: int = 5,
) -> DataFrame:
    """Return the fitted `y` at `num_points` evenly spaced `x` values for each group with non-constant `x`."""
    if num_points < 2:
        raise ValueError("a line needs at least two points")
    x_value = col("x_min") + (col("x_max") - col("x_min")) * col("point") / (
        num_points - 1
    )
    fitted = col("y_mean") + col("slope") * (x_value - col("x_mean"))
    return (
        _compute_ols_stats(df, by, x, y)
        .where((col("n") >= least_pairs) & isnotnull("slope"))
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .select(*by, "point", x_value.alias(x), fitted.alias(y))
    )


def _fitted_deviation(series: SeriesWindow, x: str, y: str) -> Column:
    """Return a window expression for the row's fitted value minus the series mean of y."""
    full_window = series.whole
    slope = try_divide(covar_pop(x, y).over(full_window), var_pop(x).over(full_window))
    return slope * (col(x) - avg(x).over(full_window))


def with_fitted_values(
    df: DataFrame, series: SeriesWindow, x: str, y: str, output_col: str
) -> DataFrame:
    """Keep complete pairs and add each series' fitted values as `output_col` (null if x is constant)."""
    pairs = df.where(isnotnull(x) & isnotnull(y))
    return pairs.withColumn(
        output_col, avg(y).over(series.whole) + _fitted_deviation(series, x, y)
    )


def _coefficient_columns(name: str) -> list[Column]:
    estimate = col(name)
    std_error = col(f"{name}_se")
    t = try_divide(estimate, std_error)
    margin = col("t_critical") * std_error
    return [
        estimate,
        std_error,
        t.alias(f"{name}_t"),
        t_p_value(t, col("n") - 2).alias(f"{name}_p"),
        (estimate - margin).alias(f"{name}_low"),
        (estimate + margin).alias(f"{name}_high"),
    ]


def regression_summary(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    least_pairs: int = 5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return coefficients, t-tests, confidence intervals and goodness of fit per group, excluding perfect fits."""
    is_testable = (col("n") >= max(least_pairs, 3)) & (
        col("r") ** 2 < PERFECT_FIT_THRESHOLD
    )
    fits = materialize(_compute_ols_stats(df, by, x, y).where(is_testable))
    # The critical value is expensive and depends only on n. N rows have at most sqrt(2N) distinct group sizes.
    critical_values = (
        fits.select("n")
        .distinct()
        .withColumn("t_critical", t_critical(col("n") - 2, confidence))
    )
    return (
        fits.join(broadcast(critical_values), "n")
        .withColumns(
            {
                "intercept_se": expr("slope_se * sqrt(sxx / n + x_mean * x_mean)"),
                "log_likelihood": -col("n")
                / 2
                * (log(2 * math.pi * col("sse") / col("n")) + 1),
            }
        )
        .select(
            *by,
            "n",
            *_coefficient_columns("intercept"),
            *_coefficient_columns("slope"),
            expr("r * r AS r_squared"),
            expr("1 - sse / syy * (n - 1) / (n - 2) AS adj_r_squared"),
            expr("r * r * syy / sse * (n - 2) AS f_stat"),
            "log_likelihood",
            expr("4 - 2 * log_likelihood AS aic"),
            expr("2 * ln(n) - 2 * log_likelihood AS bic"),
        )
    )


def _skewness_z_score(skew: Column, n: Column) -> Column:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    standardized = skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (beta2 - 1)) - 1
    return asinh(standardized * sqrt((w_squared - 1) / 2)) / sqrt(log(w_squared) / 2)


def _kurtosis_z_score(kurtosis: Column, n: Column) -> Column:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = cbrt(try_divide(1 - 2 / dof, 1 + standardized * sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / sqrt(2 / (9 * dof))


def residual_diagnostics(
    df: DataFrame, series: SeriesWindow, x: str, y: str
) -> DataFrame:
    """Compute residual autocorrelation and normality tests and the condition number for each series.

    Excludes perfect fits and series with fewer than eight pairs, the minimum for the omnibus test.
    """
    residual = col(y) - avg(y).over(series.whole) - _fitted_deviation(series, x, y)
    moments = (
        df.where(isnotnull(x) & isnotnull(y))
        .withColumn("residual", residual)
        .withColumn("step", col("residual") - series.previous("residual"))
        .groupBy(*series.by)
        .agg(
            count("*").alias("n"),
            pearson(x, y).alias("r"),
            var_pop(x).alias("determinant"),
            (1 + avg(col(x) ** 2)).alias("trace"),
            expr(
                "try_divide(sum(step * step), sum(residual * residual)) AS durbin_watson"
            ),
            expr(
                "try_divide(avg(pow(residual, 3)), pow(avg(residual * residual), 1.5)) AS skew"
            ),
            expr(
                "try_divide(avg(pow(residual, 4)), pow(avg(residual * residual), 2)) AS kurtosis"
            ),
        )
        .where((col("n") >= 8) & (col("r") ** 2 < PERFECT_FIT_THRESHOLD))
    )
    n = col("n").cast("double")
    skew = col("skew")
    kurtosis = col("kurtosis")
    return moments.withColumns(
        {
            "jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
            "omnibus": _skewness_z_score(skew, n) ** 2
            + _kurtosis_z_score(kurtosis, n) ** 2,
            "largest_eigenvalue": expr(
                "(trace + sqrt(greatest(trace * trace - 4 * determinant, 0))) / 2"
            ),
        }
    ).select(
        *series.by,
        "n",
        "durbin_watson",
        "skew",
        "kurtosis",
        "jarque_bera",
        expr("exp(-jarque_bera / 2) AS jarque_bera_p"),
        "omnibus",
        expr("exp(-omnibus / 2) AS omnibus_p"),
        expr("largest_eigenvalue / sqrt(determinant) AS condition_number"),
    )


def _gauss_jordan_step(matrix: Column, pivot: int) -> Column:
    """Apply one Gauss-Jordan step to an array of rows, eliminating column `pivot` from all other rows."""
    pivot_row = transform(
        matrix[pivot], lambda value: try_divide(value, matrix[pivot][pivot])
    )

    def reduce_row(row: Column, index: Column) -> Column:
        reduced = zip_with(
            row, pivot_row, lambda value, pivot_value: value - row[pivot] * pivot_value
        )
        return when(index == pivot, pivot_row).otherwise(reduced)

    return transform(matrix, reduce_row)


def fit_fixed_effects(
    df: DataFrame,
    by: Sequence[str],
    entity_col: str,
    predictors: Mapping[str, str],
    y: str,
) -> DataFrame:
    """Fit a fixed effects regression per group, with shared coefficients and one intercept per entity.

    `predictors` maps each column to its coefficient name. The normal equations are built by summing
    within-entity co-moments, which avoids dummy variables and reduces each group to a small matrix
    before it reaches a single task. Returns `n`, `entity_count`, the coefficients and
    `within_r_squared`. The estimates are null if there is no unique solution.
    """
    columns = [*predictors, y]
    y_index = len(predictors)
    moment_cols = {
        pair: f"_s{pair[0]}_{pair[1]}"
        for pair in combinations_with_replacement(range(len(columns)), 2)
    }
    varies = [F.min(name) < F.max(name) for name in columns]
    entity_moments = (
        df.dropna(subset=columns)
        .groupBy(*by, entity_col)
        .agg(
            count("*").alias("n"),
            *(
                when(
                    varies[i] & varies[j],
                    covar_pop(columns[i], columns[j]) * count("*"),
                )
                .otherwise(0.0)
                .alias(name)
                for (i, j), name in moment_cols.items()
            ),
        )
    )
    sums = {pair: F.sum(name) for pair, name in moment_cols.items()}
    matrix = array(
        *(
            array(*(sums[min(i, j), max(i, j)] for j in range(y_index + 1)))
            for i in range(y_index + 1)
        )
    )
    solved = entity_moments.groupBy(*by).agg(
        F.sum("n").alias("n"),
        count("*").alias("entity_count"),
        matrix.alias("_moments"),
        matrix.alias("_reduced"),
    )
    moments = col("_moments")
    reduced = col("_reduced")
    for pivot in range(y_index):
        is_independent = (
            reduced[pivot][pivot] > COLLINEARITY_TOLERANCE * moments[pivot][pivot]
        )
        solved = solved.withColumn(
            "_reduced", when(is_independent, _gauss_jordan_step(reduced, pivot))
        )
    return solved.select(
        *by,
        "n",
        "entity_count",
        *(
            reduced[index][y_index].alias(name)
            for index, name in enumerate(predictors.values())
        ),
        (1 - try_divide(reduced[y_index][y_index], moments[y_index][y_index])).alias(
            "within_r_squared"
        ),
    )
