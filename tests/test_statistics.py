"""Tests for grouped statistics against NumPy and reference values, and for every study verdict branch."""

import numpy as np
import pytest

from gridmart.functions.periods import Calendar
from gridmart.operators.anomalies import flag_simultaneous, standardize
from gridmart.operators.correlation import (
    best_lag,
    correlation_matrix,
    pearson_and_spearman_test,
    pearson_test,
)
from gridmart.operators.regression import (
    fit_line,
    fit_fixed_effects,
    regression_summary,
    residual_diagnostics,
)
from gridmart.operators.series import SeriesWindow
from gridmart.plans.studies.inflation import price_cpi_comovement
from gridmart.plans.studies.production import (
    price_production_all,
    price_production_high_income,
    quarterly_correlation_verdict,
)
from gridmart.plans.studies.shocks import anomaly_window_test
from tests.support import assert_rows_equal, write_inputs


@pytest.fixture
def pairs(frame):
    """Return a factory that builds a DataFrame of paired series from `name=(xs, ys)` arguments."""

    def build(**series):
        rows = [
            (name, i, float(x), float(y))
            for name, columns in series.items()
            for i, (x, y) in enumerate(zip(*columns))
        ]
        return frame("g string, at int, x double, y double", rows)

    return build


def test_correlation_and_regression_match_textbook_example(pairs):
    df = pairs(a=([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))
    correlation = pearson_and_spearman_test(
        df, SeriesWindow(["g"], "at"), "x", "y"
    ).first()
    assert correlation[1:5] == pytest.approx(
        (5, 0.774597, 0.124027, 0.737865), abs=1e-6
    )
    assert fit_line(df, ["g"], "x", "y").first()[2:5] == pytest.approx(
        (0.6, 2.2, 0.282843), abs=1e-6
    )


def test_constant_short_and_perfectly_correlated_series(pairs):
    xs = [0.1, 0.7, 1.3, 2.9, 3.3]
    df = pairs(
        flat=(xs, [0.1] * 5),
        short=(xs[:4], xs[:4]),
        perfect=(xs, [1 - 0.3 * x for x in xs]),
    ).repartition(4)
    assert sorted(pearson_test(df, ["g"], "x", "y").collect()) == [
        ("flat", 5, None, None),
        ("perfect", 5, -1.0, 0.0),
    ]
    assert regression_summary(df, ["g"], "x", "y").isEmpty()


def test_best_lag_detects_shifted_series(pairs):
    xs = list(np.random.default_rng(1).uniform(5, 9, 16))
    df = pairs(echo=(xs, [1, 3, *xs]), zeros=(xs, [0] * 16), short=(xs[:9], xs[:9]))
    assert_rows_equal(
        best_lag(df, SeriesWindow(["g"], "at"), "x", "y"),
        [("echo", 2, 1.0, 0.0), ("zeros", 0, 0.0, 1.0)],
    )


def test_correlation_matrix_uses_listwise_deletion(frame):
    data = np.random.default_rng(2).normal(size=(12, 2))
    df = frame(
        "g int, a double, b double, c double",
        [(1, a, b, 1.0) for a, b in data.tolist()] + [(1, 9.0, -9.0, None)],
    )
    expected = [
        (1, "b", "a", 12, float(np.corrcoef(data.T)[0, 1])),
        (1, "c", "a", 12, None),
        (1, "c", "b", 12, None),
    ]
    assert_rows_equal(correlation_matrix(df, ["g"], ["a", "b", "c"]), expected)


def test_regression_and_diagnostics_match_numpy(pairs):
    rng = np.random.default_rng(3)
    xs = rng.normal(1000, 2, 12)
    ys = 3 * xs + rng.exponential(4, 12)
    design = np.column_stack([np.ones(12), xs])
    estimates, (sse,), *_ = np.linalg.lstsq(design, ys)
    std_errors = np.sqrt(sse / 10 * np.diag(np.linalg.inv(design.T @ design)))
    residuals = ys - design @ estimates

    fit = regression_summary(pairs(a=(xs, ys)), ["g"], "x", "y").first()
    assert (fit.intercept, fit.slope, fit.intercept_se, fit.slope_se) == pytest.approx(
        (*estimates, *std_errors)
    )
    assert fit.slope_high == pytest.approx(estimates[1] + 2.228139 * std_errors[1])
    assert fit.f_stat == pytest.approx(fit.slope_t**2)

    diagnostics = residual_diagnostics(
        pairs(a=(xs, ys)), SeriesWindow(["g"], "at"), "x", "y"
    ).first()
    assert diagnostics.durbin_watson == pytest.approx(
        np.sum(np.diff(residuals) ** 2) / sse
    )
    assert diagnostics.kurtosis == pytest.approx(
        np.mean(residuals**4) / np.var(residuals) ** 2
    )
    assert diagnostics.condition_number == pytest.approx(np.linalg.cond(design))


def test_omnibus_false_positive_rate_is_five_percent(pairs):
    rng = np.random.default_rng(4)
    df = pairs(**{f"s{i}": rng.normal(size=(2, 40)) for i in range(1500)})
    diagnostics = residual_diagnostics(
        df, SeriesWindow(["g"], "at"), "x", "y"
    ).collect()
    assert np.mean([row.omnibus for row in diagnostics]) == pytest.approx(2, abs=0.2)
    assert np.mean([row.omnibus_p < 0.05 for row in diagnostics]) == pytest.approx(
        0.05, abs=0.025
    )


def test_fixed_effects_match_dummy_variable_regression(frame):
    rng = np.random.default_rng(5)
    entities = rng.integers(0, 6, 80)
    xs = rng.normal(size=(80, 2))
    ys = xs @ [2, -1] + 10 * entities + rng.normal(size=80)
    dummies = np.eye(6)[entities]
    estimates, (sse,), *_ = np.linalg.lstsq(np.hstack([xs, dummies]), ys)
    (ss_within,) = np.linalg.lstsq(dummies, ys)[1]

    rows = []
    for entity, (a, b), y in zip(entities.tolist(), xs.tolist(), ys.tolist()):
        rows += [
            ("fits", entity, a, b, y),
            ("collinear", entity, a, 0.3 * a + entity, y),
        ]
        rows += [
            ("absorbed", entity, a, 0.1 * entity, y),
            ("flat", entity, a, b, 0.1 * entity),
        ]
    fits_df = fit_fixed_effects(
        frame("g string, e int, a double, b double, y double", rows),
        ["g"],
        "e",
        {"a": "a", "b": "b"},
        "y",
    )
    assert_rows_equal(
        fits_df,
        [
            ("fits", 80, 6, *estimates[:2].tolist(), float(1 - sse / ss_within)),
            ("collinear", 80, 6, None, None, None),
            ("absorbed", 80, 6, None, None, None),
            ("flat", 80, 6, 0.0, 0.0, None),
        ],
    )


def test_nulls_get_zero_z_score_and_inflate_other_scores(frame):
    df = frame(
        "g int, at int, x double",
        [(1, 1, 1.0), (1, 2, None), (1, 3, 3.0), (2, 1, 0.1), (2, 2, 0.1)],
    )
    scores_df = standardize(df, SeriesWindow(["g"], "at"), {"x": "z"}).select(
        "g", "at", "z"
    )
    assert_rows_equal(
        scores_df,
        [
            (1, 1, -(1.5**0.5)),
            (1, 2, 0.0),
            (1, 3, 1.5**0.5),
            (2, 1, None),
            (2, 2, None),
        ],
    )


def test_flag_simultaneous_requires_half_of_non_null_scores_to_be_anomalies(frame):
    rows = [
        (3.0, -4.0, 2.0 + 1e-15, None, None, None),
        (3.0, -4.0, 0.0, 0.0, 0.0, 0.0),
        (None,) * 6,
    ]
    flagged_df = flag_simultaneous(
        frame(", ".join(f"{name} double" for name in "abcdef"), rows), list("abcdef")
    )
    assert_rows_equal(
        flagged_df.drop(*"abcdef"), [(4.0, 2, True), (4.0, 2, False), (None, 0, False)]
    )


# Rising (R, r) and falling (F, f) series. Only the uppercase ones correlate significantly with prices 1 to 6.
_TREND_SERIES = {
    "R": [1, 2, 3, 4, 5, 7],
    "F": [7, 5, 4, 3, 2, 1],
    "r": [1, 9, 2, 8, 3, 7],
    "f": [7, 3, 8, 2, 9, 1],
}


@pytest.mark.parametrize(
    ("job", "shapes", "verdict"),
    [
        (price_production_all, "FFFffrrr", "supported"),
        (price_production_all, "FFfffrrr", "partial"),
        (price_production_all, "FFRRrrrr", "not supported"),
        (price_production_high_income, "FFfRr", "supported"),
        (price_production_high_income, "FFfrr", "not fully supported"),
        (price_cpi_comovement, "RRRrrFff", "supported"),
        (price_cpi_comovement, "RRrrrfff", "partial"),
        (price_cpi_comovement, "RRRRffff", "not supported"),
    ],
)
def test_verdicts_at_thresholds(spark, tmp_path, job, shapes, verdict):
    periods = Calendar("2022-01", "2022-06").periods
    data_dir = write_inputs(
        tmp_path,
        stored_retail=[
            {
                "period": period,
                "sector_id": sector,
                "country_code": "HOME",
                "price_cents_kwh": i + 1,
            }
            for i, period in enumerate(periods)
            for sector in ("ALL", "IND")
        ],
        stored_macro=[
            {
                "period": period,
                "country_code": f"C{i}",
                "cpi_pct_yoy": value,
                "industrial_prod_usd": value,
            }
            for i, trend in enumerate(shapes)
            for period, value in zip(periods, _TREND_SERIES[trend])
        ],
        stored_countries=[
            {"country_id": i, "country_code": f"C{i}", "income_group": "High"}
            for i in range(8)
        ],
    )
    assert [row.verdict for row in job(spark, data_dir, home="HOME").collect()] == [
        verdict
    ] * len(shapes)


def test_supported_shock_verdict_requires_anomalies_in_two_indicators(spark, tmp_path):
    rows = []
    for period in Calendar("2022-01", "2024-12").periods:
        spike = 9.0 if "2022-06" <= period <= "2022-08" else 1.0
        for code, price, cpi in (
            ("both", spike, spike),
            ("one", spike, 1.0),
            ("none", 1.0, 1.0),
        ):
            rows.append(
                {
                    "period": period,
                    "sector_id": "ALL",
                    "country_code": code,
                    "price_cents_kwh": price,
                    "cpi_pct_yoy": cpi,
                },
            )
    verdicts_df = anomaly_window_test(
        spark, write_inputs(tmp_path, stored_retail=rows)
    ).select("country_code", "verdict")
    assert_rows_equal(
        verdicts_df,
        [("both", "supported"), ("one", "partial"), ("none", "not supported")],
    )


def test_correlation_of_exactly_one_half_is_weak(spark, tmp_path):
    rows = [
        {
            "period": period,
            "sector_id": "IND",
            "country_code": f"C{i}",
            "industrial_prod_usd": x,
            "price_cents_kwh": y,
        }
        for i in range(1, 40)
        for period, x, y in (
            ("2022-01", 1e9, 7.0),
            ("2022-04", 1e9, 7 + i / 100),
            ("2022-07", 3e9, 7 + i / 100),
        )
    ]
    verdicts_df = quarterly_correlation_verdict(
        spark, write_inputs(tmp_path, stored_retail=rows)
    )
    assert_rows_equal(verdicts_df.select("r", "verdict"), [(0.5, "weak")] * 39)
