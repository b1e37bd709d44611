"""Test column expressions against known values and Python reference results."""

import csv
import io
import itertools
import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, struct, transform, when

from gridmart.functions import periods
from gridmart.functions.delimited import (
    csv_fields,
    csv_line,
    csv_lines,
    first_csv_field,
    first_csv_line,
)
from gridmart.functions.exact import (
    Total,
    as_double,
    exact_sum,
    exact_total,
    eval_as_decimal,
    percent,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    rounded_sum,
)
from gridmart.functions.periods import Calendar
from gridmart.functions.significance import (
    correlation_p_value,
    direction,
    significance_mark,
    t_critical,
    t_p_value,
)
from gridmart.functions.text import as_number, is_missing, is_number, translate_code


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression on column `x` and maps each input value to its result."""
    return lambda expression, values, data_type="string": dict(
        frame(f"x {data_type}", [(value,) for value in values])
        .select("x", expression)
        .collect()
    )


def test_as_number_parses_only_finite_decimals(evaluate):
    valid = {
        "-1.5": -1.5,
        "01": 1.0,
        " 2e+10 ": 2e10,
        "+.5": 0.5,
        "5.": 5.0,
        "1e300": 1e300,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "NM",
            "..",
            ".",
            "1,204.5",
            "NaN",
            "inf",
            "1d",
            "0x1p3",
            "1e999",
            "\t1",
            "1\n",
            "1 2",
        ]
    )
    assert evaluate(as_number("x"), [*valid, *invalid]) == valid | invalid


def test_number_parsing_matches_python_for_short_strings(evaluate):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("019.e-+dxp: \t", repeat=length)
    ]
    texts += [
        "9e308",
        "1" * 400,
        "1e-400",
        "0x1p3",
        "1.7976931348623157e308",
        "4.9e-324",
    ]
    decimals = (
        text
        for text in texts
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
    )
    numbers = {text: float(text) for text in decimals if math.isfinite(float(text))}
    assert evaluate(as_number("x"), texts) == {
        text: numbers.get(text) for text in texts
    }
    assert evaluate(is_number("x"), [*texts, None]) == {
        text: text in numbers for text in [*texts, None]
    }


def test_missing_value_markers_require_exact_match(evaluate):
    expected = dict.fromkeys([None, "", "NA", "N/A", "NaN"], True) | dict.fromkeys(
        [" ", "na", "NM", "NA "], False
    )
    assert evaluate(is_missing("x"), expected) == expected


def test_unknown_codes_map_to_default(evaluate):
    assert evaluate(translate_code("x", {"a": "Alpha"}, "?"), ["a", "A", None]) == {
        "a": "Alpha",
        "A": "?",
        None: "?",
    }


def test_parse_month_requires_full_match(evaluate):
    expected = {"2022-01": "2022-01", "2022-1": "2022-01", "2022-12": "2022-12"}
    expected |= dict.fromkeys(
        [None, "2022-13", "2022-0", " 2022-01", "2022-01\n", "2022-01-01", "2022"]
    )
    assert evaluate(periods.parse_month("x"), expected) == expected


def test_parse_month_label_supports_three_formats(evaluate):
    expected = {
        "2022M1": "2022-01",
        " 2022M11 ": "2022-11",
        "2022-03": "2022-03",
        "2022": "2022-01",
        "2023.0": "2023-01",
    }
    expected |= dict.fromkeys(
        [None, "", "2022M13", "2022M001", "2022.5", "2022Q1", "Jan-2022"]
    )
    assert evaluate(periods.parse_month_label("x"), expected) == expected


def test_calendar_labels(frame):
    labels = [
        periods.first_day(),
        periods.month_name(),
        periods.season(),
        periods.year_quarter(separator="-"),
    ]
    rows = (
        frame("period string", [("2022-12",), ("2024-03",)])
        .select(*periods.calendar_parts(), *labels)
        .collect()
    )
    assert rows == [
        (2022, 4, 12, date(2022, 12, 1), "December", "Winter", "2022-Q4"),
        (2024, 1, 3, date(2024, 3, 1), "March", "Spring", "2024-Q1"),
    ]


def test_calendar_can_start_in_any_month(evaluate):
    calendar = Calendar("2019-11", "2020-02")
    assert calendar.periods == ["2019-11", "2019-12", "2020-01", "2020-02"]
    assert (calendar.years, calendar.quarters) == ([2019, 2020], [(2019, 4), (2020, 1)])
    expected = {"2019-10": None, "2019-11": 1, "2020-02": 4, "2020-03": None}
    assert evaluate(calendar.time_id("x"), expected) == expected


@pytest.mark.parametrize(
    "ends", [("2022-02", "2022-01"), ("2022-1", "2022-12"), ("2022-01", "")]
)
def test_calendar_rejects_invalid_month_range(ends):
    with pytest.raises(ValueError):
        Calendar(*ends)


def _round_half_up(value: Decimal, scale: int) -> float:
    return float(value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def test_sums_and_means_match_decimal_rounding(frame):
    rng = random.Random(3)
    groups = {}
    for group in range(3000):
        precision, scale = rng.choice([(4, 2), (4, 3), (7, 5), (8, 9), (13, 3)])
        groups[group] = [
            Decimal(rng.randrange(-(10**precision), 10**precision)).scaleb(-scale)
            for _ in range(rng.randint(1, 4))
        ]
    df = frame(
        "g int, x double",
        [(group, float(value)) for group, values in groups.items() for value in values],
    )
    result_df = df.groupBy("g").agg(
        exact_sum("x"), rounded_sum("x", 2), rounded_mean("x", 2), rounded_mean("x", 4)
    )
    for group, *actual in result_df.collect():
        total = sum(groups[group])
        count = len(groups[group])
        assert actual == [
            float(total),
            _round_half_up(total, 2),
            _round_half_up(total / count, 2),
            _round_half_up(total / count, 4),
        ]


def test_sums_cancel_exactly_and_handle_extreme_magnitudes(frame):
    groups = {
        "cancels": [0.1, 0.2, -0.3],
        "huge": [1e300, 1e300],
        "tiny": [1e-30, 1e-30],
        "none": [None],
    }
    df = frame(
        "g string, x double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    results = {
        name: (total, mean)
        for name, total, mean in df.groupBy("g")
        .agg(exact_sum("x"), rounded_mean("x", 2))
        .collect()
    }
    assert results == {
        "cancels": (0.0, 0.0),
        "huge": (2e300, 1e300),
        "tiny": (2e-30, 0.0),
        "none": (None, None),
    }


@pytest.mark.parametrize("rows", [2, 80_000, 100_000, 1_000_000])
def test_rounded_mean_is_independent_of_row_count(spark, rows):
    df = spark.range(rows).select(
        when(col("id") % 2 == 0, 1e11).otherwise(100_000_000_000.01).alias("x")
    )
    assert tuple(df.agg(rounded_mean("x", 2), rounded_mean(-col("x"), 2)).first()) == (
        1e11 + 0.01,
        -1e11 - 0.01,
    )


def test_rounded_percent_uses_exact_values_for_large_totals(frame):
    # Each ratio is 1/800, either exactly or with a numerator offset too small for a double of that magnitude.
    offsets = {"tie": 0.0, "below": -1e-6, "above": 1.5e-7}
    rows = [
        (name, sign, *row)
        for name, offset in offsets.items()
        for sign in (1, -1)
        for row in ((sign * 1e12, 8e14, 10**12), (sign * offset, None, 1))
    ]
    totals = frame("g string, sign int, a double, b double, n bigint", rows).groupBy(
        "g", "sign"
    )
    totals = totals.agg(*(exact_total(name, "n").packed().alias(name) for name in "ab"))
    numerator = Total.unpacked("a")
    denominator = Total.unpacked("b")
    share = rounded_percent(
        numerator, denominator, percent(as_double(numerator), as_double(denominator)), 2
    )
    assert {
        row[0]: row[1] for row in totals.select(struct("g", "sign"), share).collect()
    } == {
        (name, sign): sign * (0.12 if name == "below" else 0.13)
        for name in offsets
        for sign in (1, -1)
    }


def test_ratio_is_rounded_only_once(frame):
    df = frame(
        "a double, b double",
        [(0.12344999999, 1.0), (1.0, 800.0), (1.0, -800.0), (1.0, 0.0), (None, 1.0)],
    )
    ratios = df.select(rounded_ratio("a", "b", 2, 100)).collect()
    assert [row[0] for row in ratios] == [12.34, 0.13, -0.13, None, None]


def test_eval_as_decimal_falls_back_to_floating_point(evaluate):
    assert evaluate(
        eval_as_decimal(lambda x: x * 3, "x"), [0.1, 2.0**200], "double"
    ) == {0.1: 0.3, 2.0**200: 3 * 2.0**200}


def test_t_p_values_match_closed_forms_including_extreme_tails(evaluate):
    t_stats = [0.0, 0.3, -2.0, 50.0, 1e6]
    p_dof1, p_dof2 = (
        evaluate(t_p_value("x", lit(dof)), t_stats, "double") for dof in (1, 2)
    )
    for t in t_stats:
        root = math.sqrt(2 + t * t)
        assert p_dof1[t] == pytest.approx(
            2 / math.pi * math.atan2(1, abs(t)), rel=1e-11, abs=0
        )
        assert p_dof2[t] == pytest.approx(
            2 / (root * (root + abs(t))), rel=1e-11, abs=0
        )


def test_correlation_p_values(evaluate):
    p_values = evaluate(
        correlation_p_value("x", lit(5)),
        [math.sqrt(0.6), 1.0, -1.0, 0.0, None],
        "double",
    )
    assert list(p_values.values()) == [
        pytest.approx(0.124027, abs=1e-6),
        0.0,
        0.0,
        1.0,
        None,
    ]
    assert evaluate(correlation_p_value("x", lit(2)), [1.0], "double") == {1.0: None}


def test_critical_values_match_published_table(evaluate):
    expected = {
        1: 12.706205,
        3: 3.182446,
        10: 2.228139,
        46: 2.012896,
        1_000_000: 1.959966,
    }
    assert evaluate(t_critical("x"), expected, "bigint") == pytest.approx(
        expected, abs=1e-6
    )
    assert evaluate(t_critical("x", 0.999), [1, 0], "bigint") == {
        1: pytest.approx(636.619249),
        0: None,
    }


def test_significance_marks_and_directions(evaluate):
    marks = {0.0009: "***", 0.001: "**", 0.01: "*", 0.05: "ns", None: "ns"}
    assert evaluate(significance_mark("x"), marks, "double") == marks
    directions = {-0.1: "negative", 0.0: "positive", None: None}
    assert evaluate(direction("x"), directions, "double") == directions


def test_csv_parsing_matches_standard_library(evaluate):
    rng = random.Random(5)
    expected = {}
    for _ in range(200):
        rows = [
            [
                "".join(rng.choices('ab ,"\r\né', k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(3)
        ]
        buffer = io.StringIO(newline="")
        csv.writer(buffer).writerows(rows)
        expected[rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()] = (
            rows
        )
    assert (
        evaluate(transform(csv_lines("x"), lambda line: csv_fields(line)), expected)
        == expected
    )
    assert evaluate(csv_fields(first_csv_line("x")), expected) == {
        text: rows[0] for text, rows in expected.items()
    }
    assert evaluate(first_csv_field(first_csv_line("x")), expected) == {
        text: rows[0][0] for text, rows in expected.items()
    }


def test_wide_quoted_csv_line_round_trips(frame):
    fields = [f'name, "{index}"' for index in range(20_000)]
    line = csv_lines(csv_line("fields"))[0]
    assert (
        frame("fields array<string>", [(fields,)]).select(csv_fields(line)).first()[0]
        == fields
    )
