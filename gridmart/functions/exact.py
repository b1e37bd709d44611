"""Exact decimal arithmetic on double columns.

Measures are published as decimals but stored as doubles. Floating-point error can affect rounding
and comparisons with zero or an outlier fence: the mean of 1.00 and 1.01 must round to 1.01, and
0.1 + 0.2 - 0.3 must be 0 regardless of partitioning. These functions convert each double to its
printed decimal representation, up to 16 decimal places, and compute exactly.

Sums are stored as two 38-digit integers, enough for 10^16 rows of the largest supported values, so
accuracy does not depend on group size. Only values that are individually outside the decimal range
are summed in floating point.
"""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    pmod,
    rint,
    signum,
    struct,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from gridmart.functions.text import ColumnOrName, column

# Six digits below Spark's maximum precision, so multiplying by a small factor does not reduce the scale.
EXACT_TYPE = "decimal(32,16)"
SMALLEST_EXACT, LARGEST_EXACT = 1e-7, 9e15
# Above this unscaled value, a double cannot represent the requested decimal places.
_MAX_UNSCALED_VALUE = 1e18

# Spark widens decimal precision by ten digits when summing.
_TERM_TYPE = "decimal(28,0)"
_MILLION = 10**6
_REMAINDER_UNITS_PER_MILLIONTH = 10**10


def _as_decimal(value: Column) -> Column:
    decimal = value.try_cast(EXACT_TYPE)
    return when(decimal.cast("double") == value, decimal)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def eval_as_decimal(formula: Callable[..., Column], *values: ColumnOrName) -> Column:
    """Evaluate `formula(*values)` in decimal arithmetic. It may add, subtract and multiply by small factors."""
    operands = [column(value) for value in values]
    return coalesce(
        formula(*map(_as_decimal, operands)).cast("double"), formula(*operands)
    )


class Total(NamedTuple):
    """A sum split into integer `millionths`, a remainder in 1e-16 units (`dust`) and an out-of-range sum (`loose`)."""

    millionths: Column
    dust: Column
    loose: Column

    def packed(self) -> Column:
        """Pack the components into a single struct column."""
        return struct(
            *(component.alias(name) for name, component in self._asdict().items())
        )

    @classmethod
    def unpacked(cls, col_name: str) -> "Total":
        """Build a `Total` from a struct column created by `packed`."""
        return cls(*(col(col_name)[field] for field in cls._fields))


def exact_total(value: ColumnOrName, frequency: ColumnOrName | None = None) -> Total:
    """Aggregate the non-null values into a `Total`, counting each row `frequency` times.

    Casting a double to a decimal is slow because it goes through a string. Most values are an integer
    number of millionths and are summed directly; the cast is only used for the fractional parts of the rest.
    """
    value = column(value)
    scaled = rint(value * 1e6)
    use_fast_path = (F.abs(value) < 1e9) & (scaled / 1e6 == value)
    in_range = F.abs(value).between(SMALLEST_EXACT, LARGEST_EXACT)
    scaled_int_part = (value.cast("bigint").cast("decimal(16,0)") * _MILLION).cast(
        _TERM_TYPE
    )
    fraction = (
        when(~use_fast_path & in_range & (value != rint(value)), value).cast(EXACT_TYPE)
        % 1
    )

    def weighted_sum(term: Column) -> Column:
        return F.sum(term if frequency is None else term * column(frequency))

    return Total(
        weighted_sum(
            when(use_fast_path, scaled.cast("bigint").cast(_TERM_TYPE)).when(
                in_range, scaled_int_part
            )
        ),
        coalesce(
            weighted_sum((fraction.cast("decimal(16,16)") * 10**16).cast(_TERM_TYPE)),
            lit(0),
        ),
        weighted_sum(when(~in_range & (value != 0), value.cast("double"))),
    )


def _add_out_of_range_sum(total: Total, in_range_sum: Column) -> Column:
    return coalesce(in_range_sum + coalesce(total.loose, lit(0.0)), total.loose)


def as_double(total: Total) -> Column:
    """Convert a total to the nearest double, or null if no values were summed."""
    unscaled = try_add(
        try_multiply(total.millionths, lit(_REMAINDER_UNITS_PER_MILLIONTH)), total.dust
    )
    # A single division is accurate enough unless the dividend is not exactly representable as a double.
    needs_string_cast = (total.dust != 0) | (F.abs(total.millionths) >= 2**53)
    parsed = when(
        needs_string_cast, concat(unscaled.cast("string"), lit("e-16")).cast("double")
    )
    return _add_out_of_range_sum(
        total, coalesce(parsed, total.millionths.cast("double") / 1e6)
    )


def exact_sum(value: ColumnOrName, frequency: ColumnOrName | None = None) -> Column:
    """Aggregate function: return the order-independent sum of the non-null values, or null if there are none."""
    return as_double(exact_total(value, frequency))


def _floor_to_scale(
    millionths: Column, remainder: Column, scale: int = 6
) -> tuple[Column, Column]:
    """Floor a total to `scale` decimal places (at least 6). Return the unscaled value and whether it is inexact."""
    discarded = pmod(remainder, 10 ** (16 - scale))
    carry = ((remainder - discarded) * Decimal(10) ** (scale - 16)).cast(
        "decimal(38,0)"
    )
    unscaled = millionths if scale == 6 else millionths * 10 ** (scale - 6)
    # Modulo on high-precision decimals is slow, so skip it in the common case of a zero remainder.
    return when(remainder == 0, unscaled).otherwise(unscaled + carry), (
        remainder != 0
    ) & (discarded > 0)


def _round_truncated_quotient(quotient: Column, estimate: Column, scale: int) -> Column:
    """Round an unscaled quotient that was truncated to `scale + 1` decimal places to avoid double rounding."""
    scale_factor = 10 ** (scale + 1)
    exact = when(
        F.abs(estimate) < _MAX_UNSCALED_VALUE / scale_factor,
        F.round(quotient, -1) / scale_factor,
    )
    return coalesce(exact, F.round(estimate, scale))


def rounded_total(total: Total, scale: int, divisor: Column | int = 1) -> Column:
    """Divide a total by a count, rounding half away from zero to `scale` decimal places."""
    working_scale = max(scale + 1, 6)
    floored, is_inexact = _floor_to_scale(total.millionths, total.dust, working_scale)
    truncated = floored + ((floored < 0) & is_inexact).cast("int")
    quotient = when(
        total.loose.isNull(),
        _div(truncated, divisor * 10 ** (working_scale - scale - 1)),
    )
    approx_sum = _add_out_of_range_sum(
        total, total.millionths.cast("double") / 1e6 + total.dust.cast("double") / 1e16
    )
    return _round_truncated_quotient(
        quotient, try_divide(approx_sum, lit(divisor)), scale
    )


def rounded_sum(value: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the exact sum, rounded half away from zero."""
    return rounded_total(exact_total(value), scale)


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded half away from zero."""
    return rounded_total(exact_total(value), scale, divisor=count(value))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, factor: int = 1
) -> Column:
    """Return `factor * numerator / denominator` rounded half away from zero, or null if the denominator is 0."""
    numerator = column(numerator)
    denominator = column(denominator)
    quotient = _div(
        _as_decimal(numerator) * (factor * 10 ** (scale + 1)), _as_decimal(denominator)
    )
    return _round_truncated_quotient(
        quotient, try_divide(numerator * factor, denominator), scale
    )


def rounded_percent(
    numerator: Total, denominator: Total, estimate: Column, scale: int
) -> Column:
    """Return one total as a percentage of another, rounded half away from zero.

    `estimate` is the floating-point percentage, which only identifies the two candidate results. Integer
    arithmetic then determines which side of their midpoint the exact value falls on.
    """
    scale_factor = 10**scale
    lower = floor(when(F.abs(estimate) < 1e12 / scale_factor, estimate * scale_factor))
    diffs = (
        num * (200 * scale_factor) - den * (2 * lower + 1)
        for num, den in zip(numerator[:2], denominator[:2])
    )
    floored_diff, is_inexact = _floor_to_scale(*diffs)
    midpoint_cmp = signum(2 * floored_diff + is_inexact.cast("int")) * signum(
        as_double(denominator)
    )
    exact = (
        lower + ((midpoint_cmp > 0) | (midpoint_cmp == 0) & (lower >= 0)).cast("int")
    ) / scale_factor
    return coalesce(when(denominator.loose.isNull(), exact), F.round(estimate, scale))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator` without rounding, or null if the denominator is 0."""
    return try_divide(column(numerator) * 100.0, denominator)
