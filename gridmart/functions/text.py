"""Parse numbers, missing-value markers and codes from raw string columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    length,
    lit,
    nanvl,
    split,
    substring,
    try_element_at,
    when,
)

ColumnOrName = Column | str

DECIMAL_NUMBER = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
# Every character that can start a numeric string sorts before this one.
_AFTER_DIGITS = ":"

# Strings that represent a missing value in staged data.
MISSING_MARKERS = ("", "NA", "N/A", "NaN")


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array. Values must not contain commas."""
    return split(lit(",".join(values)), ",")


def matches(text: ColumnOrName, *patterns: str) -> Column:
    """Check whether `text` fully matches any of the regex patterns."""
    return column(text).rlike(rf"\A(?:{'|'.join(patterns)})\z")


def _finite_double(text: Column) -> Column:
    # Modulo infinity preserves finite values and turns infinite ones into NaN, which avoids a second cast.
    return nanvl(text.try_cast("double") % float("inf"), lit(None))


def as_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Return null if it is invalid.

    A plain cast is too permissive: it also accepts `NaN`, `inf`, `1d`, `0x1p3` and tab padding. None of
    those both starts with 1-9 and ends in a digit, so strings that do (the common case) skip the regex.
    """
    text = column(text)
    use_fast_path = text.between("1", _AFTER_DIGITS) & substring(text, -1, 1).between(
        "0", "9"
    )
    return when(use_fast_path | matches(text, DECIMAL_NUMBER), _finite_double(text))


def is_number(text: ColumnOrName) -> Column:
    """Check whether `as_number` would be non-null. Faster on word or date columns because it avoids failed casts."""
    text = column(text)
    return (
        (text < _AFTER_DIGITS)
        & matches(text, DECIMAL_NUMBER)
        & _finite_double(text).isNotNull()
    )


def is_missing(text: ColumnOrName) -> Column:
    """Check whether `text` is null or a missing-value marker."""
    return coalesce(column(text).isin(*MISSING_MARKERS), lit(True))


def has_valid_length(text: ColumnOrName, max_length: int) -> Column:
    """Check whether `text` has between 1 and `max_length` characters. Return false for null."""
    return column(text).isNotNull() & length(text).between(1, max_length)


def translate_code(
    code: ColumnOrName, names_by_code: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up the name for `code` in a small static mapping, falling back to `default`."""
    lookup = create_map(*(lit(text) for pair in names_by_code.items() for text in pair))
    return coalesce(try_element_at(lookup, column(code)), lit(default))
