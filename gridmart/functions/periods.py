"""Parse source labels into `YYYY-MM` periods and extract their date parts.

Periods are handled as strings, so results do not depend on the time zone or locale.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    get,
    lit,
    localtimestamp,
    lpad,
    octet_length,
    overlay,
    substring,
    trim,
    when,
)

from gridmart.functions.text import ColumnOrName, column, matches, text_array

# Period label formats used by the data sources.
MONTHLY_LABEL = r"\d{4}M(?:0?[1-9]|1[0-2])"
DASHED_LABEL = r"\d{4}-(?:0[1-9]|1[0-2])"
YEAR_LABEL = r"\d{4}(?:\.0)?"
PLAIN_YEAR_LABEL = r"\d{4}"
SERVICE_MONTH = r"\d{4}-(?:0?[1-9]|1[0-2])"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Meteorological seasons of three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")


def parse_month(text: ColumnOrName) -> Column:
    """Normalize a `YYYY-MM` or `YYYY-M` string to `YYYY-MM`. Return null for any other input."""
    padded = when(octet_length(text) == 7, column(text)).otherwise(
        overlay(text, lit("0"), 6, 0)
    )
    return when(matches(text, SERVICE_MONTH), padded)


def parse_month_label(
    text: ColumnOrName,
    formats: Iterable[str] = (MONTHLY_LABEL, DASHED_LABEL, YEAR_LABEL),
) -> Column:
    """Parse a trimmed label to `YYYY-MM`, or null if it matches none of `formats`. Year-only labels map to January."""
    label = trim(text)
    has_month = substring(label, 5, 1).isin("M", "-")
    month = when(has_month, lpad(substring(label, 6, 2), 2, "0")).otherwise("01")
    return when(matches(label, *formats), concat_ws("-", substring(label, 1, 4), month))


def parse_plain_year(text: ColumnOrName) -> Column:
    """Return the trimmed label if it is exactly four digits, otherwise null."""
    label = trim(text)
    return when(matches(label, PLAIN_YEAR_LABEL), label)


def year_of(period: ColumnOrName = "period") -> Column:
    """Extract the year as an integer."""
    return substring(period, 1, 4).try_cast("int")


def month_of(period: ColumnOrName = "period") -> Column:
    """Extract the month as an integer from 1 to 12."""
    return substring(period, 6, 2).try_cast("int")


def quarter_of(period: ColumnOrName = "period") -> Column:
    """Extract the quarter as an integer from 1 to 4."""
    return ((month_of(period) + 2) / 3).cast("int")


def calendar_parts(period: ColumnOrName = "period") -> list[Column]:
    """Return the `year`, `quarter` and `month` columns for a period."""
    return [
        year_of(period).alias("year"),
        quarter_of(period).alias("quarter"),
        month_of(period).alias("month"),
    ]


def first_day(period: ColumnOrName = "period") -> Column:
    """Return the first day of the month as a date."""
    return concat(period, lit("-01")).try_cast("date")


def month_name(period: ColumnOrName = "period") -> Column:
    """Return the full English month name."""
    return get(text_array(MONTH_NAMES), month_of(period) - 1)


def season(period: ColumnOrName = "period") -> Column:
    """Return the meteorological season in the northern hemisphere."""
    return get(text_array(SEASONS), (month_of(period) % 12 / 3).cast("int"))


def quarter_label(period: ColumnOrName = "period") -> Column:
    """Return the quarter label, `Q1` to `Q4`."""
    return concat(lit("Q"), quarter_of(period).cast("string"))


def year_quarter(period: ColumnOrName = "period", separator: str = "") -> Column:
    """Return a year-quarter label that sorts chronologically, such as `2022Q3`."""
    return concat(substring(period, 1, 4), lit(separator), quarter_label(period))


def month_number(period: ColumnOrName = "period") -> Column:
    """Return a sequential month index, where January of year 0 is 1."""
    return year_of(period) * 12 + month_of(period)


def utc_now() -> Column:
    """Return the current query time in UTC as a TIMESTAMP_NTZ, matching the timestamps in the landing tables."""
    return convert_timezone(None, lit("UTC"), localtimestamp())


def _months_since_year_zero(period: str) -> int:
    return int(period[:4]) * 12 + int(period[5:]) - 1


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of months, numbered from 1."""

    first: str
    last: str

    def __post_init__(self) -> None:
        well_formed = all(
            re.fullmatch(DASHED_LABEL, period) for period in (self.first, self.last)
        )
        if not well_formed or self.first > self.last:
            raise ValueError(
                f"{self.first!r} to {self.last!r} is no range of YYYY-MM months"
            )

    @property
    def periods(self) -> list[str]:
        """The `YYYY-MM` periods in chronological order."""
        months = range(
            _months_since_year_zero(self.first), _months_since_year_zero(self.last) + 1
        )
        return [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]

    @property
    def years(self) -> list[int]:
        """The years that overlap the calendar range."""
        return list(range(int(self.first[:4]), int(self.last[:4]) + 1))

    @property
    def quarters(self) -> list[tuple[int, int]]:
        """The (year, quarter) pairs that overlap the calendar range."""
        return sorted(
            {(int(period[:4]), (int(period[5:]) + 2) // 3) for period in self.periods}
        )

    def contains(self, period: ColumnOrName = "period") -> Column:
        """Check whether a `YYYY-MM` period is within the calendar range. Supports predicate pushdown."""
        return column(period).between(self.first, self.last)

    def mentioned_in(self, text: ColumnOrName) -> Column:
        """Check whether `text` contains any of the calendar's years."""
        return column(text).rlike("|".join(map(str, self.years)))

    def time_id(self, period: ColumnOrName = "period") -> Column:
        """Return the 1-based month index, or null if out of range. Avoids joining facts to the time dimension."""
        month_index = month_number(period) - _months_since_year_zero(self.first)
        return when(self.contains(period), month_index.cast("bigint"))
