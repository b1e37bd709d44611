"""Parse and format CSV text with an unknown number of columns, which `from_csv` does not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from gridmart.functions.text import ColumnOrName, column

# Quoting applies only if a field starts with a quote. All quantifiers are possessive to prevent backtracking.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE = rf"{_FIELD}(?:,{_FIELD})*+"
_LEADING_BOM_AND_NEWLINES = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"


def csv_lines(content: ColumnOrName) -> Column:
    """Split file content into non-empty CSV lines, stripping the BOM and preserving newlines in quoted fields."""
    lines = regexp_extract_all(
        coalesce(content, lit("")), lit(f"{_LEADING_BOM_AND_NEWLINES}({_LINE})"), 1
    )
    return array_remove(lines, "")


def first_csv_line(content: ColumnOrName) -> Column:
    """Return the first element of `csv_lines` without splitting the whole file, or null if there is none."""
    return nullif(
        regexp_extract(content, f"{_LEADING_BOM_AND_NEWLINES}({_LINE})", 1), lit("")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes, the common case, use a plain split."""
    line = column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def first_csv_field(line: ColumnOrName) -> Column:
    """Return the first element of `csv_fields` without splitting the whole line."""
    line = column(line)
    unquoted = _unquote(regexp_extract(line, _FIELD, 0))
    return when(line.startswith('"'), unquoted).otherwise(substring_index(line, ",", 1))


def _quote_if_needed(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[",\r\n]'), quoted).otherwise(field)


def csv_line(fields: ColumnOrName) -> Column:
    """Format an array of strings as a CSV line, writing nulls as empty fields."""
    return array_join(transform(fields, _quote_if_needed), ",", "")
