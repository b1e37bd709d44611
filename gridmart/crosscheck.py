"""A second statement, in DuckDB's SQL, of what each job returns. The tests compare the two.

The `.sql` files lie in `sql` folders beside the jobs and are named for what they compute. A file
may open with `-- uses: a, b`, which puts those files in front of it as named subqueries. The
shorthand `${name: first; second}` stands for one of the expressions below.
"""

import re
from functools import cache
from pathlib import Path

SQL_MACROS = {
    # The finite decimal that a text spells.
    "number": r"""CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END""",
    # YYYY-MM for text that is exactly a month.
    "month": r"""CASE WHEN regexp_full_match({0}, '\d\d\d\d-(0?[1-9]|1[0-2])')
        THEN {0}[:5] || lpad({0}[6:], 2, '0') END""",
    # A double as a whole number of trillionths, read from its shortest decimal text.
    "units": "(({0})::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT",
    # The quotient of two whole numbers to some places, half away from zero.
    "quotient": """((sign({0}) * sign({1}) * ((2 * abs({0}) * (10 ** {2})::HUGEINT + abs({1}))
        // nullif(2 * abs({1}), 0)))::DOUBLE / 10 ** {2})""",
    "rounded": "${{quotient: ${{units: {0}}}; ${{units: 1}}; {1}}}",
    "rounded_sum": "${{quotient: sum(${{units: {0}}}); ${{units: 1}}; {1}}}",
    "rounded_mean": "${{quotient: sum(${{units: {0}}}); count({0}) * ${{units: 1}}; {1}}}",
    "exact_sum": "(sum(${{units: {0}}}) / 1e12)",
    # Pearson's r of complete pairs; null if a side is constant.
    "pearson": """CASE WHEN min({0}) < max({0}) AND min({1}) < max({1})
        THEN CASE WHEN abs(corr({0}, {1})) > 1 - 1e-14 THEN sign(corr({0}, {1})) ELSE corr({0}, {1}) END END""",
    # The two-sided p-value of r for whole degrees of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    "p_value": """CASE WHEN ({0}) IS NULL OR ({1}) < 1 THEN NULL WHEN abs({0}) = 1 THEN 0
        WHEN ({1}) % 2 = 0 THEN greatest(0, 1 - abs({0}) * list_sum([
            exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * pow(1 - ({0}) * ({0}), k)
            FOR k IN range(({1}) // 2)]))
        ELSE greatest(0, 1 - 2 / pi() * (asin(abs({0})) + abs({0}) * coalesce(list_sum([
            exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow(1 - ({0}) * ({0}), k + 0.5)
            FOR k IN range(({1}) // 2)]), 0))) END""",
}

_USES_DIRECTIVE = re.compile(r"-- uses: (.*)")
_INNERMOST_MACRO = re.compile(r"\$\{(\w+): ([^{}]*)\}")


@cache
def sql_files() -> dict[str, Path]:
    """All statements and shared subqueries, by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    text = sql_files()[name].read_text(encoding="utf-8")
    parts = {}
    for line in _USES_DIRECTIVE.findall(text):
        for used in line.split(", "):
            parts |= _load_sql_with_dependencies(used)
    return parts | {name: text}


def duckdb_sql(name: str) -> str:
    """One self-contained statement over views that are named like the input tables."""
    subqueries = ",\n".join(
        f"{part} AS (\n{text})"
        for part, text in _load_sql_with_dependencies(name).items()
    )
    statement = f"WITH {subqueries}\nSELECT * FROM {name}"
    expanded = True
    while expanded:
        statement, expanded = _INNERMOST_MACRO.subn(
            lambda found: SQL_MACROS[found[1]].format(*found[2].split("; ")), statement
        )
    return statement
