"""Small builders for the SQL texts that state a job's result independently.

The SQL beside each job is written for DuckDB in the shape of the original
diagnostic scripts (self-joins, unions, scalar formulas).  DuckDB's decimal
division returns a double, so exact half-up rounding is spelled out in 128-bit
integers here.
"""

from __future__ import annotations


def sql_half_up(num: str, den: str, scale: int, precision: int) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places as
    ``DECIMAL(precision, scale)``; NULL when ``den`` is 0."""
    f = 10**scale
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"((abs({n}) * {2 * f} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DOUBLE) / {f} "
            f"AS DECIMAL({precision},{scale})) END)")


def sql_list(values) -> str:
    """A SQL ``IN`` list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
