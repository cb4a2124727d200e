"""Build SQL expressions from Python values and mappings."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | bool | int | float | date | None


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Strings are escaped, so names taken from data are safe to pass."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_literal(values: Iterable[Value]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate, or `false` if `values` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"({expression} IN ({values_sql}))" if values_sql else "false"


def case_when(conditions: Mapping[str, str], otherwise: Value = None) -> str:
    """Build a CASE expression that returns the first matching label. `conditions` maps each label to its predicate."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def recode(
    expression: str, mapping: Mapping[Value, Value], otherwise: Value = None
) -> str:
    """Build a CASE expression that recodes values using a small mapping."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def stack(rows: Iterable[Iterable[str]], *columns: str) -> str:
    """Build a `stack` generator that expands each input row into the given rows of expressions, keeping nulls."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(columns)})"
