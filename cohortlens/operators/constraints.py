"""Key, not-null and width constraints, checked as a job since Parquet enforces none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cohortlens.functions.counters import bitset_mask, bitset_word_index
from cohortlens.functions.expressions import stack
from cohortlens.operators.frames import summarise

CHECKS = ("key", "required", "width")


class ConstraintError(ValueError):
    """Rows broke a constraint of the table that they were meant for."""


@dataclass(frozen=True)
class Constraints:
    """What a table should satisfy. The key only has to be unique among the rows matching `key_scope`."""

    key: Sequence[str]
    required: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    key_scope: str = "true"


def any_null(columns: Sequence[str]) -> str:
    """True if any of the columns is null."""
    return " OR ".join(f"{name} IS NULL" for name in columns) or "false"


def find_violations(rows: DataFrame, constraints: Constraints) -> DataFrame:
    """The offending keys and rows as (`check_name`, `record` in JSON, `violations`).

    A repeated key counts its rows beyond the first; nulls in a key are equal. Widths are in code points.
    """
    repeated = (
        summarise(
            rows.where(constraints.key_scope),
            constraints.key,
            violations="count(*) - 1",
        )
        .where("violations > 0")
        .selectExpr(
            "'key' AS check_name",
            f"to_json(struct({', '.join(constraints.key)})) AS record",
            "violations",
        )
    )
    incomplete = any_null(constraints.required)
    too_wide = (
        " OR ".join(
            f"length({name}) > {width}" for name, width in constraints.widths.items()
        )
        or "false"
    )
    checks = stack(
        [("'required'", incomplete), ("'width'", too_wide)], "check_name", "failed"
    )
    malformed = (
        rows.where(f"{incomplete} OR {too_wide}")
        .selectExpr("struct(*) AS fields", checks)
        .where("failed")
        .selectExpr("check_name", "to_json(fields) AS record", "1L AS violations")
    )
    return repeated.unionByName(malformed)


def require_key(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `ConstraintError`, with examples, unless the key is unique and free of nulls."""
    if _check_key_with_bitmap(rows, key):
        return
    offenders = summarise(rows, key, copies="count(*)").where(
        f"copies > 1 OR {any_null(key)}"
    )
    examples = offenders.orderBy(*key).take(3)
    if examples:
        raise ConstraintError(
            f"Repeated or null keys for {table_name}: {[row.asDict() for row in examples]}"
        )


def _check_key_with_bitmap(rows: DataFrame, key: Sequence[str]) -> bool:
    """Whether the key has an int column, such as a week, and holds.

    That column's values are gathered as bits, so up to 64 rows are shuffled as one. A repeat or a null sets no new bit.
    """
    number = next(
        (name for name, kind in rows.dtypes if name in key and kind == "int"), None
    )
    if number is None:
        return False
    others = [name for name in key if name != number]
    placed = rows.selectExpr(
        *others,
        f"{bitset_word_index(number)} AS key_word",
        f"{bitset_mask(number)} AS key_bit",
    )
    words = summarise(
        placed,
        [*others, "key_word"],
        key_holds="count(*) <=> bit_count(bit_or(key_bit))",
    )
    return words.where(f"NOT key_holds OR {any_null(others)}").isEmpty()
