"""Leave-one-out peer comparisons, computed by subtracting from totals to avoid a self-join."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlens.operators.frames import summarise


def join_weekly(df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Inner-join a table with one row per `week`, which is small enough to broadcast at any data volume."""
    return df.join(broadcast(weekly_df), "week")


def with_week_totals(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `all_<column>`, the weekly total of each column. The total is null if all of the week's values are null."""
    return join_weekly(
        df,
        summarise(df, ["week"], **{f"all_{name}": f"sum({name})" for name in columns}),
    )


def leave_one_out_total(column: str) -> str:
    """Build an expression for the weekly total excluding the current row. Apply `with_week_totals` first."""
    return f"(all_{column} - coalesce({column}, 0))"
