"""Sessionisation and merging of date intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.frames import extend, over, so_far, summarise

OPEN_END = "DATE '9999-12-31'"


def assign_sessions(
    df: DataFrame, keys: Sequence[str], start: str, end: str, max_gap_days: int
) -> DataFrame:
    """Add `session`, which starts at 1 per key and increments after every gap of more than `max_gap_days`.

    Rows must be unique per key and start date, which limits each window partition to one row per day.
    """
    previous_max_end = f"max({end}) {over(keys, start, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    flagged_df = extend(
        df,
        session=f"int(coalesce(datediff({start}, {previous_max_end}) > {max_gap_days}, true))",
    )
    return extend(flagged_df, session=f"int(sum(session) {so_far(keys, start)})")


def merge_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent [`start_date`, `end_date`] periods.

    A null end date means open-ended and is returned as 9999-12-31. Rows with a null start, or that end before they
    start, cover no days and are dropped. `source_rows` counts the input rows merged into each period.
    """
    valid_df = extend(df, end_date=f"coalesce(end_date, {OPEN_END})").where(
        "start_date <= end_date"
    )
    deduplicated_df = summarise(
        valid_df,
        [*keys, "start_date"],
        end_date="max(end_date)",
        source_rows="count(*)",
    )
    return summarise(
        assign_sessions(
            deduplicated_df, keys, "start_date", "end_date", max_gap_days=1
        ),
        [*keys, "session"],
        start_date="min(start_date)",
        end_date="max(end_date)",
        source_rows="sum(source_rows)",
    ).drop("session")
