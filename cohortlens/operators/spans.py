"""Operators on weekly state stored as spans: rows valid from `first_week` to `last_week`, inclusive.

Most patients' state changes only a few times a year, so spans need far fewer rows than a patient-week panel.
These operators perform interval, as-of and lookback joins and weekly counts without building that panel.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.frames import extend, over, so_far, summarise, union
from cohortlens.operators.placement import repartition_for_fanout

SPAN_COLUMNS = ("first_week", "last_week")


def clip(df: DataFrame, start_expr: str, end_expr: str, weeks: range) -> DataFrame:
    """Add span bounds clipped to `weeks` and drop empty spans. Null bounds are treated as unbounded."""
    spans = extend(
        df,
        first_week=f"greatest({start_expr}, {weeks.start})",
        last_week=f"least({end_expr}, {weeks.stop - 1})",
    )
    return spans.where("first_week <= last_week")


def explode_weeks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per week."""
    return spans.selectExpr(
        "* EXCEPT (first_week, last_week)",
        "explode(sequence(first_week, last_week)) AS week",
    )


def resolve_overlaps_by_min(
    spans: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Split each key's overlapping spans into disjoint spans, keeping the minimum active `value_column`.

    Spans with identical bounds are merged before the first shuffle, so the number of weeks bounds the rows per key.
    """
    min_agg = {value_column: f"min({value_column})"}
    boundaries = f"array_union(collect_set(first_week) {over(keys)}, collect_set(last_week + 1) {over(keys)})"
    merged = extend(
        summarise(spans, [*keys, *SPAN_COLUMNS], **min_agg),
        cuts=f"sort_array({boundaries})",
    )
    segment_indices = "sequence(int(array_position(cuts, first_week)), int(array_position(cuts, last_week + 1)) - 1)"
    segments = merged.selectExpr(
        *keys, value_column, "cuts", f"explode({segment_indices}) AS piece"
    ).selectExpr(
        *keys,
        value_column,
        "cuts[piece - 1] AS first_week",
        "cuts[piece] - 1 AS last_week",
    )
    return summarise(segments, [*keys, *SPAN_COLUMNS], **min_agg)


def forward_fill(
    histories: Iterable[DataFrame], keys: Sequence[str], weeks: range
) -> DataFrame:
    """As-of join any number of histories by week, using one shuffle and one sort.

    Each history has the keys, a `week` and its own state columns. A new span starts at every week that
    appears in a history and holds the running maximum of each state column. State that expires needs
    another row in the week it expires, so that a span ends there.

    All rows for a key are processed in one task. Reduce each history to a bounded number of rows per key first.
    """
    changes = extend(union(histories), week=f"greatest(week, {weeks.start})").where(
        f"week < {weeks.stop}"
    )
    state_columns = [name for name in changes.columns if name not in (*keys, "week")]
    spans = repartition_for_fanout(changes, *keys).selectExpr(
        *keys,
        "week AS first_week",
        f"lead(week, 1, {weeks.stop}) {over(keys, 'week')} - 1 AS last_week",
        *(f"max({name}) {so_far(keys, 'week')} AS {name}" for name in state_columns),
    )
    return spans.where("first_week <= last_week")


def running_totals(
    spans: DataFrame, keys: Sequence[str], amounts: Mapping[str, str]
) -> DataFrame:
    """Sum the amounts of all active spans, returning disjoint spans per key. Gaps have totals of zero.

    Each span emits a positive delta in its first week and a negative delta after its last. Deltas are
    pre-aggregated before the shuffle, so even a skewed key reaches the window with at most one row per week.
    """
    endpoints = spans.selectExpr(
        *keys, *SPAN_COLUMNS, *(f"{expr} AS {name}" for name, expr in amounts.items())
    ).selectExpr(
        "* EXCEPT (first_week, last_week)",
        "stack(2, first_week, 1, last_week + 1, -1) AS (week, sign)",
    )
    deltas = summarise(
        endpoints, [*keys, "week"], **{name: f"sum(sign * {name})" for name in amounts}
    )
    totals = deltas.selectExpr(
        *keys,
        "week AS first_week",
        f"lead(week) {over(keys, 'week')} - 1 AS last_week",
        *(f"sum({name}) {so_far(keys, 'week')} AS {name}" for name in amounts),
    )
    return totals.where("last_week IS NOT NULL")


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group consecutive weeks into runs, with their length in `weeks`. Rows must be unique per key and `week`."""
    with_run_id = extend(df, run=f"week - row_number() {over(keys, 'week')}")
    span_aggregates = {
        "first_week": "min(week)",
        "last_week": "max(week)",
        "weeks": "int(count(*))",
    }
    return summarise(with_run_id, [*keys, "run"], **span_aggregates, **aggregates).drop(
        "run"
    )
