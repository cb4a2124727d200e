"""Incremental updates to a populated store, with a cost proportional to the size of the change.

Retractions, code releases and practices that join or leave all reduce to inserted or deleted indicators, and patients who
enter or leave the denominator. These are mapped to the affected practice-weeks, and only those are recomputed, using
only their own practices' patients. Standard deviations for all other practices are derived from the stored moments, and
only the monthly partitions with deleted indicators are rewritten.

A job logs an amendment, applies it, and only then marks the source change as processed. On restart it computes the
remaining work. The log keeps each count's earliest old value, so the tables and the log match an uninterrupted run.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlens.functions.dates import (
    iso_number,
    monday,
    month_number,
    year_month_expr,
    sunday,
    week_number_expr,
    year_week,
)
from cohortlens.functions.expressions import literal, is_in
from cohortlens.jobs.indicators import (
    INDICATOR_TABLE_FILTERS,
    INDICATOR_SCHEMA,
    read_indicators,
)
from cohortlens.jobs.patient_state import mark_outdated
from cohortlens.jobs.practice_weeks import (
    get_built_weeks,
    diff_counts,
    replace_weeks,
    read_practice_weeks,
)
from cohortlens.operators.frames import (
    symmetric_difference,
    extend,
    empty_dataframe,
    scalar,
    summarise,
    union,
)
from cohortlens.operators.keys import only
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.operators.spans import SPAN_COLUMNS, explode_weeks, running_totals
from cohortlens.plans.cohort import qualifying_spells
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import Network
from cohortlens.plans.practice_weeks import (
    COUNT_COLUMNS,
    RATIO_MOMENTS,
    finalise_weekly_counts,
)
from cohortlens.plans.reach import (
    relevant_date_range,
    with_affected_weeks,
    filter_relevant_indicators,
)
from cohortlens.session import run_concurrently
from cohortlens.sources.inputs import PATIENT_KEY, SCHEMAS
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import CARE

PATIENT_TABLES = ("registrations", "episodes", "smoking_events", "vaccinations")

_CHANGE_LOG_KEY = ("table_name", "year_week", "practice_id", "item")
_PRACTICE_WEEK_KEY = ["week", "practice_id"]
_PRACTICE_LEVEL_COLUMNS = (*_PRACTICE_WEEK_KEY, *COUNT_COLUMNS, *RATIO_MOMENTS)


class Amendment:
    """A change set that has been computed but not yet written to the store.

    Args:
        network: The patient tables, reflecting the state after the change.
        store: The store to update.
        added: Indicator rows to insert, not already in the store.
        withdrawn: Stored indicator rows to delete, without duplicates.
        spells: The registrations of the patients who enter or leave the denominator.
        also_stale: Additional `practice_id` and `week` pairs to recompute.

    Attributes:
        weeks: The weeks in which any count or moment changes.
        weeks_before: The currently stored rows for those weeks.
        weeks_after: The rows for those weeks after the change.
    """

    def __init__(
        self,
        network: Network,
        store: TableStore,
        added: DataFrame | None = None,
        withdrawn: DataFrame | None = None,
        spells: DataFrame | None = None,
        also_stale: DataFrame | None = None,
    ):
        self._network = network
        self._store = store
        self._also_stale = also_stale
        self._spells = (
            empty_dataframe(store.spark, SCHEMAS["registrations"])
            if spells is None
            else spells
        )
        deltas = [
            extend(df, step=literal(sign))
            for sign, df in ((1, added), (-1, withdrawn))
            if df is not None
        ]
        changed = union(
            [empty_dataframe(store.spark, f"{INDICATOR_SCHEMA}, step int"), *deltas]
        )
        self._changed = materialise(
            extend(changed, month=year_month_expr("indicator_date"))
        )
        self._withdrawn, (stale_keys, stale_weeks) = run_concurrently(
            store.spark,
            lambda: as_lookup(self._changed.where("step < 0").select(*INDICATOR_KEY)),
            self._stale_weeks,
        )
        stored = read_practice_weeks(store).where(
            is_in("year_week", map(iso_number, stale_weeks))
        )
        self._old = stored.join(stale_keys, _PRACTICE_WEEK_KEY, "left_semi").select(
            *_PRACTICE_LEVEL_COLUMNS
        )
        self._new = (
            materialise(
                self._rebuilt(stale_keys, range(min(stale_weeks), max(stale_weeks) + 1))
            )
            if stale_weeks
            else self._old
        )
        self.weeks = sorted(
            scalar(symmetric_difference(self._old, self._new), "collect_set(week)")
        )
        self.weeks_before = stored.where(
            is_in("year_week", map(iso_number, self.weeks))
        )
        unaffected = self.weeks_before.join(
            stale_keys, _PRACTICE_WEEK_KEY, "left_anti"
        ).select(*_PRACTICE_LEVEL_COLUMNS)
        # Safe to broadcast: there is only one row per calendar week.
        runs_by_week = broadcast(
            summarise(self.weeks_before, ["week"], added_in_run="max(added_in_run)")
        )
        updated = finalise_weekly_counts(
            union([unaffected, self._new.where(is_in("week", self.weeks))])
        )
        self.weeks_after = updated.join(runs_by_week, "week", "left")

    def changes(self) -> DataFrame:
        """Return change log rows for the indicator counts (by week and category) and the weekly measures."""
        old, new = (
            extend(df, year_week=year_week("week")) for df in (self._old, self._new)
        )
        measures = extend(
            diff_counts(old, new).withColumnRenamed("measure", "item"),
            table_name="'practice_weeks'",
        )
        return union(
            [extend(self._indicator_counts(), table_name="'indicators'"), measures]
        )

    def apply(self) -> None:
        """Atomically replace the changed weeks, then update the indicator tables."""
        withdrawn_care = self._changed.where(f"step < 0 AND {is_in('category', CARE)}")
        run_concurrently(
            self._store.spark,
            partial(replace_weeks, self._store, self.weeks_after, self.weeks),
            partial(
                mark_outdated,
                self._store,
                union(df.select(*PATIENT_KEY) for df in (withdrawn_care, self._spells)),
            ),
        )
        run_concurrently(
            self._store.spark,
            *(
                partial(self._amend_part, *item)
                for item in INDICATOR_TABLE_FILTERS.items()
            ),
        )

    def _stale_weeks(self) -> tuple[DataFrame, list[int]]:
        """Return the keys of built practice-weeks affected by a changed indicator or spell, and their distinct weeks."""
        built_weeks = get_built_weeks(self._store)
        study = self._network.study
        weeks = range(built_weeks[0], built_weeks[-1] + 1) if built_weeks else range(0)
        span_dfs = [
            with_affected_weeks(self._changed, weeks, study),
            qualifying_spells(self._spells, weeks, study),
        ]
        if self._also_stale is not None:
            span_dfs.append(
                extend(self._also_stale, **dict.fromkeys(SPAN_COLUMNS, "week"))
            )
        spans = union(df.select("practice_id", *SPAN_COLUMNS) for df in span_dfs)
        affected = explode_weeks(
            running_totals(spans, ["practice_id"], {"causes": "1"}).where("causes > 0")
        )
        stale_keys = as_lookup(
            affected.where(is_in("week", built_weeks)).select(*_PRACTICE_WEEK_KEY)
        )
        return stale_keys, scalar(stale_keys, "collect_set(week)")

    def _rebuilt(self, stale_keys: DataFrame, weeks: range) -> DataFrame:
        filter_practices = only(stale_keys.select("practice_id"))
        inputs = self._network.inputs
        _, end_date = relevant_date_range(weeks, self._network.study)
        indicators = self._amended(
            read_indicators(self._store, range(month_number(end_date) + 1)),
            self._changed,
        )
        subnetwork = self._network.replacing(
            **{name: filter_practices(inputs[name]) for name in PATIENT_TABLES}
        )
        relevant = filter_relevant_indicators(
            filter_practices(indicators.select(*INDICATOR_KEY)),
            stale_keys,
            weeks,
            self._network.study,
        )
        counts = subnetwork.practice_counts(relevant, weeks)
        return counts.join(stale_keys, _PRACTICE_WEEK_KEY, "left_semi").select(
            *_PRACTICE_LEVEL_COLUMNS
        )

    def _amended(self, stored: DataFrame, changed: DataFrame) -> DataFrame:
        return union(
            [
                stored.join(self._withdrawn, list(INDICATOR_KEY), "left_anti"),
                changed.where("step > 0"),
            ]
        )

    def _indicator_counts(self) -> DataFrame:
        """Return old and new indicator counts. Changes that net to zero are kept, as a job may fail between them."""
        week_expr = week_number_expr("indicator_date")
        group_key = [*_PRACTICE_WEEK_KEY, "item"]
        # A week can span two months.
        start_months, end_months = (
            f"collect_set({year_month_expr(day_fn(week_expr))})"
            for day_fn in (monday, sunday)
        )
        stored = read_indicators(
            self._store,
            set(scalar(self._changed, f"concat({start_months}, {end_months})")),
        )
        stored, changed = (
            extend(df, week=week_expr, item="category")
            for df in (only(self._changed.select("practice_id"))(stored), self._changed)
        )
        deltas = as_lookup(summarise(changed, group_key, gain="sum(step)"))
        existing = stored.join(deltas, group_key, "left_semi").selectExpr(
            *group_key, "true AS held"
        )
        counts = summarise(
            union([deltas, existing]),
            group_key,
            old_value="count(held)",
            new_value="count(held) + sum(gain)",
        )
        return extend(counts, year_week=year_week("week")).drop("week")

    def _amend_part(self, table: Table, predicate: str) -> None:
        changed = self._changed.where(predicate)
        row_count, months = changed.selectExpr(
            "count(*)", "collect_set(month) FILTER (WHERE step < 0)"
        ).first()
        if row_count:
            self._store.rewrite(
                table,
                self._amended(self._store.read_periods(table, set(months)), changed),
                months,
            )


def define_change_log(name: str) -> Table:
    """Define the table that logs the counts changed by one job's amendments. `entry` is the write sequence number."""
    key_schema = "table_name string, year_week int, practice_id string, item string"
    return Table(
        name, f"run int, entry int, {key_schema}, old_value bigint, new_value bigint"
    )


def log_changes(
    store: TableStore, log_table: Table, amendment: Amendment, run: int
) -> None:
    """Append an amendment's pending changes to the change log, tagged with the job's run number."""
    store.append(
        log_table,
        extend(
            amendment.changes(),
            run=literal(run),
            entry=literal(store.version(log_table)),
        ),
    )


def read_net_changes(
    store: TableStore, log_table: Table, run: int | None = None
) -> DataFrame:
    """Return the `old_value` and `new_value` of each count with a net change in one run, or across all runs.

    For `table_name` 'indicators', `item` is a category, and indicators are counted in the week of their date. For
    'practice_weeks', it is the name of a weekly measure. Missing rows count as 0.
    """
    entries = (
        store.read(log_table)
        if run is None
        else store.read(log_table).where(f"run = {run}")
    )
    counts = summarise(
        entries,
        _CHANGE_LOG_KEY,
        old_value="min_by(old_value, entry)",
        new_value="max_by(new_value, entry)",
    )
    return counts.where("old_value != new_value")
