"""Maintain per-patient state incrementally across weekly runs.

Registrations, diagnoses, plans, smoking and vaccination stay relevant regardless of when they were recorded. To avoid a
full history scan each week, the store retains only the few records per patient that can still affect results
(`plans.reach`). A run reads that state plus any new data: newer indicator writes and new files in the four patient
tables. The state has the same structure as the history, so late-arriving records need no special handling.

Each run appends the new data, and the state is compacted about once a quarter. The history is only reread for weeks
that predate the state, for tables with a deleted or rewritten file, and for patients marked as outdated.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from operator import getitem
from typing import Any

from pyspark.sql import DataFrame

from cohortlens.functions.dates import week_start_date, year_month_range
from cohortlens.functions.expressions import literal, is_in
from cohortlens.jobs.indicators import (
    indicator_versions,
    read_indicators,
    read_indicators_since,
)
from cohortlens.jobs.withheld import (
    exclude_withheld_registrations,
    exclude_withheld_patients,
    exclude_patients,
)
from cohortlens.operators.frames import extend, union
from cohortlens.operators.keys import only
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import Network
from cohortlens.plans.reach import (
    care_state,
    relevant_date_range,
    episode_state,
    registration_state,
    smoking_state,
    vaccination_state,
)
from cohortlens.session import run_concurrently
from cohortlens.sources.inputs import PATIENT_KEY, SCHEMAS
from cohortlens.sources.ledger import ProcessedFileTracker
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import CARE

# Minimum number of recently built weeks that can be restated from the state.
RESTATABLE_WEEKS = 13

REGISTRATION_STATE = Table("patient_state/registrations", SCHEMAS["registrations"])
EPISODE_STATE = Table("patient_state/episodes", SCHEMAS["episodes"])
CARE_STATE = Table(
    "patient_state/care",
    "practice_id string, patient_id bigint, indicator_date date, category string",
)
SMOKING_STATE = Table(
    "patient_state/smoking",
    f"{SCHEMAS['smoking_events']}, dormant boolean",
    partition_by=("dormant",),
)
VACCINATION_STATE = Table("patient_state/vaccinations", SCHEMAS["vaccinations"])
OUTDATED_PATIENTS = Table(
    "patient_state/outdated", "practice_id string, patient_id bigint, after_version int"
)

# Maps each state table to the function that compacts its history as of a given date.
STATE_TABLES: dict[Table, Callable[[DataFrame, date], DataFrame]] = {
    REGISTRATION_STATE: registration_state,
    EPISODE_STATE: episode_state,
    CARE_STATE: care_state,
    SMOKING_STATE: smoking_state,
    VACCINATION_STATE: lambda vaccinations, _: vaccination_state(vaccinations),
}
_STATE_TABLE_BY_INPUT = {
    "registrations": REGISTRATION_STATE,
    "episodes": EPISODE_STATE,
    "smoking_events": SMOKING_STATE,
    "vaccinations": VACCINATION_STATE,
}


def mark_outdated(store: TableStore, patients: DataFrame) -> None:
    """Invalidate these patients' state before rows are deleted or restored. The next run rebuilds it from history."""
    if any(map(store.holds, STATE_TABLES)) and not patients.isEmpty():
        outdated_df = extend(
            patients.select(*PATIENT_KEY).distinct(),
            after_version=literal(store.version(OUTDATED_PATIENTS)),
        )
        store.append(OUTDATED_PATIENTS, outdated_df)


class IncrementalState:
    """Combines stored state with new rows to build a range of weeks without reading the full history."""

    def __init__(self, network: Network, store: TableStore, weeks: range):
        self._network = network
        self._store = store
        self._weeks = weeks
        self._outdated_version = store.version(OUTDATED_PATIENTS)
        self._writes: list[Callable[[], None]] = []
        tasks = self._carry_records, self._carry_indicators
        (self._ledger, self._patients), self._indicators = run_concurrently(
            store.spark, *tasks
        )

    def practice_counts(self) -> DataFrame:
        """Return `Network.practice_counts` for these weeks, excluding withheld records."""
        return self._patients.practice_counts(self._indicators, self._weeks)

    def save(self) -> None:
        """Write the new rows to the stored state. If interrupted, the next run rereads the history."""
        run_concurrently(self._store.spark, *self._writes)
        self._ledger.record(self._record_versions())

    def _record_versions(self) -> str:
        return str(
            [self._store.version(table) for table in _STATE_TABLE_BY_INPUT.values()]
        )

    def _carry_records(self) -> tuple[ProcessedFileTracker, Network]:
        """Return the file tracker and a network whose patient tables are replaced by their state plus new rows.

        Tables that are not backed by plain files are read in full.
        """
        tracker = ProcessedFileTracker(
            self._store,
            "patient_state",
            self._network.inputs,
            _STATE_TABLE_BY_INPUT,
            self._record_versions,
        )
        state_dfs = {}
        for name in filter(tracker.tracks, _STATE_TABLE_BY_INPUT):
            read_history = partial(getitem, tracker.inputs, name)
            read_new_rows = partial(tracker.new_rows, name)
            state_dfs[name] = self._carry(
                _STATE_TABLE_BY_INPUT[name],
                read_history,
                read_new_rows,
                tracker.is_intact(name),
            )
        return tracker, exclude_withheld_registrations(
            self._network.replacing(**state_dfs), self._store
        )

    def _carry_indicators(self) -> DataFrame:
        """Return the non-care indicators from the relevant months, combined with the care state."""
        store = self._store
        is_care = is_in("category", CARE)

        def read_care_indicators(after_versions: list[int] | None = None) -> DataFrame:
            return (
                read_indicators_since(store, after_versions)
                .where(is_care)
                .select(*INDICATOR_KEY)
            )

        versions = indicator_versions(store)
        processed_versions = store.notes(CARE_STATE).get("indicator_versions")
        care_df = self._carry(
            CARE_STATE,
            history=read_care_indicators,
            arrivals=lambda: (
                None
                if processed_versions == versions
                else read_care_indicators(processed_versions)
            ),
            intact=processed_versions is not None,
            indicator_versions=versions,
        )
        recent_df = read_indicators(
            store,
            year_month_range(*relevant_date_range(self._weeks, self._network.study)),
        )
        return union(
            [recent_df.where(f"NOT {is_care}").select(*INDICATOR_KEY), care_df]
        )

    def _carry(
        self,
        table: Table,
        history: Callable[[], DataFrame],
        arrivals: Callable[[], DataFrame | None],
        intact: bool,
        **progress: Any,
    ) -> DataFrame:
        """Return the rows to use in place of a table's full history for these weeks, and queue its state update.

        The `settled_week` metadata is the compaction cutoff: the state is compacted up to the Monday of that week.
        """
        store = self._store
        lead_in = self._network.study.lead_in_weeks
        metadata, progress = store.notes(table), {
            **progress,
            "outdated_version": self._outdated_version,
        }
        cutoff_week = max(
            self._weeks.stop - RESTATABLE_WEEKS - lead_in,
            metadata.get("settled_week", 0),
        )

        def compact_state(df: DataFrame) -> None:
            compacted_df = STATE_TABLES[table](
                exclude_withheld_patients(df, store), week_start_date(cutoff_week)
            )
            store.replace(table, compacted_df, settled_week=cutoff_week, **progress)

        if (
            not intact
            or metadata.get("settled_week", self._weeks.stop)
            > self._weeks.start - lead_in
        ):
            self._writes.append(partial(compact_state, history_df := history()))
            return history_df
        state_df, new_df = store.read(table), arrivals()
        has_outdated_patients = metadata["outdated_version"] < self._outdated_version
        if has_outdated_patients:
            outdated_df = store.read(OUTDATED_PATIENTS).where(
                f"after_version >= {metadata['outdated_version']}"
            )
            outdated_keys = outdated_df.select(*PATIENT_KEY)
            state_df = exclude_patients(state_df, outdated_keys)
            reloaded_df = only(outdated_keys)(history())
            new_df = reloaded_df if new_df is None else union([new_df, reloaded_df])
        combined_df = state_df if new_df is None else union([state_df, new_df])
        if "dormant" in state_df.columns:
            state_df, new_df = state_df.where("NOT dormant"), _with_reactivated_records(
                new_df, state_df, week_start_date(metadata["settled_week"])
            )
        if (
            has_outdated_patients
            or cutoff_week >= metadata["settled_week"] + RESTATABLE_WEEKS
        ):
            self._writes.append(partial(compact_state, combined_df))
        elif new_df is not None:
            self._writes.append(partial(store.append, table, new_df, **progress))
        return state_df if new_df is None else union([state_df, new_df])


def _with_reactivated_records(
    new_df: DataFrame | None, state_df: DataFrame, cutoff_date: date
) -> DataFrame | None:
    """Return new smoking records plus the dormant records of patients with a new record on or before the cutoff."""
    if new_df is None:
        return None
    filter_affected_patients = only(
        new_df.where(f"status_date <= {literal(cutoff_date)}").select(*PATIENT_KEY)
    )
    return extend(
        union([new_df, filter_affected_patients(state_df.where("dormant"))]),
        dormant="false",
    )
