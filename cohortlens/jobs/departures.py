"""Remove practices that have left the network from the store, and restore those that rejoin."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.amendments import (
    PATIENT_TABLES,
    Amendment,
    define_change_log,
    log_changes,
)
from cohortlens.jobs.indicators import load_or_catch_up, read_indicators
from cohortlens.jobs.late_practices import JOINING_PRACTICES, add_practices
from cohortlens.jobs.origins import STREAMED_USAGE
from cohortlens.jobs.patient_state import mark_outdated
from cohortlens.jobs.practice_weeks import (
    add_missing_weeks,
    read_measures,
    read_practice_weeks,
)
from cohortlens.jobs.retractions import RESIDUAL_ROW_COUNTS, find_residual_withheld_rows
from cohortlens.jobs.withheld import (
    DEPARTED,
    exclude_withheld_patients,
    exclude_practices,
)
from cohortlens.operators.frames import symmetric_difference, summarise, union
from cohortlens.operators.keys import only
from cohortlens.operators.placement import materialise
from cohortlens.plans.network import Network
from cohortlens.plans.reporting import usage_weeks
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.sources.store import TableStore

DEPARTURE_LOG = define_change_log("departure_log")
INACTIVITY_THRESHOLD_WEEKS = 13


def find_inactive_practices(
    practice_usage: DataFrame,
    weeks: range,
    inactive_weeks: int = INACTIVITY_THRESHOLD_WEEKS,
) -> DataFrame:
    """Return previously active practices with no source coverage since the start of the last `inactive_weeks` weeks."""
    if inactive_weeks < 1:
        raise ValueError(
            f"A practice must be silent for at least one week, not {inactive_weeks}"
        )
    last_active = summarise(
        usage_weeks(practice_usage), ["practice_id"], week="max(week)"
    )
    return last_active.where(
        f"week < {weeks.stop - inactive_weeks}" if weeks else "false"
    ).select("practice_id")


def apply_departures(network: Network, store: TableStore, departed: DataFrame) -> None:
    """Update the store so that exactly the practices in `departed` are excluded.

    A newly listed practice has its indicators and all its weekly rows deleted. It is skipped in later loads and weeks,
    and omitted from the next edition. This reads no fact tables and no other practice's records: other practices keep
    their counts, and their standard deviations are derived from the stored moments. `DEPARTURE_LOG` records the removed
    counts, and `RESIDUAL_ROW_COUNTS` lists the superseded directories that still contain the practice's rows.

    A practice that is no longer listed has its full history backfilled, excluding deleted facts and opted-out patients.
    Rerun this function to recover from an interruption. If nothing changes, nothing is written.
    """
    departed = materialise(departed.select("practice_id").dropna().distinct())
    changed = materialise(symmetric_difference(departed, store.read(DEPARTED)))
    leaving, returning = (
        changed.where(predicate).select("practice_id")
        for predicate in ("in_left", "NOT in_left")
    )
    any_leaving = not leaving.isEmpty()
    any_returning = not returning.isEmpty()
    run = store.notes(DEPARTED).get("run", 0) + 1
    if any_leaving:
        _remove_practices(network, store, leaving, run)
        store.replace(RESIDUAL_ROW_COUNTS, find_residual_withheld_rows(store, departed))
    if any_returning:
        filter_returning = only(returning)
        mark_outdated(
            store,
            union(
                filter_returning(network.inputs[name]).select(*PATIENT_KEY)
                for name in PATIENT_TABLES
            ),
        )
        store.append(JOINING_PRACTICES, returning)
    if any_leaving or any_returning:
        store.replace(DEPARTED, departed, run=run)
    if not (joining := store.read(JOINING_PRACTICES)).isEmpty():
        add_practices(network, store, joining)


def remove_departed_practices(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    silent_weeks: int = INACTIVITY_THRESHOLD_WEEKS,
) -> DataFrame:
    """Remove practices that have left the network from all stored weeks, and return the practice-week table.

    A practice has left if it has no source coverage during or after the last `silent_weeks` reported weeks, and is
    restored when coverage resumes. The store's indicators and weeks are brought up to date first.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    usage = union([network.inputs["practice_usage"], store.read(STREAMED_USAGE)])
    departed = find_inactive_practices(usage, network.weeks, silent_weeks)
    load_or_catch_up(network, store)
    add_missing_weeks(network, store)
    apply_departures(network, store, departed)
    return read_measures(store)


def _remove_practices(
    network: Network, store: TableStore, leaving: DataFrame, run: int
) -> None:
    """Delete the practices' data. Their registrations may already be gone, so stored rows identify the affected weeks."""
    filter_leaving = only(leaving)
    registrations = exclude_withheld_patients(network.inputs["registrations"], store)
    amendment = Amendment(
        network.replacing(registrations=exclude_practices(registrations, leaving)),
        store,
        withdrawn=filter_leaving(read_indicators(store)),
        spells=filter_leaving(registrations),
        also_stale=filter_leaving(read_practice_weeks(store)),
    )
    log_changes(store, DEPARTURE_LOG, amendment, run)
    amendment.apply()
