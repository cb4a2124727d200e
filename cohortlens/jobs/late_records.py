"""Keep stored weeks consistent with a full rebuild by recomputing only those affected by late-arriving records.

The regular weekly run never changes a stored week, and a restatement fully rebuilds only the last few. However, facts
arrive months late and registers are corrected years back. Indicators stored since the last run are therefore mapped to
the practice-weeks they affect. Patient table rows can also be updated or deleted, so the store keeps a digest of the
records contributing to each practice-week. One scan detects changed digests without shuffling patient-level data.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import is_in
from cohortlens.jobs.amendments import (
    Amendment,
    define_change_log,
    log_changes,
    read_net_changes,
)
from cohortlens.jobs.indicators import (
    has_indicators,
    indicator_versions,
    load_deliveries,
    load_or_catch_up,
    read_indicators_since,
)
from cohortlens.jobs.practice_weeks import (
    add_missing_weeks,
    get_built_weeks,
    read_practice_weeks,
)
from cohortlens.jobs.withheld import exclude_withheld_registrations
from cohortlens.operators.frames import symmetric_difference, union
from cohortlens.operators.placement import materialise
from cohortlens.operators.spans import explode_weeks, running_totals
from cohortlens.plans.network import Network
from cohortlens.plans.reach import record_digests, with_affected_weeks
from cohortlens.sources.store import TableStore, Table

LATE_RECORD_LOG = define_change_log("late_record_log")
RECORD_DIGESTS = Table(
    "record_digests", "practice_id string, week int, digest decimal(38)"
)

_PRACTICE_WEEK_KEY = ["practice_id", "week"]


def get_last_completed_run(store: TableStore) -> int:
    """Return the number of the last completed `keep_weeks_current` run that detected changes."""
    return store.notes(RECORD_DIGESTS).get("run", 0)


def compute_current_digests(network: Network, store: TableStore) -> DataFrame:
    """Compute `record_digests` for the reporting weeks, excluding withheld registrations."""
    return materialise(
        record_digests(
            exclude_withheld_registrations(network, store).inputs,
            network.weeks,
            network.study,
        )
    )


def find_stale_weeks(
    network: Network, store: TableStore, digests: DataFrame
) -> DataFrame:
    """Return each built `practice_id` and `week` whose input records have changed since the last completed run.

    Weeks built by another job have no stored digest, so they are treated as stale the first time they are seen.
    """
    stored_digests = store.read(RECORD_DIGESTS)
    processed_versions = store.notes(RECORD_DIGESTS).get("indicator_versions")
    late_indicators = with_affected_weeks(
        read_indicators_since(store, processed_versions), network.weeks, network.study
    )
    stale_dfs = [
        explode_weeks(
            running_totals(late_indicators, ["practice_id"], {"indicators": "1"}).where(
                "indicators > 0"
            )
        ),
        symmetric_difference(digests, stored_digests),
        read_practice_weeks(store).join(
            stored_digests, _PRACTICE_WEEK_KEY, "left_anti"
        ),
    ]
    return (
        union(df.select(*_PRACTICE_WEEK_KEY) for df in stale_dfs)
        .where(is_in("week", get_built_weeks(store)))
        .distinct()
    )


def keep_weeks_current(network: Network, store: TableStore) -> None:
    """Rebuild stale practice-weeks from the stored indicators, log the changed counts, and add missing weeks.

    Other practices' counts are unchanged and their deviations are recomputed. Rerun to recover from an interruption.
    Nothing is written if there are no changes.
    """
    if not has_indicators(store):
        load_deliveries(network, store)
    versions = indicator_versions(store)
    digests = compute_current_digests(network, store)
    run = get_last_completed_run(store) + 1
    if (
        get_built_weeks(store)
        and not (
            stale_weeks := materialise(find_stale_weeks(network, store, digests))
        ).isEmpty()
    ):
        amendment = Amendment(
            exclude_withheld_registrations(network, store),
            store,
            also_stale=stale_weeks,
        )
        log_changes(store, LATE_RECORD_LOG, amendment, run)
        amendment.apply()
    add_missing_weeks(network, store)
    processed_versions = store.notes(RECORD_DIGESTS).get("indicator_versions")
    if (
        processed_versions != versions
        or not symmetric_difference(digests, store.read(RECORD_DIGESTS)).isEmpty()
    ):
        store.replace(RECORD_DIGESTS, digests, indicator_versions=versions, run=run)


def absorb_late_records(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving facts and corrected patient records to stored weeks of any age, and return changed counts.

    New deliveries are loaded first, and missing weeks are added. Only practice-weeks affected by an inserted, updated
    or deleted record are rebuilt. The returned counts come from the latest run that detected changes.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    load_or_catch_up(network, store)
    keep_weeks_current(network, store)
    return read_net_changes(store, LATE_RECORD_LOG, get_last_completed_run(store))
