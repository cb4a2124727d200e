"""Backfill stored weeks for practices that join the network late."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import is_in
from cohortlens.jobs.amendments import Amendment
from cohortlens.jobs.indicators import (
    has_indicators,
    load_deliveries,
    derive_new_indicators,
)
from cohortlens.jobs.origins import with_all_origins
from cohortlens.jobs.practice_weeks import (
    PRACTICE_WEEKS,
    get_built_weeks,
    read_measures,
    read_practice_weeks,
)
from cohortlens.jobs.withheld import exclude_withheld_registrations
from cohortlens.operators.frames import extend
from cohortlens.operators.keys import only
from cohortlens.operators.spans import explode_weeks, running_totals
from cohortlens.plans.cohort import qualifying_spells
from cohortlens.plans.network import Network
from cohortlens.plans.practice_weeks import DEVIATION_COLUMNS
from cohortlens.sources.store import TableStore, Table

# Maps each pre-backfill deviation column to its source column.
_PRE_BACKFILL_COLUMNS = {
    name.replace("ratio", "old"): name for name in DEVIATION_COLUMNS
}

BACKFILL_LOG = Table(
    "backfill_log",
    f"year_week int, practice_id string, backfilled boolean, {', '.join(f'{name} double' for name in _PRE_BACKFILL_COLUMNS)}",
    PRACTICE_WEEKS.key,
)
JOINING_PRACTICES = Table("joining_practices", "practice_id string")


def find_missing_practices(network: Network, store: TableStore) -> DataFrame:
    """Return the practices that have patients in a built week but no stored row for that week."""
    built_weeks = get_built_weeks(store)
    registrations = exclude_withheld_registrations(network, store).inputs[
        "registrations"
    ]
    spells = qualifying_spells(
        registrations,
        range(built_weeks[0], built_weeks[-1] + 1) if built_weeks else range(0),
        network.study,
    )
    expected = explode_weeks(
        running_totals(spells, ["practice_id"], {"spells": "1"}).where("spells > 0")
    )
    missing = expected.where(is_in("week", built_weeks)).join(
        read_practice_weeks(store), ["week", "practice_id"], "left_anti"
    )
    return missing.select("practice_id").distinct()


def add_practices(network: Network, store: TableStore, practices: DataFrame) -> None:
    """Backfill the full history of each `practice_id` across all sources and built weeks.

    Other practices' records are not read: their counts are unchanged and their deviations are recomputed. The backfill
    is idempotent, and adding practices one at a time gives the same result. Interrupted backfills are also resumed.
    """
    store.append(JOINING_PRACTICES, practices)
    if not has_indicators(store):
        load_deliveries(network, store)
    filter_practices = only(store.read(JOINING_PRACTICES))
    new_indicators = derive_new_indicators(
        filter_practices(with_all_origins(network, store).tagged_facts()),
        network.sources,
        store,
    )
    filtered_network = exclude_withheld_registrations(network, store)
    amendment = Amendment(
        filtered_network,
        store,
        new_indicators,
        spells=filter_practices(filtered_network.inputs["registrations"]),
    )
    if amendment.weeks:
        join_keys = list(PRACTICE_WEEKS.key)
        pre_backfill_exprs = [
            f"{new} AS {old}" for old, new in _PRE_BACKFILL_COLUMNS.items()
        ]
        before_df = amendment.weeks_before.selectExpr(
            *join_keys, "false AS backfilled", *pre_backfill_exprs
        )
        log_entries = (
            amendment.weeks_after.select(*join_keys)
            .join(before_df, join_keys, "left")
            .fillna(True, ["backfilled"])
        )
        store.append(
            BACKFILL_LOG,
            log_entries.join(store.read(BACKFILL_LOG), join_keys, "left_anti"),
        )
    amendment.apply()
    store.replace(JOINING_PRACTICES, practices.limit(0))


def read_weeks_with_backfill_status(store: TableStore) -> DataFrame:
    """Read the practice-week table with a `backfilled` flag and the pre-backfill deviations of non-backfilled rows."""
    weeks = read_measures(store)
    joined_df = weeks.join(store.read(BACKFILL_LOG), list(PRACTICE_WEEKS.key), "left")
    pre_backfill_exprs = {
        old: f"if(backfilled IS NULL, {new}, {old})"
        for old, new in _PRE_BACKFILL_COLUMNS.items()
    }
    flagged_df = extend(
        joined_df, backfilled="coalesce(backfilled, false)", **pre_backfill_exprs
    )
    return flagged_df.select(*weeks.columns, "backfilled", *pre_backfill_exprs)


def backfill_late_practices(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the full history of practices missing from stored weeks, and return the practice-week table.

    Each row includes a `backfilled` flag and its originally stored deviations.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    add_practices(network, store, find_missing_practices(network, store))
    return read_weeks_with_backfill_status(store)
