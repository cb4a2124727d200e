"""Retract deleted facts and opted-out patients from the store, and restore patients who opt back in."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import literal
from cohortlens.jobs.amendments import (
    Amendment,
    define_change_log,
    log_changes,
    read_net_changes,
)
from cohortlens.jobs.indicators import (
    INDICATOR_TABLE_FILTERS,
    INDICATOR_SCHEMA,
    indicators_with_keys,
    load_or_catch_up,
    exclude_existing_indicators,
    read_indicators,
)
from cohortlens.jobs.origins import DEFERRED_FACTS, with_all_origins
from cohortlens.jobs.patient_state import STATE_TABLES, mark_outdated
from cohortlens.jobs.practice_weeks import add_missing_weeks
from cohortlens.jobs.withheld import (
    CODE_COLUMNS,
    DELETED_FACTS,
    DEPARTED,
    OPTED_OUT,
    PATIENT_DAY,
    exclude_deleted_facts,
    exclude_departed_practices,
    exclude_patients,
)
from cohortlens.operators.frames import (
    symmetric_difference,
    extend,
    empty_dataframe,
    summarise,
    union,
)
from cohortlens.operators.keys import only
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.plans.indicators import INDICATOR_KEY, deduplicate_by_source_priority
from cohortlens.plans.network import Network
from cohortlens.session import run_concurrently
from cohortlens.sources.inputs import FEEDS, PATIENT_KEY
from cohortlens.sources.store import TableStore, Table

RETRACTION_LOG = define_change_log("retraction_log")
RESIDUAL_ROW_COUNTS = Table("withheld/remnants", "folder string, withheld_rows bigint")


def get_opted_out_patients(opt_outs: DataFrame) -> DataFrame:
    """Return the patients whose latest choice is to opt out. An opt-out takes precedence over a same-day opt-in."""
    latest_choices = summarise(
        opt_outs, PATIENT_KEY, withholds="max(struct(choice_date, opted_out)).opted_out"
    )
    return latest_choices.where("withholds").select(*PATIENT_KEY)


def build_deletion_notices(fact_deletions: DataFrame) -> DataFrame:
    """Build one `DELETED_FACTS` row per patient, date and exact code combination, with its latest deletion date.

    Facts with a null date were never counted, so they need no notice.
    """
    dated_deletions = fact_deletions.where("fact_date IS NOT NULL").withColumnRenamed(
        "fact_date", "indicator_date"
    )
    feed_deletions = union(
        dated_deletions.where(f"fact_table = {literal(feed.table)}").select(
            *PATIENT_DAY, *feed.code_columns, "deleted_date"
        )
        for feed in FEEDS
    )
    return summarise(
        feed_deletions, [*PATIENT_DAY, *CODE_COLUMNS], deleted_date="max(deleted_date)"
    )


def get_last_retraction_run(store: TableStore) -> int:
    """Return the number of the last completed `apply_retractions` run, ignoring no-op runs."""
    return store.notes(OPTED_OUT).get("run", 0)


def apply_retractions(
    network: Network, store: TableStore, run: int | None = None
) -> None:
    """Apply the network's deletions and opt-outs, restate the affected weeks, and log the changes.

    Only new deletion notices and consent changes are processed; if there are none, nothing is written. An opt-out
    alone reads no fact tables and no other practice's records. For a patient who opts back in, indicators are
    restored from their undeleted facts across every source, location and file stream.

    Changes are logged under `run`, which defaults to the last completed run plus one. `RESIDUAL_ROW_COUNTS` then lists
    the superseded folders that housekeeping must remove to physically delete the withdrawn rows.
    """
    opt_outs = network.inputs["opt_outs"]
    deletions = build_deletion_notices(network.inputs["fact_deletions"])
    opted_out, new_notices = run_concurrently(
        store.spark,
        lambda: materialise(get_opted_out_patients(opt_outs)),
        lambda: materialise(deletions.subtract(store.read(DELETED_FACTS))),
    )
    consent_changes = materialise(
        symmetric_difference(opted_out, store.read(OPTED_OUT))
    )
    new_opt_outs, new_opt_ins = (
        consent_changes.where(condition).select(*PATIENT_KEY)
        for condition in ("in_left", "NOT in_left")
    )
    has_notices, has_opt_outs, has_opt_ins = (
        not df.isEmpty() for df in (new_notices, new_opt_outs, new_opt_ins)
    )
    if not (has_notices or has_opt_outs or has_opt_ins):
        return

    if has_notices or has_opt_ins:
        network = with_all_origins(network, store)
    all_notices = store.read(DELETED_FACTS).union(new_notices)
    registrations = exclude_departed_practices(network.inputs["registrations"], store)
    withdrawn_dfs = [only(new_opt_outs)(read_indicators(store))] if has_opt_outs else []
    if has_notices:
        withdrawn_dfs.append(
            indicators_with_keys(
                store, _find_orphaned_keys(network, new_notices, all_notices)
            )
        )
    amendment = Amendment(
        network.replacing(registrations=exclude_patients(registrations, opted_out)),
        store,
        added=(
            _derive_opted_in_indicators(network, store, new_opt_ins, all_notices)
            if has_opt_ins
            else None
        ),
        withdrawn=union(withdrawn_dfs).distinct() if withdrawn_dfs else None,
        spells=only(consent_changes.select(*PATIENT_KEY))(registrations),
    )
    run = get_last_retraction_run(store) + 1 if run is None else run
    log_changes(store, RETRACTION_LOG, amendment, run)
    amendment.apply()
    mark_outdated(store, consent_changes)
    store.replace(
        RESIDUAL_ROW_COUNTS,
        _count_residual_rows(store, opted_out, all_notices, store.read(DEPARTED)),
    )
    if has_notices:
        store.append(DELETED_FACTS, new_notices)
    store.replace(OPTED_OUT, opted_out, run=run)


def find_residual_withheld_rows(
    store: TableStore, departed: DataFrame | None = None
) -> DataFrame:
    """Count the rows of opted-out patients and deleted facts that remain in each superseded `folder`.

    Rows of the `departed` practices, by default those recorded in the store, are also counted. The incremental state
    drops all such rows when the next week is built, so rerun this check afterwards.
    """
    departed = store.read(DEPARTED) if departed is None else departed
    return _count_residual_rows(
        store, store.read(OPTED_OUT), store.read(DELETED_FACTS), departed
    )


def indicator_retractions(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Withdraw the indicators of deleted facts and opted-out patients, and return the log of changed counts.

    The store's indicators and weeks are brought up to date first. An opted-out patient is excluded from all weeks,
    including their denominators, until they opt back in. The log lists indicator counts by category and indicator
    week, and weekly measures by name. Counts with no net change are omitted.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    load_or_catch_up(network, store)
    add_missing_weeks(network, store)
    apply_retractions(network, store)
    return read_net_changes(store, RETRACTION_LOG)


def _find_orphaned_keys(
    network: Network, new_notices: DataFrame, all_notices: DataFrame
) -> DataFrame:
    """Return the indicator keys whose source facts have all been deleted, for the patient-days in `new_notices`."""
    facts = materialise(only(new_notices.select(*PATIENT_DAY))(network.tagged_facts()))
    return facts.select(*INDICATOR_KEY).subtract(
        exclude_deleted_facts(facts, all_notices).select(*INDICATOR_KEY)
    )


def _derive_opted_in_indicators(
    network: Network, store: TableStore, new_opt_ins: DataFrame, notices: DataFrame
) -> DataFrame:
    """Derive the missing indicators of patients who opted back in.

    Loads never reread a completed source, so these patients' history is read here.
    """
    filter_to_opted_in = only(exclude_departed_practices(new_opt_ins, store))
    facts = exclude_deleted_facts(
        filter_to_opted_in(network.tagged_facts()), filter_to_opted_in(notices)
    )
    return exclude_existing_indicators(
        deduplicate_by_source_priority(facts, network.sources), store
    )


def _count_residual_rows(
    store: TableStore, opted_out: DataFrame, notices: DataFrame, departed: DataFrame
) -> DataFrame:
    tables = (*INDICATOR_TABLE_FILTERS, *STATE_TABLES, DEFERRED_FACTS)
    folders = [folder for table in tables for folder in store.superseded(table)]
    if not folders:
        return empty_dataframe(store.spark, RESIDUAL_ROW_COUNTS.schema)
    folder_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '/[^/]*$', ''), '+', '%2B'))"
    df = store.spark.read.schema(INDICATOR_SCHEMA).parquet(
        *folders, recursiveFileLookup=True
    )
    df = df.selectExpr(*INDICATOR_KEY, f"{folder_expr} AS folder")
    keys_by_flag = {
        "departed": departed,
        "opted_out": opted_out,
        "noticed": notices.select(*PATIENT_DAY),
    }
    lookup_tasks = (
        partial(as_lookup, extend(keys.distinct(), **{flag: "true"}))
        for flag, keys in keys_by_flag.items()
    )
    for keys, lookup in zip(
        keys_by_flag.values(), run_concurrently(store.spark, *lookup_tasks)
    ):
        df = df.join(lookup, keys.columns, "left")
    flagged_df = materialise(df.where(" OR ".join(keys_by_flag)))
    patient_withheld_expr = "coalesce(departed, opted_out, false)"
    deleted_df = exclude_existing_indicators(
        flagged_df.where(f"NOT {patient_withheld_expr}"), store
    )
    return summarise(
        union([flagged_df.where(patient_withheld_expr), deleted_df]),
        ["folder"],
        withheld_rows="count(*)",
    )
