"""Incrementally load facts into the patient-day indicator table.

Loads are append-only: the first source to deliver a key wins. Bulk and differential rows are stored in separate tables.
All differential rows share the latest load week, which is stored once so that the weekly update rewrites no rows.

Load cost scales with the amount of new data. A file tracker records which differential files have been processed, and
the tables are partitioned by month, so new keys are only checked against the matching partitions.
"""

from collections.abc import Container, Sequence
from functools import cached_property, partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens.functions.dates import (
    week_end_date,
    month_number,
    year_month_expr,
    week_number_of_iso,
)
from cohortlens.functions.expressions import literal, is_in
from cohortlens.jobs.withheld import DELETED_FACTS, exclude_withheld_facts
from cohortlens.operators.frames import (
    extend,
    fingerprints,
    empty_dataframe,
    scalar,
    union,
)
from cohortlens.operators.keys import filter_new_rows, only
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.plans.indicators import (
    DIFFERENTIAL,
    INDICATOR_KEY,
    deduplicate_by_source_priority,
    load_order,
)
from cohortlens.plans.network import Network
from cohortlens.session import run_concurrently
from cohortlens.sources import files
from cohortlens.sources.inputs import FEEDS, SCHEMAS, Inputs
from cohortlens.sources.ledger import ProcessedFileTracker
from cohortlens.sources.store import TableStore, Table

INDICATOR_SCHEMA = """
    practice_id string, patient_id bigint, indicator_date date, category string, age int,
    category_type string, kind string, load_week int, added_in_run int"""
BULK_INDICATORS, DIFFERENTIAL_INDICATORS = (
    Table(
        f"indicators/{part}",
        f"{INDICATOR_SCHEMA}, month int",
        INDICATOR_KEY,
        period="month",
        sort_by=INDICATOR_KEY,
        bloom_filters=("patient_id",),
    )
    for part in ("bulk", "differential")
)
DIFFERENTIAL_LOAD_WEEK = Table("indicators/stamp", "load_week int")
COMPLETED_LOADS = Table("finished_loads", "data_source string, load_week int")
# Snapshot of the differential source's practices at the time its files were processed.
PROCESSED_COVERAGE = Table(
    "files_read/coverage", "data_source string, practice_id string"
)

IS_DIFFERENTIAL = f"kind = {literal(DIFFERENTIAL)}"
# Maps each indicator table to the predicate that selects its rows.
INDICATOR_TABLE_FILTERS = {
    BULK_INDICATORS: f"NOT {IS_DIFFERENTIAL}",
    DIFFERENTIAL_INDICATORS: IS_DIFFERENTIAL,
}

_FACT_TABLES = tuple(feed.table for feed in FEEDS)
_LOOKUP_TABLES = ("sources", "coverage", "concept_codes", "drug_codes")


def has_indicators(store: TableStore) -> bool:
    """Return whether the store has ever been loaded."""
    return any(map(store.holds, (*INDICATOR_TABLE_FILTERS, COMPLETED_LOADS)))


def differential_week_expr(store: TableStore) -> str:
    """Return a SQL expression for the load week of a stored differential row."""
    metadata = store.notes(DIFFERENTIAL_LOAD_WEEK)
    return f"int({literal(metadata['load_week'])})" if metadata else "load_week"


def read_indicators(
    store: TableStore, months: Container[int] | None = None
) -> DataFrame:
    """Read the stored indicators, optionally limited to the given `yyyymm` partitions."""
    differential = extend(
        store.read_periods(DIFFERENTIAL_INDICATORS, months),
        load_week=differential_week_expr(store),
    )
    return (
        store.read_periods(BULK_INDICATORS, months)
        .unionByName(differential)
        .drop("month")
    )


def indicator_versions(store: TableStore) -> list[int]:
    """Return the current version of each indicator table, for later use with `read_indicators_since`."""
    return list(map(store.version, INDICATOR_TABLE_FILTERS))


def read_indicators_since(
    store: TableStore, versions: Sequence[int] | None
) -> DataFrame:
    """Read the indicators added or rewritten after `versions`, or all indicators if no versions are given."""
    version_by_table = dict(zip(INDICATOR_TABLE_FILTERS, versions or ()))
    return union(
        store.read_periods(table, after=version_by_table.get(table, 0))
        for table in INDICATOR_TABLE_FILTERS
    )


def indicators_with_keys(store: TableStore, keys: DataFrame) -> DataFrame:
    """Return the stored indicators that match `keys`, scanning only the relevant month partitions."""
    keys = as_lookup(keys.select(*INDICATOR_KEY))
    months = scalar(keys, f"collect_set({year_month_expr('indicator_date')})")
    return read_indicators(store, set(months)).join(
        keys, list(INDICATOR_KEY), "left_semi"
    )


def exclude_existing_indicators(df: DataFrame, store: TableStore) -> DataFrame:
    """Drop rows whose indicator key is already stored, scanning only the relevant month partitions."""
    if not any(map(store.holds, INDICATOR_TABLE_FILTERS)):
        return df
    return filter_new_rows(
        df,
        lambda dates: read_indicators(store, set(map(month_number, dates))),
        INDICATOR_KEY,
        "indicator_date",
    )


def get_pending_sources(sources: DataFrame, store: TableStore) -> list[Row]:
    """Return the incomplete bulk sources and the differential source, which is always pending, in load order."""
    return [
        source
        for source in _get_load_statuses(sources, store)
        if source.kind == DIFFERENTIAL or not source.finished
    ]


def mark_loads_completed(store: TableStore, sources: DataFrame) -> None:
    """Upsert the sources and their load weeks into the completed loads table."""
    other_loads = store.read(COMPLETED_LOADS).join(sources, "data_source", "left_anti")
    store.replace(COMPLETED_LOADS, union([other_loads, sources]))


def derive_new_indicators(
    tagged_facts: DataFrame, sources: DataFrame, store: TableStore
) -> DataFrame:
    """Derive deduplicated indicators from tagged facts, excluding withheld facts and keys that are already stored.

    Deletions do not apply to later extracts, so a weekly delivery only needs joining to recent deletion notices.
    """
    min_extract_date = None
    if store.holds(DELETED_FACTS):
        tagged_facts = materialise(tagged_facts)
        min_extract_date = scalar(tagged_facts, "min(extract_date)")
    allowed_facts = exclude_withheld_facts(tagged_facts, store, min_extract_date)
    return materialise(
        exclude_existing_indicators(
            deduplicate_by_source_priority(allowed_facts, sources), store
        )
    )


def append_indicators(
    store: TableStore, new_df: DataFrame, run: int | None = None
) -> None:
    """Append the output of `derive_new_indicators`, skipping tables that have no new rows."""

    def append_if_not_empty(table: Table, df: DataFrame) -> None:
        if not df.isEmpty():
            store.append(
                table,
                extend(
                    df,
                    added_in_run=literal(run),
                    month=year_month_expr("indicator_date"),
                ),
            )

    run_concurrently(
        store.spark,
        *(
            partial(append_if_not_empty, table, new_df.where(predicate))
            for table, predicate in INDICATOR_TABLE_FILTERS.items()
        ),
    )


def update_differential_load_week(store: TableStore, load_week: int | None) -> None:
    """Set the load week shared by all differential rows. The write is skipped if it is unchanged."""
    if store.notes(DIFFERENTIAL_LOAD_WEEK) != {"load_week": load_week}:
        load_week_df = store.spark.sql(f"SELECT int({literal(load_week)}) AS load_week")
        store.replace(DIFFERENTIAL_LOAD_WEEK, load_week_df, load_week=load_week)


def load_indicators(
    facts: DataFrame,
    sources: DataFrame,
    store: TableStore,
    run: int | None = None,
    sources_per_step: int | None = None,
) -> None:
    """Load indicators from tagged facts for the incomplete bulk sources, then for the differential source.

    Args:
        facts: The output of `Network.tagged_facts`.
        sources: The source catalogue from `load_order`. A bulk source is complete once loaded for its load
            week. The differential source is fully reprocessed on every run; `load_deliveries` avoids this.
        store: The store that holds the indicators and the completed loads table.
        run: The run number to write to `added_in_run` on new rows.
        sources_per_step: The number of sources to load and commit per batch. Defaults to all, which scans
            the facts once. Smaller batches limit the work lost if the run is interrupted.
    """
    pending = get_pending_sources(sources, store)
    for batch in batched(pending, sources_per_step or max(len(pending), 1)):
        _load_source_batch(facts, sources, batch, store, run)
        _mark_batch_completed(sources, batch, store)


def load_deliveries(
    network: Network, store: TableStore, run: int | None = None
) -> None:
    """Load the network's incomplete bulk sources and the differential rows in unprocessed files.

    No fact file is opened if there is no new data. Changing the code lists or study start changes which facts qualify,
    so all differential files are then reprocessed. A newly listed practice only triggers a backfill of its own rows.
    """
    tracker = _FactFileTracker(network, store)
    network.prepare(*_LOOKUP_TABLES)
    pending = get_pending_sources(network.sources, store)
    unread_dfs = tracker.unread(
        [source.data_source for source in pending if source.kind != DIFFERENTIAL]
    )
    feeds = Inputs(
        store.spark,
        lambda name: union(
            unread_dfs[name] or [empty_dataframe(store.spark, SCHEMAS[name])]
        ),
    )
    tagged_facts = (
        network.tagged_facts(feeds=feeds)
        if pending and any(unread_dfs.values())
        else None
    )
    _load_source_batch(tagged_facts, network.sources, pending, store, run)
    run_concurrently(
        store.spark,
        partial(_mark_batch_completed, network.sources, pending, store),
        tracker.record,
    )


def catch_up_indicators(network: Network, store: TableStore) -> None:
    """Update the indicators of a previously loaded store before weeks are built from them.

    A store loaded from a stream or from separate locations may have no fact files alongside its other inputs. If fact
    files are missing or a table is not file-backed, the load is skipped while every source is complete for its week.
    """
    if has_indicators(store):
        fact_paths = (network.inputs.paths(name) for name in _FACT_TABLES)
        files_exist = all(
            paths is not None and all(files.exists(store.spark, path) for path in paths)
            for paths in fact_paths
        )
        if files_exist or not all(
            source.finished for source in _get_load_statuses(network.sources, store)
        ):
            load_deliveries(network, store)


def load_or_catch_up(network: Network, store: TableStore) -> None:
    """Run the initial load for a new store, or update an existing store regardless of its ingestion method."""
    if has_indicators(store):
        catch_up_indicators(network, store)
    else:
        load_deliveries(network, store)


def load_patient_indicators(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the events and prescriptions of every source into the stored indicators and return them.

    The result has one row per patient, day and category, with age and provenance from the first source to deliver it.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    load_deliveries(network, store)
    return read_indicators(store).drop("added_in_run")


def load_new_deliveries(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    first_run_week: int = 202026,
) -> DataFrame:
    """Load the indicators as of the end of `first_run_week`, then incrementally load all later deliveries.

    `added_in_run` distinguishes the two loads. Existing rows are never overwritten, even by a higher-priority
    source; only the load week of the differential rows is updated.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    tagged_facts = network.tagged_facts()
    week = week_number_of_iso(first_run_week)
    initial_sources = as_lookup(
        load_order(network.inputs["data_sources"], range(week, week + 1)).where(
            f"load_week <= {first_run_week}"
        )
    )
    initial_facts = tagged_facts.join(
        initial_sources.selectExpr("data_source", "kind"), "data_source"
    ).where(
        f"kind != {literal(DIFFERENTIAL)} OR extract_date <= {literal(week_end_date(week))}"
    )
    load_indicators(initial_facts, initial_sources, store, run=1)
    load_deliveries(network, store, run=2)
    return read_indicators(store)


def _load_source_batch(
    facts: DataFrame | None,
    sources: DataFrame,
    step: Sequence[Row],
    store: TableStore,
    run: int | None,
) -> None:
    """Append indicators for a batch of pending sources, if there are facts, and update the differential load week."""

    def append_new_indicators() -> None:
        if facts is not None:
            append_indicators(
                store,
                derive_new_indicators(
                    facts.where(_build_source_filter(step)), sources, store
                ),
                run,
            )

    def update_load_week() -> None:
        if step and step[-1].kind == DIFFERENTIAL:
            update_differential_load_week(store, step[-1].load_week)

    run_concurrently(store.spark, append_new_indicators, update_load_week)


def _mark_batch_completed(
    sources: DataFrame, step: Sequence[Row], store: TableStore
) -> None:
    if not all(source.finished for source in step):
        mark_loads_completed(store, sources.where(_build_source_filter(step)))


def _build_source_filter(step: Sequence[Row]) -> str:
    return is_in("data_source", [source.data_source for source in step])


class _FactFileTracker:
    """Tracks which fact files have been processed, with which code lists and for which practices."""

    def __init__(self, network: Network, store: TableStore):
        self._network, self._store = network, store
        self._ledger = ProcessedFileTracker(
            store, "differential", network.inputs, _FACT_TABLES, self._basis
        )

    def unread(self, bulk_sources: Sequence[str]) -> dict[str, list[DataFrame]]:
        """Return each table's rows from new files, `bulk_sources` and newly listed practices. These may overlap."""
        tracker, backfill_filters = self._ledger, []
        if tracker.counts and bulk_sources:
            backfill_filters.append(
                lambda df: df.where(is_in("data_source", bulk_sources))
            )
        if tracker.counts and self._coverage_changed():
            backfill_filters.append(
                only(self._coverage().subtract(self._store.read(PROCESSED_COVERAGE)))
            )
        unread_dfs = {
            name: [] if (df := tracker.new_rows(name)) is None else [df]
            for name in _FACT_TABLES
        }
        for name in filter(tracker.tracks, _FACT_TABLES):
            unread_dfs[name] += [
                apply_filter(tracker.inputs[name]) for apply_filter in backfill_filters
            ]
        return unread_dfs

    def record(self) -> None:
        """Save coverage before marking files as processed, so no file counts as processed for a skipped practice."""
        if any(map(self._ledger.tracks, _FACT_TABLES)) and self._coverage_changed():
            self._store.replace(
                PROCESSED_COVERAGE, self._coverage(), digest=self._digests["coverage"]
            )
        self._ledger.record()

    @cached_property
    def _digests(self) -> dict[str, str]:
        network = self._network
        network.prepare(*_LOOKUP_TABLES)
        return fingerprints(
            concepts=network.concept_codes,
            drugs=network.drug_codes,
            coverage=self._coverage(),
        )

    def _basis(self) -> str:
        study = self._network.study
        return f"{self._digests['concepts']} {self._digests['drugs']} {study.start} {sorted(study.vendor_coded_drugs)}"

    def _coverage(self) -> DataFrame:
        coverage = self._network.coverage.join(
            self._network.sources.where(IS_DIFFERENTIAL), "data_source", "left_semi"
        )
        return coverage.select("data_source", "practice_id")

    def _coverage_changed(self) -> bool:
        return (
            self._store.notes(PROCESSED_COVERAGE).get("digest")
            != self._digests["coverage"]
        )


def _get_load_statuses(sources: DataFrame, store: TableStore) -> list[Row]:
    """Return one row per source, in load order, with a `finished` flag for its load week."""
    loads = store.read(COMPLETED_LOADS).selectExpr(
        "data_source", "load_week AS loaded_week", "true AS loaded"
    )
    statuses = extend(
        sources.join(loads, "data_source", "left"),
        finished="loaded AND loaded_week <=> load_week",
    )
    return sorted(statuses.collect(), key=lambda source: source.load_rank)
