"""Streaming version of the weekly load: append new indicators and build newly completed weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.expressions import literal
from cohortlens.jobs.code_lists import CODE_LISTS
from cohortlens.jobs.indicators import (
    IS_DIFFERENTIAL,
    append_indicators,
    load_deliveries,
    load_indicators,
    mark_loads_completed,
    update_differential_load_week,
    read_indicators,
    derive_new_indicators,
)
from cohortlens.jobs.origins import (
    DEFERRED_FACTS,
    STREAMED_USAGE,
    Origin,
    record_origins,
)
from cohortlens.jobs.practice_weeks import add_missing_weeks, read_measures
from cohortlens.jobs.withheld import DEPARTED, OPTED_OUT, exclude_withheld_patients
from cohortlens.operators.frames import (
    conform_to_schema,
    extend,
    fingerprints,
    empty_dataframe,
    union,
)
from cohortlens.plans.facts import filter_valid_facts
from cohortlens.plans.indicators import latest_load_week
from cohortlens.plans.network import Network
from cohortlens.plans.reporting import complete_weeks, full_weeks
from cohortlens.sources.inputs import FEEDS, SCHEMAS, Inputs
from cohortlens.sources.store import TableStore, Table
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.running import await_queries, start_foreach_batch

FULL_WEEKS_SEEN = Table("full_weeks_seen", "week int")

_PRACTICE_TABLES = ("practice_usage", "data_sources")
_RULE_TABLES = ("code_rules", "concept_links")


def start_differential_load(
    network: Network,
    feeds: Inputs,
    store: TableStore,
    trigger_interval: str | None = None,
    usage: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that appends new indicators from the differential source to the store.

    Each micro-batch uses the current code lists, practice lists and latest week. Facts with an unknown practice or
    source are deferred until the first micro-batch or query start that finds a match. An optional `usage` stream
    supplies additional usage rows, so deferred facts can be retried without waiting for another fact. If a patient
    opts out in the meantime, their deferred facts are dropped on the next micro-batch or query start.

    File stream source paths are recorded in the store because later corrections need to reread their facts.
    """
    streams = {
        feed.table: filter_valid_facts(feeds[feed.table], feed, network.study)
        for feed in FEEDS
    }
    if usage is not None:
        streams["practice_usage"] = usage
    record_origins(
        store,
        (
            Origin(feed.table, path)
            for feed in FEEDS
            for path in feeds.paths(feed.table) or []
        ),
    )
    loader = _DifferentialBatchLoader(network, store)
    loader.take(None)
    combined_stream = union(
        extend(df, table_name=literal(name)) for name, df in streams.items()
    )
    return start_foreach_batch(
        combined_stream, loader.take, store, "differential_load", trigger_interval
    )


def run_differential_catch_up(
    network: Network, feeds: Inputs, store: TableStore
) -> None:
    """Process all available data and mark the differential load as completed for its current week."""
    await_queries(start_differential_load(network, feeds, store))
    mark_loads_completed(store, network.sources.where(IS_DIFFERENTIAL))


class _DifferentialBatchLoader:
    """Loads successive micro-batches, recomputing a lookup only when one of its source tables has changed."""

    def __init__(self, network: Network, store: TableStore):
        self._network = network
        self._inputs = network.inputs
        self._store = store
        self._tables_seen: dict[str, str] = {}
        self._lists_seen = store.version(CODE_LISTS)

    def take(self, batch_df: DataFrame | None) -> None:
        """Load the micro-batch, if any, and retry deferred facts if coverage or withheld patients changed. Idempotent."""
        store = self._store
        if batch_df is not None and "iso_week" in batch_df.columns:
            if not (usage := batch_df.where("table_name = 'practice_usage'")).isEmpty():
                store.append(STREAMED_USAGE, usage)
        network = self._renewed()
        update_differential_load_week(store, latest_load_week(network.weeks))
        eligibility_state = fingerprints(coverage=network.coverage) | {
            "leavers": list(map(store.version, (OPTED_OUT, DEPARTED)))
        }
        should_retry = (
            store.holds(DEFERRED_FACTS)
            and store.notes(DEFERRED_FACTS) != eligibility_state
        )
        if batch_df is None and not should_retry:
            return
        facts = (
            empty_dataframe(store.spark, DEFERRED_FACTS.schema)
            if batch_df is None
            else batch_df
        )
        facts = conform_to_schema(
            facts.where("table_name != 'practice_usage'"), DEFERRED_FACTS.schema
        )
        if should_retry:
            facts = facts.union(store.read(DEFERRED_FACTS))
        tagged_facts = network.tagged_facts(
            feeds=Inputs(
                store.spark,
                lambda name: conform_to_schema(
                    facts.where(f"table_name = '{name}'"), SCHEMAS[name]
                ),
            )
        )
        append_indicators(
            store,
            derive_new_indicators(
                tagged_facts, network.sources.where(IS_DIFFERENTIAL), store
            ),
        )
        non_bulk_facts = facts.join(
            network.sources.where(f"NOT {IS_DIFFERENTIAL}"), "data_source", "left_anti"
        )
        deferred_facts = exclude_withheld_patients(
            non_bulk_facts.join(
                network.coverage, ["data_source", "practice_id"], "left_anti"
            ),
            store,
        )
        if should_retry:
            store.replace(
                DEFERRED_FACTS, deferred_facts.distinct(), **eligibility_state
            )
        elif not deferred_facts.isEmpty():
            store.append(DEFERRED_FACTS, deferred_facts, **eligibility_state)

    def _renewed(self) -> Network:
        inputs, store = self._inputs.reopened(), self._store
        if store.holds(STREAMED_USAGE):
            inputs = inputs.replacing(
                practice_usage=union(
                    [inputs["practice_usage"], store.read(STREAMED_USAGE)]
                )
            )
        uses_stored_code_lists = self._network.code_lists is not None
        tracked_tables = (
            _PRACTICE_TABLES
            if uses_stored_code_lists
            else (*_PRACTICE_TABLES, *_RULE_TABLES)
        )
        table_fingerprints = fingerprints(
            **{name: inputs[name] for name in tracked_tables}
        )
        network = self._network.reading(
            inputs,
            [
                name
                for name in table_fingerprints
                if table_fingerprints[name] != self._tables_seen.get(name)
            ],
        )
        if (
            uses_stored_code_lists
            and (version := store.version(CODE_LISTS)) != self._lists_seen
        ):
            network, self._lists_seen = network.listing(store.read(CODE_LISTS)), version
        self._network, self._tables_seen = network, table_fingerprints
        return network


def start_week_refresh(
    network: Network,
    feeds: Inputs,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that builds each week from the stored indicators once incoming usage rows show it is complete.

    Usage may arrive before its run is logged, so the full weeks seen so far are persisted and every micro-batch
    rechecks all of them against the current log.
    """

    def refresh_weeks(usage: DataFrame) -> None:
        store.replace(
            FULL_WEEKS_SEEN,
            full_weeks(usage).union(store.read(FULL_WEEKS_SEEN)).distinct(),
        )
        current_network = network.reading(network.inputs.reopened())
        weeks = complete_weeks(
            store.read(FULL_WEEKS_SEEN),
            current_network.inputs["data_sources"],
            current_network.study,
        )
        add_missing_weeks(current_network, store, weeks=weeks)

    return start_foreach_batch(
        feeds["practice_usage"], refresh_weeks, store, "week_refresh", trigger_interval
    )


def stream_differential_indicators(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the bulk sources, stream the differential source, and return the stored indicators.

    Keys and provenance match a batch load. If the differential source delivers the same key with different ages, the
    age comes from the first micro-batch containing that key.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    load_indicators(
        network.tagged_facts(), network.sources.where(f"NOT {IS_DIFFERENTIAL}"), store
    )
    run_differential_catch_up(network, create_backfill_streams(input_dir, store), store)
    return read_indicators(store).drop("added_in_run")


def stream_week_refresh(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the indicators, build weeks as streamed usage completes them, and return the practice-week table."""
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    load_deliveries(network, store)
    await_queries(
        start_week_refresh(network, create_backfill_streams(input_dir, store), store)
    )
    return read_measures(store)
