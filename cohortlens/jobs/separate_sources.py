"""Load indicators from sources stored in separate locations."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import literal, is_in
from cohortlens.jobs.indicators import (
    append_indicators,
    get_pending_sources,
    mark_loads_completed,
    update_differential_load_week,
    derive_new_indicators,
)
from cohortlens.jobs.origins import Origin, record_origins
from cohortlens.operators.frames import extend, summarise, union
from cohortlens.operators.placement import as_lookup
from cohortlens.plans.indicators import INDICATOR_KEY, latest_load_week, load_order
from cohortlens.plans.network import Network
from cohortlens.sources import files
from cohortlens.sources.inputs import (
    EVENTS,
    FEEDS,
    FACT_TABLES,
    SCHEMAS,
    Inputs,
    table_path,
)
from cohortlens.sources.store import TableStore, Table

_LEDGER_COUNT_COLUMNS = ("event_rows", "prescription_rows", "offered", "added")
LOAD_LEDGER = Table(
    "load_ledger",
    f"run int, data_source string, load_rank int, action string, {', '.join(f'{name} bigint' for name in _LEDGER_COUNT_COLUMNS)}",
    key=("run", "data_source"),
)


def read_source_feeds(spark: SparkSession, locations: Mapping[str, str]) -> Inputs:
    """Read the fact tables from each source location, adding the `data_source` column.

    Either table may be missing, but the location must exist so that a mistyped path is not treated as an empty source.
    """
    if missing := [
        location for location in locations.values() if not files.exists(spark, location)
    ]:
        raise FileNotFoundError(f"No such source location: {', '.join(missing)}")

    def read_table(table: str) -> DataFrame:
        source_dfs = [
            extend(
                Inputs.from_folder(spark, location)[table], data_source=literal(source)
            )
            for source, location in locations.items()
            if files.exists(spark, table_path(location, table))
        ]
        return union(source_dfs or [spark.createDataFrame([], SCHEMAS[table]).limit(0)])

    return Inputs(spark, read_table)


def load_from_locations(
    network: Network,
    locations: Mapping[str, str],
    store: TableStore,
    run: int,
    weeks: range | None = None,
    sources_per_step: int | None = None,
) -> None:
    """Load the pending bulk sources and the differential source, and record every catalogued source in the ledger.

    A source is recorded as 'loaded', with counts of its rows, distinct indicators (`offered`) and new indicators
    (`added`); 'skipped' if already completed, in which case its location is not accessed; or 'absent' if it has no
    location yet. Entries are written ahead of their load and never updated, so a restart produces the same ledger.

    Args:
        network: The catalogue, the practice lists and the code rules. Its own fact tables are not read.
        locations: Maps each source to the folder containing its fact tables, which have no `data_source` column.
        store: The store for the indicators, the completed sources, their locations and the ledger.
        run: The run number. Reuse it when restarting the run.
        weeks: The weeks reported so far; the last is the differential's load week. Defaults to the network's weeks.
        sources_per_step: The number of sources to load and record per batch. Defaults to all.
    """
    weeks = network.weeks if weeks is None else weeks
    sources = as_lookup(load_order(network.inputs["data_sources"], weeks))
    pending = [source.data_source for source in get_pending_sources(sources, store)]
    to_load = [name for name in pending if name in locations]
    excluded_sources = sources.where(f"NOT {is_in('data_source', to_load)}")
    action_expr = f"if({is_in('data_source', pending)}, 'absent', 'skipped')"
    _enter(
        store,
        run,
        extend(
            excluded_sources,
            action=action_expr,
            **dict.fromkeys(_LEDGER_COUNT_COLUMNS, "0"),
        ),
    )
    update_differential_load_week(store, latest_load_week(weeks))
    for batch in batched(to_load, sources_per_step or max(len(to_load), 1)):
        batch_sources = sources.where(is_in("data_source", batch))
        feeds = read_source_feeds(
            store.spark, {name: locations[name] for name in batch}
        )
        origins = (
            Origin(feed.table, table_path(locations[name], feed.table), name)
            for name in batch
            for feed in FEEDS
        )
        record_origins(
            store,
            (origin for origin in origins if files.exists(store.spark, origin.path)),
        )
        tagged_facts = network.tagged_facts(feeds=feeds)
        new_indicators = derive_new_indicators(tagged_facts, sources, store)
        candidate_indicators = tagged_facts.select(
            "data_source", *INDICATOR_KEY
        ).distinct()
        count_inputs = zip(
            _LEDGER_COUNT_COLUMNS,
            (
                feeds[EVENTS.table],
                feeds[FACT_TABLES.table],
                candidate_indicators,
                new_indicators,
            ),
        )
        flagged_df = union(
            [
                batch_sources,
                *(
                    df.selectExpr("data_source", f"true AS {name}")
                    for name, df in count_inputs
                ),
            ]
        )
        count_exprs = {name: f"count({name})" for name in _LEDGER_COUNT_COLUMNS}
        _enter(
            store,
            run,
            summarise(
                flagged_df,
                ["data_source"],
                load_rank="max(load_rank)",
                action="'loaded'",
                **count_exprs,
            ),
        )
        append_indicators(store, new_indicators, run)
        mark_loads_completed(store, batch_sources)


def _enter(store: TableStore, run: int, entries: DataFrame) -> None:
    """Append entries to the ledger, skipping sources already recorded for this run."""
    run_entries = extend(entries, run=literal(run))
    store.append(
        LOAD_LEDGER,
        run_entries.join(store.read(LOAD_LEDGER), list(LOAD_LEDGER.key), "left_anti"),
    )
