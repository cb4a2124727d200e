"""Publish editions of the rates and ratios to stable paths and table names for dashboards and other consumers."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.counters import bitset_mask, bitset_word_index
from cohortlens.functions.expressions import literal, stack
from cohortlens.jobs.practice_weeks import add_reported_weeks, add_weeks_as_of
from cohortlens.jobs.publication import (
    RATES,
    RATIOS,
    STANDARD_POPULATION,
    replace_rates,
    replace_ratios,
)
from cohortlens.operators.frames import extend, summarise, union
from cohortlens.plans.network import Network
from cohortlens.session import run_concurrently
from cohortlens.sources.catalog import Database
from cohortlens.sources.outlet import publish
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import REVISED_POPULATION

EDITIONS = Table(
    "editions",
    """edition int, year_week int, scope string, measure string, row_count bigint, practices bigint,
    numerator_total bigint, denominator_total bigint, value_total double, uci_total double""",
    key=("edition", "year_week", "scope", "measure"),
    merge_on=("edition",),
)
RATIO_MEASURE = "RelieverPreventerRatio"


def set_standard_population(store: TableStore, weights: Mapping[str, float]) -> None:
    """Store the age band weights that subsequent publications use to standardise all their weeks."""
    rows = [
        (literal(age_band), literal(float(weight)))
        for age_band, weight in weights.items()
    ]
    store.replace(
        STANDARD_POPULATION,
        store.spark.sql(f"SELECT {stack(rows, 'age_band', 'weight')}"),
    )


def publish_figures(database: Database, last_week: int | None = None) -> None:
    """Point the database's `rates` and `ratios` at the stored tables, or at copies filtered to weeks up to `last_week`."""
    for table, key in ((RATES, (*RATIOS.key, "measure")), (RATIOS, RATIOS.key)):
        df = (
            None
            if last_week is None
            else database.store.read(table).where(f"year_week <= {last_week}")
        )
        database.publish(replace(table, key=key), df)


def publish_edition(
    network: Network,
    store: TableStore,
    publish_dir: str | None = None,
    publish_database: str | None = None,
) -> None:
    """Recompute the store's rates and ratios from its practice-weeks, and publish them as `rates` and `ratios`.

    Both tables must pass key validation before any published data changes. In `publish_database` each is updated
    atomically, so readers always see a complete table. In `publish_dir`, each directory is briefly unavailable.
    """
    run_concurrently(
        store.spark,
        partial(replace_rates, network, store),
        partial(replace_ratios, network, store),
    )
    if publish_database:
        publish_figures(Database(store, publish_database))
    if publish_dir:
        publish_tasks = (
            partial(publish, store.read(table), f"{publish_dir}/{table.name}")
            for table in (RATES, RATIOS)
        )
        run_concurrently(store.spark, *publish_tasks)


def summarise_edition(spark: SparkSession, publish_dir: str) -> DataFrame:
    """Read back the published rates and ratios, and compute control totals per week, scope and measure."""
    rates, ratios = (
        spark.read.parquet(f"{publish_dir}/{table.name}") for table in (RATES, RATIOS)
    )
    column_mapping = {
        "numerator": "relievers",
        "denominator": "preventers",
        "rate": "ratio",
    }
    published = union(
        [rates, extend(ratios, measure=literal(RATIO_MEASURE), **column_mapping)]
    )
    group_key = ["year_week", "scope", "measure"]
    sums = {
        "numerator_total": "sum(numerator)",
        "denominator_total": "sum(denominator)",
        "value_total": "sum(rate)",
        "uci_total": "sum(uci)",
    }
    subtotals = [
        summarise(published, group_key, row_count="count(*)", practices="0L", **sums),
        _count_practices_by_week(published),
    ]
    return summarise(
        union(subtotals),
        group_key,
        **{name: f"sum({name})" for name in ("row_count", "practices", *sums)},
    )


def publish_dashboard_editions(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    publish_dir: str | None = None,
    first_run_week: int = 202026,
    publish_database: str | None = None,
) -> DataFrame:
    """Publish an edition as of `first_run_week`, then one for all weeks using the revised standard population.

    Both are written to the same two paths, by default under the store's `published` directory, and to the same two tables
    in `publish_database` if it is set. Returns each edition's control totals, computed from the published files. On
    restart, editions whose totals are already recorded are skipped.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    publish_dir = publish_dir or store.path("published")
    editions = (
        (
            partial(add_weeks_as_of, network, store, first_run_week),
            network.study.standard_population,
        ),
        (partial(add_reported_weeks, network, store), REVISED_POPULATION),
    )
    for edition, (add_weeks, population) in enumerate(editions, 1):
        if store.read(EDITIONS).where(f"edition = {edition}").isEmpty():
            add_weeks(run=edition)
            set_standard_population(store, population)
            publish_edition(network, store, publish_dir, publish_database)
            store.merge(
                EDITIONS,
                extend(summarise_edition(spark, publish_dir), edition=literal(edition)),
            )
    return store.read(EDITIONS)


def _count_practices_by_week(df: DataFrame) -> DataFrame:
    """Return partial `practices` counts that sum to the distinct practice count per week, scope and measure.

    A distinct count would shuffle every published row. Instead, each practice's weeks are aggregated into bitsets before
    the shuffle, and practices with identical bitsets are grouped before exploding back to weeks.
    """
    indexed = extend(
        df.where("practice_id IS NOT NULL"), word=bitset_word_index("year_week")
    )
    group_key = ["scope", "measure", "word"]
    week_bitsets = summarise(
        indexed,
        [*group_key, "practice_id"],
        weeks=f"bit_or({bitset_mask('year_week')})",
    )
    bitset_counts = summarise(week_bitsets, [*group_key, "weeks"], practices="count(*)")
    exploded = extend(
        bitset_counts, year_week="explode(sequence(word * 64, word * 64 + 63))"
    )
    return exploded.where(f"(weeks & {bitset_mask('year_week')}) != 0").drop(
        "word", "weeks"
    )
