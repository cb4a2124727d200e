"""Maintain the stored table of weekly measures per practice.

Each row also stores the count, sum and sum of squares of its patients' inhaler ratios. These moments are exactly
additive, so when one practice changes, all standard deviations can be recomputed without reading any other practice's
patients.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import (
    week_start_date,
    iso_number,
    week_end_date,
    week_number_of_iso,
    week_number_expr,
)
from cohortlens.functions.expressions import array_literal, literal, is_in
from cohortlens.jobs.indicators import (
    catch_up_indicators,
    has_indicators,
    load_or_catch_up,
    read_indicators,
)
from cohortlens.jobs.origins import with_all_origins
from cohortlens.jobs.patient_state import IncrementalState
from cohortlens.jobs.withheld import (
    exclude_withheld_registrations,
    exclude_withheld_facts,
)
from cohortlens.operators.frames import (
    conform_to_schema,
    extend,
    scalar,
    summarise,
    union,
)
from cohortlens.operators.peers import join_weekly
from cohortlens.operators.placement import as_lookup
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import MEASURED_TOPICS, Network, categories_for
from cohortlens.plans.practice_weeks import (
    COUNT_COLUMNS,
    DEVIATION_COLUMNS,
    INHALER_SUMS,
    RATIO_MOMENTS,
    finalise_weekly_counts,
)
from cohortlens.plans.reporting import map_deliveries_to_known_weeks, run_dates
from cohortlens.session import run_concurrently
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import INHALERS

WEEK_SCHEMA = (
    "year_week int, iso_year int, iso_week int, week_start date, week_end date"
)


def _define_weekly_table(
    name: str, count_columns: Iterable[str], *extra_fields: str
) -> Table:
    measure_fields = [
        *(f"{column} bigint" for column in count_columns),
        *(f"{column} double" for column in DEVIATION_COLUMNS),
    ]
    schema = ", ".join(
        [
            WEEK_SCHEMA,
            "practice_id string",
            *measure_fields,
            "added_in_run int",
            *extra_fields,
        ]
    )
    return Table(
        name, schema, key=("year_week", "practice_id"), merge_on=("year_week",)
    )


PRACTICE_WEEKS = _define_weekly_table(
    "practice_weeks",
    COUNT_COLUMNS,
    "ratio_patients bigint",
    "ratio_sum decimal(38)",
    "ratio_squares decimal(38)",
)
INHALER_WEEKS = _define_weekly_table("inhaler_weeks", INHALER_SUMS)
RESTATEMENTS = Table(
    "restatements",
    "year_week int, practice_id string, measure string, old_value bigint, new_value bigint",
    merge_on=("year_week", "practice_id", "measure", "old_value", "new_value"),
)


def read_practice_weeks(store: TableStore) -> DataFrame:
    """Read the practice-week table and add the sequential `week` number."""
    return extend(store.read(PRACTICE_WEEKS), week=week_number_expr("week_start"))


def read_measures(store: TableStore) -> DataFrame:
    """Read the practice-week table with its 44 measures, dropping the run number and ratio moments."""
    return store.read(PRACTICE_WEEKS).drop("added_in_run", *RATIO_MOMENTS)


def get_built_weeks(store: TableStore) -> list[int]:
    """Return the built weeks in order, including weeks with no patients and therefore no rows."""
    built_weeks = store.notes(PRACTICE_WEEKS).get("built", [])
    if not built_weeks and store.holds(PRACTICE_WEEKS):
        raise ValueError(
            "These weeks were stored without their moments. Build them in a new store."
        )
    return built_weeks


def get_pending_weeks(store: TableStore, weeks: range) -> list[int]:
    """Return the weeks with no stored rows. A week with at least one row is considered complete."""
    stored_year_weeks = (
        set(scalar(store.read(PRACTICE_WEEKS), "collect_set(year_week)"))
        if store.holds(PRACTICE_WEEKS)
        else set()
    )
    return [week for week in weeks if iso_number(week) not in stored_year_weeks]


def add_missing_weeks(
    network: Network,
    store: TableStore,
    indicators: DataFrame | None = None,
    weeks: range | None = None,
    run: int | None = None,
    weeks_per_step: int | None = None,
) -> list[int]:
    """Build and append the weeks missing from the store, and return their `yyyyww` numbers.

    Args:
        network: The patient tables and the study configuration.
        store: The target store. Existing weeks are never modified.
        indicators: Indicators or tagged facts to build from. Defaults to the stored indicators and incremental
            state, or to all the network's facts if the store has no indicators.
        weeks: The weeks that should exist afterwards. Defaults to all reported weeks.
        run: The run number to write to `added_in_run` on the new rows.
        weeks_per_step: The number of weeks to build and write per batch. Defaults to all, which reads the inputs
            once; smaller batches limit the work lost to an interruption.
    """

    def append_batch(batch: Sequence[int], rows: DataFrame) -> None:
        built_weeks = sorted({*get_built_weeks(store), *batch})
        store.append(
            PRACTICE_WEEKS,
            prepare_for_write(rows.where(is_in("week", batch)), run),
            built=built_weeks,
        )

    pending = get_pending_weeks(store, network.weeks if weeks is None else weeks)
    for batch in batched(pending, weeks_per_step or max(len(pending), 1)):
        _build_and_write_weeks(
            network,
            store,
            indicators,
            range(batch[0], batch[-1] + 1),
            partial(append_batch, batch),
        )
    return [iso_number(week) for week in pending]


def add_reported_weeks(
    network: Network, store: TableStore, run: int | None = None
) -> None:
    """Build any missing reported weeks, after bringing the stored indicators up to date.

    A persistent store with no indicators gets an initial load first, so later runs need not reread the facts.
    """
    if get_pending_weeks(store, network.weeks):
        load = load_or_catch_up if store.is_kept else catch_up_indicators
        load(network, store)
        add_missing_weeks(network, store, run=run)


def replace_weeks(store: TableStore, rows: DataFrame, weeks: Sequence[int]) -> None:
    """Overwrite the given weeks with `rows` in a single write."""
    if not weeks:
        return
    rows = rows.sortWithinPartitions(*PRACTICE_WEEKS.key)
    built_weeks = sorted({*get_built_weeks(store), *weeks})
    if scalar(rows, "count(DISTINCT year_week)") == len(weeks):
        store.merge(PRACTICE_WEEKS, rows, built=built_weeks)
    else:
        # A merge cannot clear a week that no longer has any patients.
        other_weeks_df = store.read(PRACTICE_WEEKS).where(
            f"NOT {is_in('year_week', map(iso_number, weeks))}"
        )
        store.replace(
            PRACTICE_WEEKS,
            union([other_weeks_df, conform_to_schema(rows, PRACTICE_WEEKS.schema)]),
            built=built_weeks,
        )


def restate_weeks(
    network: Network, store: TableStore, weeks: range, run: int | None = None
) -> None:
    """Recompute stored weeks with the same logic as `add_missing_weeks`, overwrite them, and log every changed count.

    The log is written first. A retry after an interruption finds the same changes and does not log duplicates.
    """

    def log_and_replace(rows: DataFrame) -> None:
        existing_df = store.read(PRACTICE_WEEKS).where(
            is_in("year_week", map(iso_number, weeks))
        )
        store.merge(RESTATEMENTS, diff_counts(existing_df, rows))
        replace_weeks(store, extend(rows, added_in_run=literal(run)), weeks)

    if weeks:
        _build_and_write_weeks(network, store, None, weeks, log_and_replace)


def ensure_all_weeks_built(
    spark: SparkSession, input_dir: str, store_dir: str | None
) -> tuple[Network, TableStore]:
    """Open and return the network and its store, building any missing reported weeks."""
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    add_reported_weeks(network, store)
    return network, store


def get_or_build_inhaler_weeks(network: Network, store: TableStore) -> DataFrame:
    """Return the inhaler measures for all reported weeks, building and storing only those measures for missing weeks."""
    weekly = conform_to_schema(store.read(PRACTICE_WEEKS), INHALER_WEEKS.schema)
    if pending := get_pending_weeks(store, network.weeks):
        catch_up_indicators(network, store)
        if has_indicators(store):
            indicators = read_indicators(store)
        else:
            indicators = exclude_withheld_facts(network.tagged_facts(INHALERS), store)
        rows = exclude_withheld_registrations(network, store).inhaler_weeks(
            indicators, range(pending[0], pending[-1] + 1)
        )
        store.replace(
            INHALER_WEEKS, prepare_for_write(rows.where(is_in("week", pending)), None)
        )
        weekly = weekly.union(store.read(INHALER_WEEKS))
    return extend(weekly, week=week_number_expr("week_start"))


def add_weeks_as_of(
    network: Network, store: TableStore, year_week: int, run: int | None = None
) -> None:
    """Add the missing weeks up to `year_week`, using only the facts delivered by the end of that week."""
    week = week_number_of_iso(year_week)
    weeks = range(network.weeks.start, min(network.weeks.stop, week + 1))
    _add_weeks_as_of(network, store, week_end_date(week), weeks, run)


def build_practice_weeks(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the stored table of 44 asthma and population measures per practice and week, and return it.

    A restart builds only the weeks that are still missing. With `store_dir`, the indicators and per-patient state are
    also persisted, so later weeks read only those and any new files. Without it, weeks are built directly from the facts.
    """
    _, store = ensure_all_weeks_built(spark, input_dir, store_dir)
    return read_measures(store)


def refresh_missing_weeks(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    first_run_week: int = 202026,
) -> DataFrame:
    """Build the weeks up to `first_run_week` from the facts delivered by then, and add the rest in a second run.

    `added_in_run` identifies the run that wrote each row. Late-arriving facts never change a stored week.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    add_weeks_as_of(network, store, first_run_week, run=1)
    add_reported_weeks(network, store, run=2)
    return store.read(PRACTICE_WEEKS).drop(*RATIO_MOMENTS)


def restate_recent_weeks(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    recent_weeks: int = 8,
    outage_days: int = 28,
) -> DataFrame:
    """Restate the most recent stored weeks to include late-arriving facts, and return the log of changed counts.

    Missing weeks are first built as if after a feed outage, that is, without the facts delivered in the
    last `outage_days` of the reported period.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    weeks = network.weeks
    _add_weeks_as_of(
        network,
        store,
        week_end_date(weeks.stop - 1) - timedelta(days=outage_days),
        weeks,
    )
    catch_up_indicators(network, store)
    restate_weeks(network, store, weeks[max(len(weeks) - recent_weeks, 0) :])
    return store.read(RESTATEMENTS)


def replay_weekly_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct each weekly run's output as of its `run_date`, using only the facts delivered by then.

    All runs are reconstructed in one pass: each indicator takes effect in the first week whose run
    had it available.
    """
    network = Network.open(spark, input_dir)
    tagged_facts = network.tagged_facts()
    weeks = network.weeks
    runs = run_dates(network.inputs["data_sources"], weeks)
    first_delivery_expr = (
        f"greatest(min(extract_date), {literal(week_start_date(weeks.start))})"
    )
    indicators = summarise(
        tagged_facts, INDICATOR_KEY, delivery_date=first_delivery_expr
    ).join(as_lookup(map_deliveries_to_known_weeks(runs, weeks)), "delivery_date")
    return join_weekly(network.practice_weeks(indicators, weeks), runs).drop("week")


def diff_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per practice-week and changed count. Counts default to 0 for a row missing from either side."""
    join_keys = list(PRACTICE_WEEKS.key)
    counts_expr = f"array({', '.join(COUNT_COLUMNS)})"
    joined_df = old_df.selectExpr(*join_keys, f"{counts_expr} AS old").join(
        new_df.selectExpr(*join_keys, f"{counts_expr} AS new"), join_keys, "full"
    )
    return (
        joined_df.selectExpr(
            "*", f"posexplode({array_literal(COUNT_COLUMNS)}) AS (slot, measure)"
        )
        .selectExpr(
            *join_keys,
            "measure",
            "coalesce(old[slot], 0) AS old_value",
            "coalesce(new[slot], 0) AS new_value",
        )
        .where("old_value != new_value")
    )


def prepare_for_write(rows: DataFrame, run: int | None) -> DataFrame:
    """Add `added_in_run` and sort each partition by week and practice, enabling data skipping on week filters."""
    return extend(rows, added_in_run=literal(run)).sortWithinPartitions(
        *PRACTICE_WEEKS.key
    )


def _build_and_write_weeks(
    network: Network,
    store: TableStore,
    indicators: DataFrame | None,
    weeks: range,
    write: Callable[[DataFrame], None],
) -> None:
    """Build the weeks' rows and pass them to `write`. With stored indicators, use and advance the incremental state."""
    if indicators is None and not has_indicators(store):
        tag_facts = partial(network.tagged_facts, categories_for(MEASURED_TOPICS))
        tagged_facts, _ = run_concurrently(
            store.spark, tag_facts, partial(network.prepare, "max_patients")
        )
        indicators = exclude_withheld_facts(tagged_facts, store)
    if indicators is None:
        state = IncrementalState(network, store, weeks)
        run_concurrently(
            store.spark,
            lambda: write(finalise_weekly_counts(state.practice_counts())),
            state.save,
        )
    else:
        write(
            finalise_weekly_counts(
                exclude_withheld_registrations(network, store).practice_counts(
                    indicators, weeks
                )
            )
        )


def _add_weeks_as_of(
    network: Network,
    store: TableStore,
    as_of_date: date,
    weeks: range,
    run: int | None = None,
) -> None:
    """Add the missing weeks from the facts delivered by `as_of_date`, excluding withheld facts.

    This reads the facts because indicators do not record their delivery date.
    """
    if get_pending_weeks(store, weeks):
        delivered_facts = (
            with_all_origins(network, store)
            .tagged_facts()
            .where(f"extract_date <= {literal(as_of_date)}")
        )
        add_missing_weeks(
            network, store, exclude_withheld_facts(delivered_facts, store), weeks, run
        )
