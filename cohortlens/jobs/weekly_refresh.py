"""Run the end-to-end pipeline, from raw records to published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import week_number_expr, year_week
from cohortlens.functions.expressions import literal, stack
from cohortlens.jobs.code_lists import CODE_LISTS, LIST_NAMES, refresh_code_lists
from cohortlens.jobs.editions import publish_edition
from cohortlens.jobs.indicators import load_deliveries, read_indicators
from cohortlens.jobs.late_records import keep_weeks_current
from cohortlens.jobs.practice_weeks import (
    PRACTICE_WEEKS,
    add_missing_weeks,
    get_pending_weeks,
    restate_weeks,
)
from cohortlens.jobs.publication import RATES, RATIOS
from cohortlens.operators.frames import summarise, union
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import Inputs
from cohortlens.sources.store import TableStore
from cohortlens.study import StudyConfig


def refresh_store(
    inputs: Inputs,
    store: TableStore,
    study: StudyConfig,
    restated_weeks: int = 0,
    publish_dir: str | None = None,
    publish_database: str | None = None,
    absorb_late: bool = False,
) -> None:
    """Run every stage in order, each reading the previous stage's stored output.

    Safe to rerun after an interruption or a week later: unchanged rules, loaded files and stored weeks are skipped.
    `restated_weeks` also rebuilds that many of the most recent stored weeks to include late-arriving facts.
    `absorb_late` rebuilds only the practice-weeks affected by late-arriving records, however old.
    With `publish_dir` or `publish_database`, the rates and ratios are also written there for downstream consumers.
    """
    refresh_code_lists(inputs, store)
    network = Network(inputs, study, store.read(CODE_LISTS))
    load_deliveries(network, store)
    if restated_weeks:
        stop = min(get_pending_weeks(store, network.weeks), default=network.weeks.stop)
        restate_weeks(
            network, store, range(max(stop - restated_weeks, network.weeks.start), stop)
        )
    build_weeks = keep_weeks_current if absorb_late else add_missing_weeks
    build_weeks(network, store)
    publish_edition(network, store, publish_dir, publish_database)


def summarise_store(store: TableStore) -> DataFrame:
    """Return one row of control totals per stored table, for reconciling runs."""
    list_sizes = summarise(
        store.read(CODE_LISTS),
        [],
        **{name: f"count_if(code_list = '{name}')" for name in LIST_NAMES},
    )
    summaries = [
        list_sizes.selectExpr(
            stack(
                [(f"'{name}_list'", name) for name in LIST_NAMES],
                "table_name",
                "row_count",
            )
        )
    ]
    for name, df, date_column, control_column in (
        ("indicators", read_indicators(store), "indicator_date", "age"),
        (
            "practice_weeks",
            store.read(PRACTICE_WEEKS),
            "week_start",
            "asthma_prevalence",
        ),
        ("rates", store.read(RATES), "week_start", "numerator"),
        ("ratios", store.read(RATIOS), "week_start", "relievers"),
    ):
        summary = summarise(
            df.selectExpr(
                "practice_id",
                f"{date_column} AS day",
                f"bigint({control_column}) AS control",
            ),
            [],
            table_name=literal(name),
            row_count="count(*)",
            practices="count(DISTINCT practice_id)",
            first_week=year_week(week_number_expr("min(day)")),
            last_week=year_week(week_number_expr("max(day)")),
            control_total="sum(control)",
        )
        summaries.append(summary)
    return union(summaries)


def run_weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    study_start: date = StudyConfig.start,
    restated_weeks: int = 0,
    publish_dir: str | None = None,
    publish_database: str | None = None,
    absorb_late: bool = False,
) -> DataFrame:
    """Build code lists, indicators and weekly measures from raw records, then publish rates and ratios.

    Returns a summary of the store. The run can be repeated or restarted at any point. With `publish_dir`, the current
    `rates` and `ratios` can be read from that folder as plain Parquet. With `publish_database`, they can be read by
    table name, and a read always returns one complete edition. With `absorb_late`, late-arriving and corrected
    records are also applied to weeks that are already stored.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    store = TableStore(spark, store_dir)
    refresh_store(
        inputs,
        store,
        StudyConfig(start=study_start),
        restated_weeks,
        publish_dir,
        publish_database,
        absorb_late,
    )
    return summarise_store(store)
