"""Determine which reporting weeks are complete and when each was processed."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import (
    week_start_date,
    last_week_on_or_before,
    week_from_iso,
)
from cohortlens.functions.expressions import literal
from cohortlens.functions.text import label
from cohortlens.operators.frames import scalar, summarise, union
from cohortlens.study import USAGE_SCRIPT, StudyConfig

_MICROS_PER_DAY = 86_400_000_000


def calendar(spark: SparkSession, weeks: range) -> DataFrame:
    """Build a DataFrame with one row per `week`."""
    return spark.range(
        weeks.start, weeks.start + len(weeks), numPartitions=1
    ).selectExpr("int(id) AS week")


def usage_weeks(practice_usage: DataFrame) -> DataFrame:
    """Return usage rows with a valid ISO week as (`week`, `practice_id`, `is_part_week`)."""
    week = week_from_iso("iso_year", "iso_week")
    return practice_usage.selectExpr(
        f"{week} AS week", "practice_id", "is_part_week"
    ).where("week IS NOT NULL")


def full_practice_weeks(practice_usage: DataFrame) -> DataFrame:
    """Return the distinct (`week`, `practice_id`) pairs that at least one source covers on all seven days."""
    return (
        usage_weeks(practice_usage)
        .where("NOT is_part_week")
        .drop("is_part_week")
        .distinct()
    )


def usage_runs(data_sources: DataFrame) -> DataFrame:
    """Return each completed usage script run with its `run_date` and the last week whose Sunday preceded its end."""

    def to_utc_date(micros: str) -> str:
        return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"

    return (
        data_sources.selectExpr("inline(process_runs)")
        .where(f"{label('script')} = {literal(USAGE_SCRIPT)} AND end_time IS NOT NULL")
        .selectExpr(
            f"{to_utc_date('unix_micros(end_time)')} AS run_date",
            f"{last_week_on_or_before(to_utc_date('unix_micros(end_time) - 1'))} AS processed_week",
        )
    )


def full_weeks(practice_usage: DataFrame) -> DataFrame:
    """Return the `week` of each usage row that covers all seven days."""
    return usage_weeks(practice_usage).where("NOT is_part_week").select("week")


def get_reported_weeks(
    practice_usage: DataFrame, data_sources: DataFrame, study: StudyConfig
) -> range:
    """Return the range from the study's first week to the latest processed week fully covered for any practice."""
    return complete_weeks(full_weeks(practice_usage), data_sources, study)


def complete_weeks(
    covered_weeks: DataFrame, data_sources: DataFrame, study: StudyConfig
) -> range:
    """Return the range from the study's first week to the latest processed `week` in `covered_weeks`."""
    weeks_and_runs = union([covered_weeks, usage_runs(data_sources)])
    # collect_set holds only distinct weeks, so its size is bounded by the calendar.
    summary = summarise(
        weeks_and_runs,
        [],
        full_weeks="collect_set(week)",
        processed_week="max(processed_week)",
    )
    latest = scalar(
        summary, "array_max(filter(full_weeks, week -> week <= processed_week))"
    )
    return range(
        study.first_week,
        study.first_week if latest is None else max(latest + 1, study.first_week),
    )


def run_dates(data_sources: DataFrame, weeks: range) -> DataFrame:
    """Return each `week` with the `run_date` of the first usage run that covered it."""
    runs = usage_runs(data_sources).selectExpr(
        "run_date", f"least(processed_week, {weeks.stop - 1}) AS last_week"
    )
    earliest_runs = summarise(
        runs.where(f"last_week >= {weeks.start}"),
        ["last_week"],
        run_date="min(run_date)",
    )
    covered_weeks = earliest_runs.selectExpr(
        "run_date", f"explode(sequence({weeks.start}, last_week)) AS week"
    )
    return summarise(covered_weeks, ["week"], run_date="min(run_date)")


def map_deliveries_to_known_weeks(week_runs: DataFrame, weeks: range) -> DataFrame:
    """Map each `delivery_date` from the first Monday onwards to the earliest `known_week` whose run included it."""
    runs = summarise(week_runs, ["run_date"], week="min(week)")
    days = runs.selectExpr(
        "week",
        f"explode(sequence({literal(week_start_date(weeks.start))}, run_date)) AS delivery_date",
    )
    return summarise(days, ["delivery_date"], known_week="min(week)")
