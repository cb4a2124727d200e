"""Streaming surveillance: exact counts and alerts per practice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.dates import monday, week_number_expr, year_week
from cohortlens.functions.expressions import literal
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.keys import filter_new_rows
from cohortlens.operators.placement import materialise
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import PATIENT_KEY, Inputs
from cohortlens.sources.store import TableStore, Table
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.running import (
    await_queries,
    start_foreach_batch,
    start_distinct_counts,
)
from cohortlens.study import (
    ATTACK,
    CLINICAL_CATEGORIES,
    HOSPITAL_CONTACTS,
    PREDNISOLONE,
    TRIGGERS,
)

WEEKLY_COUNTS = Table(
    "live_weekly_counts",
    "year_week int, practice_id string, category string, indicators bigint, patients bigint",
    merge_on=("year_week", "practice_id", "category"),
)
TRIGGER_WINDOWS = Table(
    "live_trigger_windows",
    "week_start date, practice_id string, patients bigint, attack_patients bigint, prednisolone_patients bigint",
    merge_on=("week_start", "practice_id"),
)
HOSPITAL_ALERTS = Table(
    "hospital_alerts",
    """practice_id string, patient_id bigint, issue_date date, hospital_date date, hospital_category string,
    days_apart int""",
)


def start_weekly_counts(
    network: Network,
    feeds: Inputs,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts distinct patient-days and patients per week, practice and clinical category."""
    # Explode each event into two rows: one with its date to count patient-days, one with a null day to count patients.
    exploded_facts = network.tagged_facts(CLINICAL_CATEGORIES, feeds).selectExpr(
        f"{year_week(week_number_expr('indicator_date'))} AS year_week",
        *PATIENT_KEY,
        "category",
        "explode(array(indicator_date, NULL)) AS day",
    )
    count_exprs = {"indicators": "count(day)", "patients": "count_if(day IS NULL)"}
    return start_distinct_counts(
        exploded_facts, count_exprs, store, WEEKLY_COUNTS, trigger_interval
    )


def start_trigger_windows(
    network: Network,
    feeds: Inputs,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts distinct patients with an exacerbation trigger per practice and weekly lookback window."""
    windowed_facts = network.tagged_facts(TRIGGERS, feeds).selectExpr(
        "*",
        f"explode(sequence(0, {network.study.exacerbation_lookback_weeks})) AS weeks_later",
    )
    week_start_expr = monday(f"{week_number_expr('indicator_date')} + weeks_later")
    # Explode each trigger into two rows: one for its category's patient count, one with a null category for the total.
    exploded_facts = windowed_facts.selectExpr(
        f"{week_start_expr} AS week_start",
        *PATIENT_KEY,
        "explode(array(category, NULL)) AS category",
    )
    count_exprs = {
        "patients": "count_if(category IS NULL)",
        "attack_patients": f"count_if(category = {literal(ATTACK)})",
        "prednisolone_patients": f"count_if(category = {literal(PREDNISOLONE)})",
    }
    return start_distinct_counts(
        exploded_facts, count_exprs, store, TRIGGER_WINDOWS, trigger_interval
    )


def start_hospital_alerts(
    network: Network,
    feeds: Inputs,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that stores one alert per prednisolone issue and linked hospital contact, in either arrival order.

    State is keyed by patient and issue week, and holds that week's issue dates and their candidate hospital
    contacts. It is bounded at a few dozen dates per key, regardless of duplicate facts.
    """
    link_days = network.study.hospital_link_days
    facts = extend(
        network.tagged_facts([PREDNISOLONE, *HOSPITAL_CONTACTS], feeds),
        is_issue=f"category = {literal(PREDNISOLONE)}",
    )
    first_week, last_week = (
        week_number_expr(f"date_add(indicator_date, if(is_issue, 0, {days}))")
        for days in (-link_days, link_days)
    )
    contact_expr = (
        "struct(indicator_date AS hospital_date, category AS hospital_category)"
    )
    patient_week_state = summarise(
        facts.selectExpr(
            "*", f"explode(sequence({first_week}, {last_week})) AS issue_week"
        ),
        [*PATIENT_KEY, "issue_week"],
        issues="collect_set(if(is_issue, indicator_date, NULL))",
        contacts=f"collect_set(if(is_issue, NULL, {contact_expr}))",
    )
    alerts = (
        patient_week_state.selectExpr(
            *PATIENT_KEY, "contacts", "explode(issues) AS issue_date"
        )
        .selectExpr(*PATIENT_KEY, "issue_date", "inline(contacts)")
        .selectExpr("*", "datediff(hospital_date, issue_date) AS days_apart")
        .where(f"abs(days_apart) <= {link_days}")
    )

    def append_new_alerts(batch_df: DataFrame) -> None:
        new_alerts = materialise(
            filter_new_rows(
                batch_df, store.read(HOSPITAL_ALERTS), batch_df.columns, "issue_date"
            )
        )
        if not new_alerts.isEmpty():
            store.append(HOSPITAL_ALERTS, new_alerts)

    return start_foreach_batch(
        alerts, append_new_alerts, store, HOSPITAL_ALERTS.name, trigger_interval
    )


def stream_weekly_counts(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all events and return weekly surveillance counts per practice and category.

    `indicators` counts distinct patient-days. Duplicates count once and late events are never dropped, so the result
    does not depend on micro-batch boundaries.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    await_queries(
        start_weekly_counts(network, create_backfill_streams(input_dir, store), store)
    )
    return store.read(WEEKLY_COUNTS)


def stream_trigger_windows(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all facts and return counts of patients with an exacerbation trigger in each 35-day sliding window."""
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    await_queries(
        start_trigger_windows(network, create_backfill_streams(input_dir, store), store)
    )
    return store.read(TRIGGER_WINDOWS)


def stream_hospital_links(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all facts and return an alert for each prednisolone issue and hospital contact within a week.

    `days_apart` is negative if the contact came first.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    await_queries(
        start_hospital_alerts(network, create_backfill_streams(input_dir, store), store)
    )
    return store.read(HOSPITAL_ALERTS)
