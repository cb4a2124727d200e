"""Track each patient's current smoking status from records that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.frames import extend, summarise
from cohortlens.plans.smoking import STATUS_RANKS, ranked_records, resolve_status
from cohortlens.sources.inputs import PATIENT_KEY, Inputs
from cohortlens.sources.store import TableStore, Table
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.running import await_queries, start_upsert_stream
from cohortlens.study import ACTIVE_SMOKER, NON_SMOKER

SMOKING_STATUS = Table(
    "live_smoking_status",
    "practice_id string, patient_id bigint, status_date date, recorded_days bigint, smoking_status string",
    merge_on=PATIENT_KEY,
)


def start_smoking_status(
    feeds: Inputs, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each patient's latest record date and resolved smoking status.

    A late-arriving non-smoker record overrides an ex-smoker record for the same date, so the state must track
    individual dates. They are stored as sets, so state size is bounded by the number of calendar days.
    """
    patient_state = summarise(
        ranked_records(feeds["smoking_events"]),
        PATIENT_KEY,
        latest="max(struct(status_date, -rank AS precedence))",
        days="collect_set(status_date)",
        non_smoker_days=f"collect_set(if(rank = {STATUS_RANKS[NON_SMOKER]}, status_date, NULL))",
        ever_active=f"bool_or(rank = {STATUS_RANKS[ACTIVE_SMOKER]})",
    )
    status_expr = resolve_status(
        "-latest.precedence", "(ever_active OR size(days) > size(non_smoker_days))"
    )
    current_status = extend(
        patient_state,
        status_date="latest.status_date",
        recorded_days="size(days)",
        smoking_status=status_expr,
    )
    return start_upsert_stream(current_status, store, SMOKING_STATUS, trigger_interval)


def stream_smoking_status(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all smoking records and return each patient's current status."""
    store = TableStore(spark, store_dir)
    await_queries(
        start_smoking_status(create_backfill_streams(input_dir, store), store)
    )
    return store.read(SMOKING_STATUS)
