"""Streaming data quality monitoring for event extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.expressions import literal
from cohortlens.operators.frames import summarise
from cohortlens.plans.facts import ACCEPTED, with_outcome
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import EVENTS, SCHEMAS, Inputs
from cohortlens.sources.store import TableStore, Table
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.running import await_queries, start, start_upsert_stream

FEED_QUALITY = Table(
    "live_feed_quality",
    """data_source string, practice_id string, extract_date date, row_count bigint, rejected bigint, late bigint,
    newest_event_date date""",
    merge_on=("data_source", "practice_id", "extract_date"),
)
LATE_AFTER_DAYS = 28
_QUARANTINE_NAME = "live_quarantine"


def start_feed_quality(
    network: Network,
    feeds: Inputs,
    store: TableStore,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start one query that quarantines rejected events and one that counts rows per practice and extract."""
    network.prepare("sources", "coverage")
    events = with_outcome(
        feeds[EVENTS.table], EVENTS, network.sources, network.coverage, network.study
    )
    is_accepted = f"outcome = {literal(ACCEPTED)}"
    quality_metrics = summarise(
        events,
        FEED_QUALITY.merge_on,
        row_count="count(*)",
        rejected=f"count_if(NOT {is_accepted})",
        late=f"count_if({is_accepted} AND datediff(extract_date, event_date) > {LATE_AFTER_DAYS})",
        newest_event_date=f"max(if({is_accepted}, event_date, NULL))",
    )
    quarantine_writer = (
        events.where(f"NOT {is_accepted}")
        .writeStream.format("parquet")
        .option("path", store.path(_QUARANTINE_NAME))
    )
    return start(
        quarantine_writer, store, _QUARANTINE_NAME, trigger_interval
    ), start_upsert_stream(quality_metrics, store, FEED_QUALITY, trigger_interval)


def read_quarantined_events(store: TableStore) -> DataFrame:
    """Return the events rejected by the stream, each with its `outcome`."""
    return store.spark.read.schema(f"{SCHEMAS[EVENTS.table]}, outcome string").parquet(
        store.path(_QUARANTINE_NAME)
    )


def stream_feed_quality(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all events, quarantine invalid ones, and return each extract's rejected and late counts.

    An accepted event is `late` if it was extracted more than 28 days after its event date. A stale
    `newest_event_date` indicates that a practice's feed has stalled.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    await_queries(
        *start_feed_quality(network, create_backfill_streams(input_dir, store), store)
    )
    return store.read(FEED_QUALITY)
