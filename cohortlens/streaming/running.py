"""Helpers for starting and awaiting streaming queries and deduplicating streams."""

from collections.abc import Callable, Mapping
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlens.operators.frames import extend, summarise
from cohortlens.session import (
    PARTITIONS_SETTING,
    get_partition_count,
    temporary_settings,
)
from cohortlens.sources.store import TableStore, Table

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark rejects chained aggregations in update mode because an updated key would be double-counted.
# `_deduplicate_stream` emits each row once and never updates it, so the check is safe to disable.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# A query copies the session config at startup, so threads must not start queries concurrently.
_QUERY_START_LOCK = RLock()


def start(
    writer: DataStreamWriter,
    store: TableStore,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the store.

    The query polls for new files every `trigger_interval`, e.g. '10 minutes'. Without an interval, it processes all
    available data and stops.
    """
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        **_STATE_STORE_SETTINGS,
        PARTITIONS_SETTING: str(get_partition_count(store.spark)),
    }
    with _QUERY_START_LOCK, temporary_settings(store.spark, settings):
        return configured_writer.option(
            "checkpointLocation", store.path(f"progress/{checkpoint_name}")
        ).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    store: TableStore,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent."""
    return start(
        stream.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        ),
        store,
        checkpoint_name,
        trigger_interval,
    )


def start_upsert_stream(
    stream: DataFrame, store: TableStore, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    """Keep a stored table in sync with a streaming aggregate by upserting each micro-batch's changed rows."""
    return start_foreach_batch(
        stream, partial(store.merge, table), store, table.name, trigger_interval
    )


def start_distinct_counts(
    stream: DataFrame,
    count_exprs: Mapping[str, str],
    store: TableStore,
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Deduplicate the stream, aggregate by the table's merge keys, and upsert the results."""
    totals = summarise(_deduplicate_stream(stream), table.merge_on, **count_exprs)
    with _QUERY_START_LOCK, temporary_settings(
        store.spark, _CHAINED_AGGREGATION_SETTINGS
    ):
        return start_upsert_stream(totals, store, table, trigger_interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. The batch timestamp is logged with the offsets, so retries are deterministic.
    """
    timestamped_stream = extend(stream, batch_time="current_timestamp()")
    return summarise(
        timestamped_stream, stream.columns, is_new="min(batch_time) = max(batch_time)"
    ).where("is_new")
