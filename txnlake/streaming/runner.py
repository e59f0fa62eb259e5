"""Shared helpers for starting streaming queries and applying the quality gate to a stream."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.models.enrich import nullify_empty_strings
from txnlake.operators.dedup import (
    MIN_ARRIVAL_SENTINEL,
    FIRST_ARRIVAL,
    find_duplicate_keys,
)
from txnlake.quality import gate
from txnlake.scratch import (
    SizedDataFrame,
    estimate_row_bytes,
    scratch_scope,
    store,
    materialize_with_metrics,
)
from txnlake.session import SHUFFLE_PARTITIONS, is_local, get_shuffle_partitions

BatchHandler = Callable[[DataFrame, int], None]
StateSettings = Callable[[SparkSession], dict[str, str]]

# Each partition has its own state store and files, so small state should use few partitions.
_SMALL_STATE_PARTITIONS = 8
# Keep state that grows with the number of IDs on disk, and upload only the changes on each commit.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def _get_small_state_settings(spark: SparkSession) -> dict[str, str]:
    return {
        SHUFFLE_PARTITIONS: str(
            min(get_shuffle_partitions(spark), _SMALL_STATE_PARTITIONS)
        )
    }


def _get_growing_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for unbounded state, omitting any already set on the session."""
    defaults = _ROCKSDB_SETTINGS | (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def _apply_state_settings(
    spark: SparkSession, get_settings: StateSettings
) -> Iterator[None]:
    """Temporarily apply state settings to the session. A query copies them when it starts."""
    with _query_start_lock:
        settings = get_settings(spark)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _start_foreach_batch(
    stream_df: DataFrame,
    get_settings: StateSettings,
    checkpoint: str,
    handler: BatchHandler,
    trigger_interval: str | None,
) -> StreamingQuery:
    def handle_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _apply_state_settings(stream_df.sparkSession, get_settings):
        return writer.foreachBatch(handle_in_scratch_scope).start()


def start(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a small-state query that calls `handler(batch_df, batch_id)` with each micro-batch's new or updated rows.

    The query processes the available data and stops, or keeps running if `trigger_interval` is set, e.g.
    to '1 minute'. After a failure Spark replays the same rows with the same batch ID, so `handler` must
    write idempotently by that ID. The rows are materialized first and read in the caller's session, because
    a micro-batch may be computed only once and its own session has adaptive query execution disabled.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        handler(store(batch_df, stream_df.sparkSession), batch_id)

    return _start_foreach_batch(
        stream_df,
        _get_small_state_settings,
        checkpoint,
        materialize_and_handle,
        trigger_interval,
    )


def _find_duplicate_ids(feed_df: DataFrame) -> DataFrame:
    """Return a stream of repeated IDs, each with the `arrival_seq` after which its rows in the batch are duplicates."""
    # In a stream, `current_timestamp` is the batch timestamp, which stays the same if the batch is retried.
    timestamped_df = nullify_empty_strings(feed_df).withColumn(
        "_batch_time", F.current_timestamp()
    )
    in_earlier_batch = F.min("_batch_time") < F.max("_batch_time")
    first_arrival_seq = F.when(in_earlier_batch, MIN_ARRIVAL_SENTINEL).when(
        F.count("*") > 1, F.min("arrival_seq")
    )
    return (
        timestamped_df.groupBy("transaction_id")
        .agg(first_arrival_seq.alias(FIRST_ARRIVAL))
        .filter(F.col(FIRST_ARRIVAL).isNotNull())
    )


def start_validated_stream(
    feed_df: DataFrame,
    row_filter: Column,
    checkpoint: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like `start`, but pass `handler` the rows matching `row_filter`, tagged by the quality gate.

    Deduplication tracks the IDs of all rows, including those filtered out. Each ID's first arrival is kept
    in streaming aggregation state, so a batch costs one lookup per ID regardless of history size. State
    updates are unioned with the rows and split out again in each batch. An ID seen in an earlier batch is
    a duplicate regardless of its `arrival_seq`, so a repeated or out-of-order delivery cannot get it accepted
    twice. Rows in a batch that share an `arrival_seq`, as when a file is delivered twice, are handled only once.
    """
    duplicate_ids_df = _find_duplicate_ids(feed_df)
    is_update = F.col(FIRST_ARRIVAL).isNotNull()
    update_bytes = F.sum(F.when(is_update, estimate_row_bytes(duplicate_ids_df.schema)))

    def validate_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, feed_df.sparkSession, update_bytes=update_bytes
        )
        state_updates = SizedDataFrame(
            batch_df.filter(is_update).select(*duplicate_ids_df.columns),
            metrics["update_bytes"] or 0,
        )
        records_df = batch_df.filter(~is_update).drop(FIRST_ARRIVAL)
        if (
            state_updates.size_bytes
            and not find_duplicate_keys(
                records_df, ["arrival_seq"], "arrival_seq"
            ).isEmpty()
        ):
            records_df = store(records_df.dropDuplicates(["arrival_seq"]))
        handler(gate.tag_feed(records_df, repeated_ids=state_updates), batch_id)

    combined_df = feed_df.filter(row_filter).unionByName(
        duplicate_ids_df, allowMissingColumns=True
    )
    return _start_foreach_batch(
        combined_df,
        _get_growing_state_settings,
        checkpoint,
        validate_and_handle,
        trigger_interval,
    )
