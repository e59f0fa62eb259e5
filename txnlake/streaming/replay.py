"""Backfill a streaming job by replaying archived rows, unchanged, as a series of deliveries.

The job stops after each delivery and resumes from its checkpoint for the next.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.folders import Location
from txnlake.operators.ranking import range_partition_id
from txnlake.schema import FEED_SCHEMA
from txnlake.scratch import scratch_path, scratch_scope
from txnlake.sources import text_files
from txnlake.sources.parquet import stream_parquet, write_parquet
from txnlake.streaming.inbox import Inbox, StartJob

_DELIVERY_COLUMN = "delivery"


def _replay_deliveries(
    spark: SparkSession,
    write: Callable[[str], object],
    run_job: Callable[[str], object],
) -> None:
    """Stage all deliveries, then move each into an inbox atomically and run the job to completion."""
    with scratch_scope(spark):
        staging_dir, inbox_dir = (
            Location(spark, scratch_path(spark, label)) for label in ("outbox", "inbox")
        )
        write(staging_dir.path)
        inbox_dir.make_folder()
        partition_names = [
            name
            for name in staging_dir.names()
            if name.startswith(f"{_DELIVERY_COLUMN}=")
        ]
        for delivery_id in sorted(
            int(name.partition("=")[2]) for name in partition_names
        ):
            (staging_dir / f"{_DELIVERY_COLUMN}={delivery_id}").move_to(
                inbox_dir / f"{_DELIVERY_COLUMN}-{delivery_id}"
            )
            run_job(inbox_dir.path)


def _replay_as_parquet(df: DataFrame, delivery_id: Column, start_job: StartJob) -> None:
    spark = df.sparkSession
    write = partial(
        write_parquet,
        df.withColumn(_DELIVERY_COLUMN, delivery_id),
        partition_by=[_DELIVERY_COLUMN],
    )
    _replay_deliveries(
        spark,
        write,
        lambda path: start_job(
            stream_parquet(spark, path, df.schema)
        ).awaitTermination(),
    )


def replay_feed(
    feed_df: DataFrame, start_job: StartJob, num_deliveries: int = 3
) -> None:
    """Replay a feed as Parquet deliveries in ascending `arrival_seq` order."""
    _replay_as_parquet(
        feed_df,
        range_partition_id(feed_df, F.col("arrival_seq"), num_deliveries),
        start_job,
    )


def replay_feed_as_csv(
    feed_df: DataFrame, start_job: StartJob, num_deliveries: int = 3
) -> None:
    """Replay a feed as CSV deliveries in ascending `arrival_seq` order, preserving the sequence numbers."""
    spark = feed_df.sparkSession
    delivery_id = range_partition_id(feed_df, F.col("arrival_seq"), num_deliveries)
    write = partial(
        text_files.write_csv,
        feed_df.select(*FEED_SCHEMA.names, delivery_id.alias(_DELIVERY_COLUMN)),
        partition_by=[_DELIVERY_COLUMN],
    )

    def run_job(inbox_path: str) -> None:
        Inbox(
            spark,
            inbox_path,
            f"{inbox_path}-state",
            numbered=True,
            multi_line=True,
            missing_tokens=False,
        ).run(start_job)

    _replay_deliveries(spark, write, run_job)


def replay_table(
    df: DataFrame, key: str, start_job: StartJob, num_deliveries: int = 3
) -> None:
    """Replay any table as Parquet deliveries, hash-partitioned by `key` and therefore unordered."""
    _replay_as_parquet(df, F.pmod(F.xxhash64(key), F.lit(num_deliveries)), start_job)
