"""Ingest CSV files from a landing directory into the feed stream consumed by the streaming jobs.

An upstream query monitors the directory. It parses each batch of new files with `deliveries`, using each
file's header and splitting the work across tasks, then atomically publishes the records as a Parquet directory.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from txnlake.folders import Location, list_hidden_entries
from txnlake.schema import FEED_SCHEMA, LINEAGE_FIELDS, build_schema
from txnlake.session import run_concurrently
from txnlake.sources.batch_table import BatchTable
from txnlake.sources.deliveries import SENDER_SEQUENCE, read_deliveries
from txnlake.sources.parquet import stream_parquet, write_parquet
from txnlake.streaming import runner

StartJob = Callable[[DataFrame], StreamingQuery]

# The oldest files are picked first and the rest are deferred. Within a batch, files are ordered by name.
FILES_PER_BATCH = 10_000

_ROWS_SCHEMA = StructType([*FEED_SCHEMA, *build_schema(**LINEAGE_FIELDS)])
_MALFORMED_SCHEMA = build_schema(**LINEAGE_FIELDS, line_text=StringType())
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inbox:
    """Ingest files that land atomically in `folder`, storing parsed rows and malformed lines under `root`.

    Rows are assigned an `arrival_seq` on arrival, unless `numbered` indicates that the files already have one.
    See `deliveries` for `multi_line` and `missing_tokens`. `file_name` is the source path relative to `folder`.
    """

    spark: SparkSession
    folder: str
    root: str
    numbered: bool = False
    multi_line: bool = False
    missing_tokens: bool = True

    @property
    def malformed(self) -> BatchTable:
        """The table of raw malformed lines, with their `file_name` and `line_no`."""
        return BatchTable(self.spark, f"{self.root}/malformed", _MALFORMED_SCHEMA)

    def unread_files(self) -> list[str]:
        """Log and return the files with a leading `_` or `.`, which Spark skips until they are renamed."""
        hidden_files = list_hidden_entries(self.spark, self.folder)
        for name in hidden_files:
            log.warning("%s is not read while its name starts with '_' or '.'", name)
        return hidden_files

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Ingest the available files and stop, or keep running at `trigger_interval` if set."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.load(
            self.folder, recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
        )
        return runner.start(
            files_df.select("path"),
            f"{self.root}/checkpoint",
            self._read,
            trigger_interval,
        )

    def feed(self) -> DataFrame:
        """Return a stream of the rows ingested by `start`."""
        self._place("rows").make_folder()
        return stream_parquet(self.spark, self._place("rows").path, _ROWS_SCHEMA)

    def run(self, start_job: StartJob) -> list[str]:
        """Ingest the available files, run a job on their rows, and return `unread_files`."""
        self.start().awaitTermination()
        start_job(self.feed()).awaitTermination()
        return self.unread_files()

    def _place(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    def _read(self, files_df: DataFrame, batch_id: int) -> None:
        staging_dir = self._place(f"drafts/{batch_id}")
        output_dir = self._place(f"rows/{batch_id}")
        if output_dir.exists():
            return
        last_arrival_seq = (
            self._place(f"last_arrival/{batch_id - 1}.json").read_json()
            if batch_id
            else 0
        )
        if paths := [row.path for row in files_df.collect()]:
            last_arrival_seq = (
                self._write(paths, batch_id, staging_dir, last_arrival_seq + 1)
                or last_arrival_seq
            )
        self._place(f"last_arrival/{batch_id}.json").write_json(last_arrival_seq)
        for directory in (staging_dir, self._place("rows")):
            directory.make_folder()
        staging_dir.move_to(output_dir)

    def _write(
        self,
        paths: list[str],
        batch_id: int,
        staging_dir: Location,
        first_arrival_seq: int,
    ) -> int | None:
        deliveries = read_deliveries(
            self.spark,
            paths,
            SENDER_SEQUENCE if self.numbered else None,
            self.multi_line,
        )
        relative_path = F.substr(
            "file_name", F.lit(len(Location(self.spark, self.folder).qualified()) + 2)
        )
        observation = Observation()
        feed_df = deliveries.feed(first_arrival_seq, self.missing_tokens).observe(
            observation, F.max("arrival_seq").alias("last")
        )
        run_concurrently(
            self.spark,
            lambda: write_parquet(
                feed_df.withColumn("file_name", relative_path), staging_dir.path
            ),
            lambda: self.malformed.write(
                batch_id, deliveries.malformed().withColumn("file_name", relative_path)
            ),
        )
        return observation.get["last"]
