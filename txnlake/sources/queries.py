"""Export and test feed queries that run on an archive directory. Files are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.schema import FEED_SCHEMA
from txnlake.scratch import scratch_path
from txnlake.sources import archive, synthetic, text_files


def feed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as CSV, partitioned by delivery date, and read it back."""
    export_path = scratch_path(spark, "feed-export")
    text_files.write_csv(archive.feed(spark, data_dir), export_path, ["feed_date"])
    return text_files.read_csv(spark, export_path, FEED_SCHEMA)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with defects injected at known rates, for testing the quality gate and its alerts."""
    return synthetic.inject_defects(archive.feed(spark, data_dir))
