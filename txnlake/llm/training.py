"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.corpus import text_or_empty


def sample_by_label(df: DataFrame, quotas: Mapping) -> DataFrame:
    """Return a stratified sample of up to `quotas[label]` distinct rows per `label`, taking the lowest row hashes.

    Each task emits at most the quota, regardless of how many rows a label has.
    """
    distinct_df = df.distinct()
    row_hash = F.xxhash64(*df.columns)
    samples = [
        distinct_df.filter(F.col("label") == label).orderBy(row_hash).limit(quota)
        for label, quota in quotas.items()
    ]
    return reduce(DataFrame.union, samples, df.limit(0))


def collect_texts(sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect `label` and untruncated `text` to the driver, with at most `max_bytes` of distinct texts per label."""
    size = F.octet_length("text")
    texts_df = (
        sample_df.select("label", text_or_empty().alias("text"))
        .filter(size.between(1, max_bytes))
        .distinct()
    )
    label_window = Window.partitionBy("label").orderBy(F.xxhash64("text"))
    capped_df = texts_df.withColumn("so_far", F.sum(size).over(label_window)).filter(
        F.col("so_far") <= max_bytes
    )
    return (
        capped_df.toArrow()
        .sort_by([("label", "ascending"), ("so_far", "ascending")])
        .combine_chunks()
    )
