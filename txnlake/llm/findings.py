"""Join per-document findings back to the corpus while avoiding a shuffle of documents that have none."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.corpus import document_key, unique_column_name
from txnlake.llm.sieve import Sieve
from txnlake.operators.joins import fits_broadcast
from txnlake.scratch import SizedDataFrame


def join_findings(
    docs: DataFrame, findings: SizedDataFrame, output_col: str
) -> DataFrame:
    """Left join `findings` on its document `key`, adding `found` as `output_col` (null for unmatched documents).

    If `findings` is too large to broadcast, only documents that pass a Bloom filter of its ids are joined.
    """
    key_col = unique_column_name(docs, "key")
    lookup = findings.rows.select("key", "found").toDF(key_col, output_col)
    join_condition = document_key() == F.col(key_col)
    if fits_broadcast(findings):
        return docs.join(F.broadcast(lookup), join_condition, "left").drop(key_col)
    unmatched, candidates = Sieve.of_all(findings.rows, F.col("key.id")).split(
        docs, document_key()["id"]
    )
    typed_null = F.lit(None).cast(lookup.schema[output_col].dataType)
    return (
        candidates.join(lookup, join_condition, "left")
        .drop(key_col)
        .union(unmatched.withColumn(output_col, typed_null))
    )
