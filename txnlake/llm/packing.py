"""Pack tokenised documents into training sequences for a fixed context window, with little padding.

A document is split into chunks only if it exceeds the window. The packing plan is computed from the chunk
length histogram, which has at most one row per length. Spark then numbers the chunks of each length, and
that index determines a chunk's slot in the plan. Each length is salted across tasks to avoid skew.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.corpus import unique_column_name
from txnlake.llm.packing_plan import DEPTH, PackingStrategy, plan_packing
from txnlake.llm.tasks import apply_text_udf
from txnlake.llm.token_counts import CONTEXT_TOKENS
from txnlake.llm.tokenizer import Tokenizer
from txnlake.scratch import store
from txnlake.session import get_shuffle_partitions

END_OF_DOCUMENT_ID = 1

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = CONTEXT_TOKENS,
    eod_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenise each document, append `eod_id` and split it into window-sized chunks plus a remainder.

    Each chunk has `doc_id`, `start` (its token offset), `length`, `doc_tokens` and `token_ids`, encoded as
    little-endian uint32. A null or empty text yields only `eod_id`. Duplicate rows are each tokenised
    separately.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_into_chunks(ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, eod_id).astype(_TOKEN_ID_DTYPE)
        chunks = (
            (start, ids[start : start + window]) for start in range(0, len(ids), window)
        )
        return [
            (start, len(chunk), len(ids), chunk.tobytes()) for start, chunk in chunks
        ]

    schema = "pieces array<struct<start: long, length: long, doc_tokens: long, token_ids: binary>>"
    encoded = apply_text_udf(
        docs.sparkSession,
        schema,
        lambda texts: {
            "pieces": list(
                map(split_into_chunks, tokenizer_bc.value.encode(texts.to_pylist()))
            )
        },
    )
    return docs.select("doc_id", F.inline(encoded["pieces"]))


def _build_slot_table(
    spark: SparkSession, strategies: list[PackingStrategy]
) -> DataFrame:
    """Convert the packing plan into a lookup table.

    Each row assigns the chunks of one `length` with indices `first` to `last` to sequences, `times` per sequence.
    Nearly every strategy exhausts a length or a solved combination, so the table size is bounded by the window.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for strategy in strategies:
        offset = 0
        for length, per_sequence in Counter(strategy.lengths).items():
            first_index = assigned_counts[length]
            assigned_counts[length] += per_sequence * strategy.repeats
            slots.append(
                (
                    length,
                    first_index,
                    assigned_counts[length] - 1,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += strategy.repeats
    columns = np.array(slots, np.int64).reshape(-1, 6).T
    return spark.createDataFrame(
        pa.table(
            list(columns), ["length", "first", "last", "times", "sequence", "offset"]
        )
    )


def _number_chunks_by_length(
    chunks: DataFrame, counts: DataFrame, salt_col: str, index_col: str
) -> DataFrame:
    """Add a zero-based index per length: the position within the salt bucket plus the size of all earlier buckets."""
    cumulative_window = Window.partitionBy("length").orderBy(salt_col)
    bucket_offsets = counts.select(
        "length",
        salt_col,
        (F.sum("count").over(cumulative_window) - F.col("count")).alias(index_col),
    )
    bucket_window = Window.partitionBy("length", salt_col).orderBy(
        "doc_id", "start", F.xxhash64("*")
    )
    # The window function shuffles the chunks on these keys anyway, so a broadcast join would save nothing.
    joined = chunks.join(bucket_offsets.hint("shuffle_hash"), ["length", salt_col])
    return joined.withColumn(
        index_col, F.col(index_col) + F.row_number().over(bucket_window) - 1
    )


def pack_chunks(
    chunks: DataFrame, window: int = CONTEXT_TOKENS, depth: int = DEPTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks that have `doc_id`, `start` and a `length` from 1 to `window`.

    Sequence ids start at 0, and the chunks of a sequence are contiguous from offset 0. The assignment is
    deterministic, and every row gets its own slot, including duplicate rows and rows with null ids.
    """
    spark = chunks.sparkSession
    chunks = store(chunks.drop("sequence_id", "offset"))
    salt_col, index_col, slot_col = (
        unique_column_name(chunks, prefix) for prefix in ("share", "number", "slot")
    )
    salted = chunks.withColumn(
        salt_col,
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(get_shuffle_partitions(spark))),
    )
    counts = store(salted.groupBy("length", salt_col).count())
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        counts.groupBy("length").sum("count").limit(window + 1).collect()
    ):
        if length is None or not 1 <= length <= window:
            raise ValueError(
                f"a piece of length {length} cannot be packed into a window of {window}"
            )
        histogram[length] = count

    slots = _build_slot_table(spark, plan_packing(histogram, depth)).select(
        F.struct("*").alias(slot_col)
    )
    slot, length = F.col(slot_col), F.col("length")
    join_condition = (length == slot["length"]) & F.col(index_col).between(
        slot["first"], slot["last"]
    )
    index_in_slot = F.col(index_col) - slot["first"]
    return (
        _number_chunks_by_length(salted, counts, salt_col, index_col)
        .join(F.broadcast(slots), join_condition)
        .select(
            *[chunks[f"`{name}`"] for name in chunks.columns],
            (
                slot["sequence"] + F.call_function("div", index_in_slot, slot["times"])
            ).alias("sequence_id"),
            (slot["offset"] + index_in_slot % slot["times"] * length).alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with `n_tokens`, `token_ids` and `documents`.

    `token_ids` is padded to the window unless its length is a power of two. `documents` lists the `offset`,
    `doc_id`, `start` and `length` of each chunk, from which a trainer builds the attention mask.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padding_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(padding_id, _TOKEN_ID_DTYPE).tobytes().hex()), padding_length
        )
    )
    ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("token_ids"),
        F.transform("parts", lambda chunk: chunk.dropFields("token_ids")).alias(
            "documents"
        ),
    )
