"""Token counts, budgets and truncation, based on the exact token count of every prefix of a text.

Truncating mid-word changes how that word is tokenized, so a prefix's token count cannot be derived from the full
text's token offsets, and a longer prefix can even have fewer tokens. One dynamic programming pass computes all counts.
Prefix lengths are measured in characters of the NFC-normalized text. None of these operations trigger a shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.corpus import text_or_empty, with_struct_fields
from txnlake.llm.tasks import apply_text_udf
from txnlake.llm.tokenizer import Tokenizer

CONTEXT_TOKENS = 2048


def _max_prefix_length(counts: np.ndarray, limit: int) -> int:
    return len(counts) - 1 - int(np.argmax(counts[::-1] <= limit))


def _map_prefix_counts(
    docs: DataFrame, tokenizer: Tokenizer, schema: str, result_fn: Callable[..., dict]
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def process_batch(batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        return result_fn(
            tokenizer_bc.value.prefix_counts(texts),
            map(tokenizer_bc.value.composed, texts),
        )

    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, schema, process_batch)
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add `n_tokens`, `fitting_chars`, `n_bytes` and `over_limit` columns. All counts are 0 for null text.

    `fitting_chars` is the length of the longest prefix with at most `limit` tokens.
    """

    def summarize_counts(prefix_counts: list[np.ndarray], _) -> dict:
        return {
            "n_tokens": [counts[-1] for counts in prefix_counts],
            "fitting_chars": [
                _max_prefix_length(counts, limit) for counts in prefix_counts
            ],
        }

    return _map_prefix_counts(
        docs, tokenizer, "n_tokens long, fitting_chars long", summarize_counts
    ).withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "over_limit": F.col("n_tokens") > limit,
        }
    )


def truncate(
    docs: DataFrame, tokenizer: Tokenizer, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Truncate `text` to its longest NFC-normalized prefix with at most `limit` tokens, and add its `n_tokens`."""

    def truncate_batch(prefix_counts: list[np.ndarray], normalized_texts) -> dict:
        lengths = [_max_prefix_length(counts, limit) for counts in prefix_counts]
        return {
            "text": [text[:length] for text, length in zip(normalized_texts, lengths)],
            "n_tokens": [
                counts[length] for counts, length in zip(prefix_counts, lengths)
            ],
        }

    return _map_prefix_counts(
        docs, tokenizer, "text string, n_tokens long", truncate_batch
    )


def with_prefix_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `prefix_tokens` array column, where element n is the token count of the first n characters.

    Store this column to query it later with `prefix_token_count` and `longest_prefix_within`, without a tokenizer.
    """
    return _map_prefix_counts(
        docs,
        tokenizer,
        "prefix_tokens array<int>",
        lambda counts, _: {"prefix_tokens": counts},
    )


def prefix_token_count(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first `num_chars` characters, or of the whole text if it is shorter."""
    return F.get(
        prefix_tokens, F.least(F.lit(num_chars), F.size(prefix_tokens) - 1).cast("int")
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens; null if `budget` is negative."""
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, length: F.when(count <= budget, length)
        )
    )
