"""Compute exact token statistics from a histogram of tokenized document lengths.

Texts are tokenized once, and only the document count per length is kept. Suffix sums over that small table then give
the total token count, any quantile, and the number of tokens left after truncating to any context limit.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
)

from tallyhall.llm.corpus import text_or_empty
from tallyhall.operators.ordered import look_back
from tallyhall.session import materialize

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# The pre-tokenizer overflows its stack on a million whitespace characters mid-text, so long texts are encoded in
# segments. It always splits before the last character of a whitespace run, so segmenting there gives the same tokens.
SEGMENT_CHARS = 1 << 16
_LAST_WHITESPACE_PATTERN = regex.compile(r"\p{White_Space}\P{White_Space}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a byte-level BPE vocabulary from a local file with one base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def compute_length_histogram(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Count the `documents` of each length `n_tokens`.

    Null and empty texts have length 0, duplicate rows are each counted, and special tokens are encoded as plain text.
    Long texts are not truncated, other columns are ignored, and empty input produces an empty histogram.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            counts = [
                sum(
                    len(encoding.encode_ordinary(segment))
                    for segment in _split_segments(text)
                )
                for text in texts
            ]
            yield pa.record_batch({"n_tokens": pa.array(counts, pa.int64())})

    lengths_df = docs.select(make_valid_utf8(text_or_empty()).alias("text")).mapInArrow(
        count_tokens, "n_tokens bigint"
    )
    return materialize(
        lengths_df.groupBy("n_tokens").agg(count("*").alias("documents"))
    )


def compute_length_profile(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics to each histogram row, treating its length as the context limit.

    `longer_documents` out of `total_documents` are truncated, leaving `truncated_tokens` out of `total_tokens`.
    `quantile` is the fraction of documents that fit. Up to the next length in the histogram, raising the limit by one
    retains `longer_documents` more tokens.
    """
    token_count = col("n_tokens") * col("documents")
    total_documents, total_tokens = histogram_df.agg(
        F.sum("documents"), F.sum(token_count)
    ).first()
    suffix_sums = {"longer_documents": col("documents"), "longer_tokens": token_count}
    return (
        look_back(histogram_df, [], [desc("n_tokens")], sums=suffix_sums)
        .withColumn("total_documents", lit(total_documents).cast("bigint"))
        .withColumn("total_tokens", lit(total_tokens).cast("bigint"))
        .withColumn(
            "quantile", expr("(total_documents - longer_documents) / total_documents")
        )
        .withColumn(
            "truncated_tokens",
            expr("total_tokens - longer_tokens + longer_documents * n_tokens"),
        )
        .drop("longer_tokens")
    )


def compute_truncated_totals(profile_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the `truncated_tokens` retained under each `context_limit`, even if no document has that exact length."""
    # The total is a concave, piecewise linear function of the limit, so it equals the minimum over its linear pieces.
    extrapolated_total = expr(
        "truncated_tokens + longer_documents * (context_limit - n_tokens)"
    )
    total_if_all_truncated = col("total_documents") * col("context_limit")
    return (
        profile_df.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit")
        .agg(
            F.min(least(extrapolated_total, total_if_all_truncated)).alias(
                "truncated_tokens"
            )
        )
    )


def compute_length_quantiles(
    profile_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability `share`, return the smallest `n_tokens` that covers at least that fraction of documents."""
    # Use decimals to avoid floating-point error: 7% of 100 documents must be exactly 7.
    decimal_probabilities = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(18, 17)>"
    )
    return (
        profile_df.withColumn("share", explode(decimal_probabilities))
        .filter("total_documents - longer_documents >= share * total_documents")
        .groupBy(col("share").cast("double"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while match := _LAST_WHITESPACE_PATTERN.search(text, start + SEGMENT_CHARS):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
