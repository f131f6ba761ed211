"""Sample documents similar to a target dataset using importance resampling on hashed n-grams (Xie et al. 2023).

The corpus and target are each aggregated into n-gram counts over a fixed number of hash buckets. Tasks need only the
per-bucket log ratios of the smoothed frequencies to weight a text. Adding Gumbel noise to the weights and taking the
top k samples without replacement, with probabilities proportional to the exponentiated weights.

Log ratios, weights and noise are fixed-point integers (thousandths), and the noise is derived from a hash of the id.
Sampling is therefore deterministic, regardless of cluster or partitioning.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    floor,
    isnull,
    lit,
    log,
    sha2,
    substring,
)

from tallyhall.llm.corpus import text_hash, select_texts, text_or_empty
from tallyhall.llm.regular_sampling import add_global_rank
from tallyhall.llm.words import (
    TokenizedTexts,
    iter_chunks,
    segment_positions,
    segment_sums,
    split_alphanumerics,
)
from tallyhall.operators.joins import union_by_name
from tallyhall.session import materialize

FIXED_POINT_SCALE = 1000

# Words up to this many bytes use a vectorized CRC, one byte per step; the rare longer words are hashed individually.
VECTORIZED_CRC_BYTES = 24
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class NgramConfig:
    """Feature hashing settings: space-joined n-grams of up to `longest_run` words, hashed into `buckets` with CRC-32.

    Words are sequences of digits, letters and non-ASCII characters, with ASCII letters lowercased.
    """

    longest_run: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.longest_run, self.buckets) < 1:
            raise ValueError(f"features need at least one word and one bucket: {self}")


@dataclass(frozen=True)
class SamplingConfig:
    """Sample `percent` of the documents with at least `min_words` words, rounded down. `seed` sets the random noise."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(
                f"the share to draw must lie between 0 and 100 percent: {self}"
            )


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, ngram_config: NgramConfig = NgramConfig()
) -> np.ndarray:
    """Return the log ratio of each bucket's frequency in the `text` of `target` versus `docs`, with add-one smoothing.

    All rows are counted, including duplicates. A DataFrame with no words is treated as a uniform distribution.
    """
    corpus_counts, target_counts = (
        _count_buckets(df, ngram_config) + 1.0 for df in (docs, target)
    )
    return np.floor(
        FIXED_POINT_SCALE
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, ngram_config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_features` and `weight` (floored mean feature log ratio) for each row.

    A null or empty text has no features and weight 0. Long texts are not truncated.
    """

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_alphanumerics(chunk["text"])
            log_ratio_sums = 0
            feature_counts = 0
            for buckets, is_in_bounds in _hash_ngrams(words, ngram_config):
                log_ratio_sums += segment_sums(
                    log_ratios[buckets] * is_in_bounds, words.bounds
                )
                feature_counts += segment_sums(is_in_bounds, words.bounds)
            metrics = {
                "n_words": words.counts(),
                "n_features": feature_counts,
                "weight": log_ratio_sums // np.maximum(feature_counts, 1),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text_hash": chunk["text_hash"]} | metrics
            )

    schema = "doc_id bigint, text_hash bigint, n_words bigint, n_features bigint, weight bigint"
    return select_texts(docs, text_hash()).mapInArrow(compute_weights, schema)


def resample(
    docs: DataFrame,
    target: DataFrame,
    ngram_config: NgramConfig = NgramConfig(),
    sampling_config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return `compute_importance_weights` rows with a `score` (weight plus noise) and, if sampled, a 1-based `rank`.

    Ties go to the smaller id. Rows with a null id use the noise of an empty id and sort last among equal scores.
    Duplicate rows get consecutive ranks, so the sample cutoff may fall between them. Extra columns are ignored, and
    empty input yields empty output. To get the sampled texts, pass the ranked rows to `corpus.semi_join_documents`.
    """
    weighted = compute_importance_weights(
        docs, compute_bucket_log_ratios(docs, target, ngram_config), ngram_config
    )
    scored = materialize(
        weighted.withColumn(
            "score", col("weight") + _gumbel_noise(sampling_config.seed)
        )
    )
    is_eligible = col("n_words") >= sampling_config.min_words
    sample_size = sampling_config.percent * scored.filter(is_eligible).count() // 100
    sort_keys = [
        -col("score"),
        isnull("doc_id"),
        coalesce("doc_id", lit(0)),
        col("text_hash"),
    ]
    ranked = add_global_rank(scored.filter(is_eligible), sort_keys)
    return union_by_name(
        ranked.withColumn("rank", expr(f"IF(rank <= {sample_size}, rank, NULL)")),
        scored.filter(~is_eligible),
    )


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    uniform = (
        conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def _count_buckets(df: DataFrame, ngram_config: NgramConfig) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngram_config.buckets, np.int64)
        for chunk in iter_chunks(batches):
            for buckets, is_in_bounds in _hash_ngrams(
                split_alphanumerics(chunk["text"]), ngram_config
            ):
                counts += np.bincount(
                    buckets[is_in_bounds], minlength=ngram_config.buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.select(text_or_empty()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(ngram_config.buckets, np.int64)
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts


def _hash_ngrams(
    words: TokenizedTexts, ngram_config: NgramConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the bucket of the n-gram ending at each word and whether that n-gram lies within one text.

    CRC-32 is incremental, so each n-gram's checksum extends that of the (n-1)-gram ending at the previous word.
    """
    lengths = words.ends - words.starts
    word_positions = segment_positions(words.counts())
    capped_lengths = np.minimum(lengths, VECTORIZED_CRC_BYTES).astype(np.uint8)
    length_order = np.argsort(capped_lengths, kind="stable")
    starts = words.starts[length_order]
    finished_counts = np.cumsum(
        np.bincount(capped_lengths, minlength=VECTORIZED_CRC_BYTES)
    )
    prefix_checksums = np.zeros(len(lengths), np.uint32)
    for num_prefix_words in range(ngram_config.longest_run):
        registers = ~prefix_checksums[length_order]
        checksums = np.empty_like(prefix_checksums)
        for byte_offset, num_finished in enumerate(
            finished_counts[:VECTORIZED_CRC_BYTES]
        ):
            registers[num_finished:] = _crc_step(
                registers[num_finished:],
                words.data[byte_offset:].take(starts[num_finished:]),
            )
        checksums[length_order] = ~registers
        for word_idx in np.flatnonzero(lengths > VECTORIZED_CRC_BYTES):
            checksums[word_idx] = zlib.crc32(
                words.data[words.starts[word_idx] : words.ends[word_idx]],
                prefix_checksums[word_idx],
            )
        yield checksums % ngram_config.buckets, word_positions >= num_prefix_words
        prefix_checksums = ~_crc_step(~np.roll(checksums, 1), ord(" "))


def _crc_step(registers: np.ndarray, next_bytes: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ next_bytes) ^ registers >> 8
