"""Score text quality with a factorisation machine (Rendle 2010).

A document's features are its hashed words, structural statistics and any caller-supplied metadata. Each feature has a
weight and a latent vector, and pairwise interactions are the dot products of those vectors. The sum over all pairs
equals half the difference between the squared sum and the sum of squares, so scoring is linear in the feature count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit, pmod, size, struct, xxhash64

from tallyhall.llm.corpus import get_binary_labels, select_texts
from tallyhall.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    to_list_array,
    counts_to_bounds,
    iter_chunks,
    segment_positions,
    find_run_bounds,
    segment_sums,
    split_words,
)
from tallyhall.session import materialize

WORD_BITS = 16
WORD_BUCKETS = 1 << WORD_BITS
METADATA_BUCKETS = 1 << 10
NUM_STATISTICS = 10
NUM_BINS = 16
# Each statistic has one continuous feature, followed by a one-hot feature per bin.
STATISTICS_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
NUM_FEATURES = STATISTICS_OFFSET + NUM_STATISTICS * (1 + NUM_BINS)

# Uppercase letters, digits, sentence punctuation, markup symbols and line breaks.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)

BATCH_SIZE = 128
MIN_STEPS = 200
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on a bounded sample of labelled rows, hashed on `seed` and `doc_id`.

    The sample is capped at `max_examples` documents and approximately `max_values` feature values.
    """

    rank: int = 8
    epochs: int = 3
    max_examples: int = 20_000
    max_values: int = 8_000_000
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: row i spans `bounds[i]` to `bounds[i + 1]` in `features` and `values`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = np.repeat(self.bounds[rows], lengths) + segment_positions(lengths)
        return SparseRows(
            counts_to_bounds(lengths), self.features[indices], self.values[indices]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine. `factors` has one row per latent dimension."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the weighted sum of its latent vectors."""
        feature_terms = self.weights[rows.features] * rows.values
        sums = np.zeros((len(self.factors), len(rows.bounds) - 1))
        for dimension, factor in enumerate(self.factors):
            terms = factor[rows.features] * rows.values
            sums[dimension] = segment_sums(terms, rows.bounds)
            feature_terms -= terms * terms / 2
        logits = (
            self.bias
            + segment_sums(feature_terms, rows.bounds)
            + (sums * sums).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, sums = self.forward(rows)
        errors = (probabilities - labels) / len(labels)
        lengths = np.diff(rows.bounds)
        entry_grads = np.repeat(errors, lengths) * rows.values
        factor_grads = np.zeros_like(self.factors)
        for dimension, factor in enumerate(self.factors):
            other_terms = (
                np.repeat(sums[dimension], lengths)
                - factor[rows.features] * rows.values
            )
            factor_grads[dimension] = np.bincount(
                rows.features, entry_grads * other_terms, len(factor)
            )
        return (
            errors.sum(keepdims=True),
            np.bincount(rows.features, entry_grads, len(self.weights)),
            factor_grads,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a binary classifier on `labels.quality`. `metadata` columns are categorical; null is its own category.

    Rows are deduplicated by id, keeping the smallest feature array, so duplicate ids cannot exceed the sample limit.
    With no labelled rows, every text scores about 0.5.
    """
    sample_hash = xxhash64(lit(training.seed), "doc_id")
    matched_labels = get_binary_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(sample_hash, "doc_id").limit(training.max_examples)
    )
    examples = materialize(
        _prepare_inputs(docs, metadata)
        .join(sampled_labels, "doc_id")
        .mapInArrow(
            _generate_examples,
            "doc_id bigint, label int, features array<int>, values array<float>",
        )
        .groupBy("doc_id", "label")
        .agg(F.min(struct("features", "values")).alias("example"))
        .select("doc_id", "label", "example.*")
    )
    values = examples.agg(F.sum(size("values"))).first()[0] or 1
    sample = (
        examples.filter(pmod(sample_hash, lit(values)) < training.max_values)
        .toArrow()
        .sort_by("doc_id")
    )
    features = sample["features"].combine_chunks()
    values = sample["values"].combine_chunks()
    rows = SparseRows(
        counts_to_bounds(features.value_lengths()),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return fit_machine(rows, sample["label"].to_numpy(), training)


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of good quality. Pass the `metadata` used in training.

    Null or empty texts are scored with no words and all statistics set to 0. Long texts are not truncated.
    Duplicate rows get the same score, extra columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": model.forward(_extract_features(chunk))[0],
                }
            )

    return _prepare_inputs(docs, metadata).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def fit_machine(
    rows: SparseRows,
    labels: np.ndarray,
    training: TrainingConfig,
    width: int = NUM_FEATURES,
) -> FactorisationMachine:
    """Minimise the log loss with Adagrad over shuffled mini-batches."""
    rng = np.random.default_rng(training.seed)
    factors = rng.normal(0, 0.01, (training.rank, width)).astype(np.float32)
    parameters = np.zeros(1, np.float32), np.zeros(width, np.float32), factors
    model = FactorisationMachine(*parameters)
    if not len(labels):
        return model
    steps_per_epoch = -(-len(labels) // BATCH_SIZE)
    batches = (
        batch
        for _ in count()
        for batch in np.array_split(rng.permutation(len(labels)), steps_per_epoch)
    )
    # A non-zero initial accumulator prevents full-size updates for words seen only once or twice.
    accumulators = [np.full_like(parameter, 1e-3) for parameter in parameters]
    for batch in islice(batches, max(training.epochs * steps_per_epoch, MIN_STEPS)):
        gradients = model.gradients(rows.take(batch), labels[batch])
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators, strict=True
        ):
            gradient += WEIGHT_DECAY * parameter
            accumulator += gradient * gradient
            parameter -= LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _prepare_inputs(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    buckets = (
        pmod(F.hash(lit(index), column), METADATA_BUCKETS)
        for index, column in enumerate(metadata)
    )
    return select_texts(docs, array(*buckets).cast("array<int>").alias("metadata"))


def _generate_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = _extract_features(chunk)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "features": to_list_array(rows.bounds, rows.features.astype(np.int32)),
                "values": to_list_array(rows.bounds, rows.values),
            }
        )


def _extract_features(chunk: pa.RecordBatch) -> SparseRows:
    """Build feature rows from L2-normalised word buckets, continuous and binned text statistics, and metadata."""
    n_texts = len(chunk)
    words = split_words(chunk["text"])
    hashes, owners = words.hashes(), words.owners()
    text_idx, buckets, counts = _count_hashes(owners, hashes, WORD_BITS)

    statistics = _compute_text_statistics(chunk["text"], words, hashes, owners)
    stat_features = np.tile(
        STATISTICS_OFFSET + (1 + NUM_BINS) * np.arange(NUM_STATISTICS), (n_texts, 1)
    )
    bins = (
        stat_features
        + 1
        + np.minimum(statistics * NUM_BINS, NUM_BINS - 1).astype(np.int64)
    )
    metadata = WORD_BUCKETS + chunk["metadata"].flatten().to_numpy().reshape(
        n_texts, -1
    )
    features = np.hstack([stat_features, bins, metadata])
    values = np.hstack([statistics, np.ones(bins.shape), np.ones(metadata.shape)])

    bounds = np.searchsorted(text_idx, np.arange(n_texts + 1))
    row_ends = np.repeat(bounds[1:], features.shape[1])
    return SparseRows(
        bounds + features.shape[1] * np.arange(n_texts + 1),
        np.insert(buckets, row_ends, features.ravel()),
        np.insert(
            np.sqrt(counts / words.counts()[text_idx]), row_ends, values.ravel()
        ).astype(np.float32),
    )


def _count_hashes(
    owners: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashes per text after truncating them to their top `bits`. Return text indices, hashes and counts."""
    keys = np.sort(owners << bits | (hashes >> (64 - bits)).view(np.int64))
    bounds = find_run_bounds(keys)
    distinct_keys = keys[bounds[:-1]]
    return distinct_keys >> bits, distinct_keys & ((1 << bits) - 1), np.diff(bounds)


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Compute each text's length, square-root byte class ratios and repetition rates, scaled to roughly [0, 1]."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    n_words = words.counts()
    n_bytes = np.array([max(len(text), 1) for text in encoded])

    def per_word_rate(text_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, counts, len(encoded)) / np.maximum(n_words, 1)

    def duplicate_rate(text_idx: np.ndarray, ngram_hashes: np.ndarray) -> np.ndarray:
        text_idx, _, counts = _count_hashes(text_idx, ngram_hashes, 40)
        return per_word_rate(text_idx, counts - 1)

    class_counts = np.array(
        [
            [len(text) - len(text.translate(None, chars)) for text in encoded]
            for chars in BYTE_CLASSES
        ]
    )
    trigrams = (
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )[owners[:-2] == owners[2:]]
    adjacent_duplicates = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    return np.column_stack(
        [
            np.log1p(n_words) / 12,
            n_words / n_bytes,
            *np.sqrt(class_counts / n_bytes),
            duplicate_rate(owners, hashes),
            duplicate_rate(owners[2:][owners[:-2] == owners[2:]], trigrams),
            per_word_rate(owners[1:], adjacent_duplicates),
        ]
    )
