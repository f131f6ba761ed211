"""Train a log-bilinear language model on a corpus, and score texts with it.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. The most frequent tokens get
dedicated symbols in the neural model. All other tokens are hashed into buckets, which are symbols with embeddings of
their own, so rare words are also predicted from their context and used as context. A final step splits a bucket's
probability among its tokens by their counts with add-0.5 smoothing, reserving another 0.5 for an unknown token.
Probabilities therefore sum to 1 over the whole vocabulary, whatever its size.

Training makes one pass over the texts, which are sharded and ordered by a hash of their id and text. In each round, a
set of shards trains from the same initial parameters, and Spark averages the results in fixed-point arithmetic. The
model therefore depends only on the rows and the seed, not on the file layout, partitioning or cluster.

The full vocabulary stays in a DataFrame: a bounded list of the most frequent tokens is shipped with the tasks, and the
remaining counts are looked up with a join.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from tallyhall.llm.corpus import select_texts
from tallyhall.llm.log_bilinear import LogBilinear
from tallyhall.llm.words import (
    CHUNK_BYTES,
    to_list_array,
    iter_chunks,
    segment_positions,
    find_run_bounds,
    segment_sums,
    split_words,
)
from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize

END_TOKEN = 0
SMOOTHING = 0.5
MIN_SYMBOL_COUNT = 5
TOKENS_PER_HASHED_SYMBOL = 50
PARAMETERS_PER_ROW = 512

# The shard weights in a round sum to roughly this value, leaving 27 bits for the magnitude of an update.
FIXED_POINT_SCALE = 1 << 36

# Averaging many undertrained models converges poorly, so each shard gets up to roughly this many tokens.
TOKENS_PER_SHARD = 500_000
SHUFFLE_BUFFER_TOKENS = 1 << 18


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. `context` is the context length in tokens, and `width` is the embedding dimension.

    At most `symbols` tokens get dedicated embeddings, and the rest share at most `hashed_symbols` hash buckets.
    Parameters are averaged `rounds` times. `listed_tokens` limits the counts sent to tasks and does not affect scores.
    """

    context: int = 3
    width: int = 12
    symbols: int = 1 << 14
    hashed_symbols: int = 1 << 14
    rounds: int = 3
    listed_tokens: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens, by descending count. The first `own` have dedicated symbols; hash buckets follow.

    `masses` holds the smoothed count of each symbol.
    """

    tokens: np.ndarray
    counts: np.ndarray
    own: int
    masses: np.ndarray

    def symbols(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Map tokens to symbol ids, given their ranks in this vocabulary. A rank of -1 marks an unlisted token."""
        return np.where(
            (ranks >= 0) & (ranks < self.own),
            ranks,
            self.own + tokens % (len(self.masses) - self.own),
        )

    def end_symbol(self) -> int:
        end_token = np.array([END_TOKEN])
        return self.symbols(
            end_token, pd.Index(self.tokens[: self.own]).get_indexer(end_token)
        )[0]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds the `count` of each `token`: `train_tokens` in total, `vocabulary` distinct."""

    counts: DataFrame
    train_tokens: int
    vocabulary: int
    listing: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train a model on every row, including duplicates. A null or empty text counts as a single end token.

    Long texts are not truncated, and other columns are ignored. Tokens tied at the cutoff for a dedicated symbol are
    all hashed. With empty input, the model knows only the unknown token and assigns every text probability 1.
    """
    texts = select_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    vocab = _build_vocabulary(counts, train_tokens, config)

    network = LogBilinear.untrained(
        vocab.masses / vocab.masses.sum(), config.context, config.width, config.seed
    )
    n_shards = train_tokens // (config.rounds * TOKENS_PER_SHARD) + 1
    shuffle_key = xxhash64("doc_id", "text", lit(config.seed))
    for round_index in range(config.rounds):
        round_texts = texts.where(
            pmod(xxhash64("doc_id"), config.rounds) == round_index
        ).select(shuffle_key.alias("lot"), "text")
        sharded = round_texts.repartitionById(
            n_shards, pmod("lot", n_shards).cast("int")
        ).sortWithinPartitions("lot")
        network = _train_round(
            sharded.select("text"), n_shards, vocab, network, [config.seed, round_index]
        )
    return LanguageModel(counts, train_tokens, vocab_size, vocab, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

    `score` comes from the model, and `perplexity` is derived from it. `base_score` is a smoothed unigram baseline. A
    null or empty text counts as a single end token, long texts are not truncated, and identical texts get the same
    score up to rounding. Other columns are ignored, and empty input gives an empty result.
    """
    vocab, network = model.listing, model.network
    # The same task assigns row ids and materializes the rows, so a retry cannot produce inconsistent ids.
    partial_scores = materialize(
        select_texts(docs)
        .mapInArrow(
            lambda batches: _compute_partial_scores(batches, vocab, network),
            "doc_id bigint, n_tokens bigint, per_mass double, masses double, unlisted array<bigint>",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    # The tasks scored all unlisted tokens as unknown. Correct the scores of those seen in training using their counts.
    unlisted = partial_scores.select("row", explode("unlisted").alias("token"))
    corrections = (
        skew_safe_join(unlisted, model.counts.hint("merge"), ["token"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
        )
    )
    log_masses = col("masses") + coalesce("gain", lit(0.0))
    total_mass = model.train_tokens + SMOOTHING * (model.vocabulary + 1)
    return (
        partial_scores.withColumn("unlisted", size("unlisted"))
        .join(corrections, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - unlisted + coalesce(n_found, 0) AS n_known"),
            (log_masses - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
            (log_masses + col("per_mass")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the offsets that delimit each text."""
    words = split_words(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_chunks(batches, 16 * CHUNK_BYTES):
        tokens = np.sort(
            np.concatenate(
                [_tokenize(chunk["text"])[0] for chunk in iter_chunks([block])]
            )
        )
        bounds = find_run_bounds(tokens)
        yield pa.record_batch({"token": tokens[bounds[:-1]], "count": np.diff(bounds)})


def _build_vocabulary(
    counts: DataFrame, train_tokens: int, config: ModelConfig
) -> Vocabulary:
    """Collect the most frequent tokens, down to the lowest count whose tokens all fit within the size limit."""
    capacity = max(config.listed_tokens, config.symbols)
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("tokens"))
        .orderBy(desc("count"))
        .limit(capacity)
        .toPandas()
    )
    included_counts = histogram["count"][histogram["tokens"].cumsum() <= capacity]
    top_tokens = counts.where(
        col("count") >= min(included_counts, default=math.inf)
    ).toArrow()
    tokens, frequencies = map(
        np.array,
        top_tokens.sort_by([("count", "descending"), ("token", "ascending")]).columns,
    )
    # Tokens tied at this cutoff are also excluded together, so the symbols do not depend on the capacity.
    max_hashed_count = max(
        int(frequencies[config.symbols]) if len(frequencies) > config.symbols else 0,
        MIN_SYMBOL_COUNT - 1,
    )
    dedicated_counts = frequencies[frequencies > max_hashed_count]

    n_buckets = min(
        (train_tokens - int(dedicated_counts.sum())) // TOKENS_PER_HASHED_SYMBOL + 1,
        config.hashed_symbols,
    )
    rare_tokens = counts.where(col("count") <= max_hashed_count)
    buckets, sums = (
        rare_tokens.groupBy(pmod("token", n_buckets))
        .agg(F.sum(col("count") + SMOOTHING))
        .toArrow()
        .columns
    )
    bucket_masses = np.bincount(
        buckets.to_numpy(), sums.to_numpy(), minlength=n_buckets
    )
    return Vocabulary(
        tokens,
        frequencies,
        len(dedicated_counts),
        np.concatenate([dedicated_counts, bucket_masses]) + SMOOTHING,
    )


def _build_contexts(
    symbols: np.ndarray, bounds: np.ndarray, length: int, end_symbol: int
) -> np.ndarray:
    """Return the `length` symbols preceding each symbol, nearest first. Texts are left-padded with the end symbol."""
    positions = segment_positions(np.diff(bounds))
    lags = range(1, length + 1)
    return np.column_stack(
        [np.where(positions >= lag, np.roll(symbols, lag), end_symbol) for lag in lags]
    )


def _generate_examples(
    batches: Iterable[pa.RecordBatch], vocab: Vocabulary, context: int
) -> Iterator[np.ndarray]:
    """Yield rows of context symbols and their target, in blocks that do not depend on input batch boundaries."""
    index = pd.Index(vocab.tokens[: vocab.own])
    end_symbol = vocab.end_symbol()
    buffer = np.empty((0, context + 1), np.int64)
    for chunk in iter_chunks(batches):
        tokens, bounds = _tokenize(chunk["text"])
        symbols = vocab.symbols(tokens, index.get_indexer(tokens))
        buffer = np.vstack(
            [
                buffer,
                np.column_stack(
                    [_build_contexts(symbols, bounds, context, end_symbol), symbols]
                ),
            ]
        )
        while len(buffer) >= SHUFFLE_BUFFER_TOKENS:
            examples, buffer = np.split(buffer, [SHUFFLE_BUFFER_TOKENS])
            yield examples
    yield buffer


def _train_round(
    texts: DataFrame,
    n_shards: int,
    vocab: Vocabulary,
    network: LogBilinear,
    seed: list[int],
) -> LogBilinear:
    """Train a copy of the network on each shard and return their average, weighted by token count."""
    n_parameters = len(network.parameters)
    weight_per_token = FIXED_POINT_SCALE / (n_shards * TOKENS_PER_SHARD)

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(network, parameters=network.parameters.astype(np.float32))
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        n_examples = 0
        noise_table = replica.choices.noise_table()
        for examples in _generate_examples(batches, vocab, replica.context):
            replica.learn(examples[:, :-1].copy(), examples[:, -1], noise_table, rng)
            n_examples += len(examples)
        if n_examples:
            starts = np.arange(0, n_parameters, PARAMETERS_PER_ROW)
            weight = math.ceil(n_examples * weight_per_token)
            deltas = [
                row.tobytes()
                for row in np.split(
                    _to_bfloat16(replica.parameters - network.parameters), starts[1:]
                )
            ]
            yield pa.record_batch(
                {
                    "start": starts,
                    "weight": np.full(len(starts), weight),
                    "steps": deltas,
                }
            )

    updates = texts.mapInArrow(
        train_shard, "start bigint, weight bigint, steps binary"
    ).repartition("start")
    means = (
        updates.mapInArrow(_average_updates, "start bigint, steps array<float>")
        .toArrow()
        .sort_by("start")
    )
    if not means.num_rows:
        return network
    return replace(
        network,
        parameters=network.parameters
        + means["steps"].combine_chunks().flatten().to_numpy(),
    )


def _to_bfloat16(steps: np.ndarray) -> np.ndarray:
    """Round floats to their upper 16 bits (bfloat16). The rounding error is far below the noise in an update."""
    return ((steps.view(np.uint32) + 0x8000) >> 16).astype("<u2")


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the weighted mean of the bfloat16 updates per `start` offset. Integer sums make it order-independent."""
    sums, weights = {}, Counter()
    for batch in batches:
        for start, weight, encoded in zip(*batch.to_pydict().values(), strict=True):
            deltas = (np.frombuffer(encoded, "<u2").astype(np.uint32) << 16).view(
                np.float32
            )
            sums[start] = sums.get(start, 0) + (deltas * np.float64(weight)).astype(
                np.int64
            )
            weights[start] += weight
    means = pa.array(
        [total / weights[start] for start, total in sums.items()],
        pa.list_(pa.float64()),
    )
    yield pa.record_batch(
        {
            "start": pa.array(list(sums), pa.int64()),
            "steps": means.cast(pa.list_(pa.float32())),
        }
    )


def _compute_partial_scores(
    batches: Iterable[pa.RecordBatch], vocab: Vocabulary, network: LogBilinear
) -> Iterator[pa.RecordBatch]:
    """Per text, sum the log10 of smoothed token counts (`masses`) and of symbol probability per count (`per_mass`)."""
    index = pd.Index(vocab.tokens)
    token_log_masses = np.log10(np.append(vocab.counts, 0) + SMOOTHING)
    end_symbol = vocab.end_symbol()
    symbol_log_masses = np.log10(vocab.masses)
    for chunk in iter_chunks(batches):
        tokens, bounds = _tokenize(chunk["text"])
        ranks = index.get_indexer(tokens)
        symbols = vocab.symbols(tokens, ranks)
        unlisted = np.flatnonzero(ranks < 0)
        log_probs = network.log_probabilities(
            _build_contexts(symbols, bounds, network.context, end_symbol), symbols
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(bounds),
                "per_mass": segment_sums(
                    log_probs / math.log(10) - symbol_log_masses[symbols], bounds
                ),
                "masses": segment_sums(token_log_masses[ranks], bounds),
                "unlisted": to_list_array(
                    np.searchsorted(unlisted, bounds), tokens[unlisted]
                ),
            }
        )
