"""Test that probabilities are normalized, counts are exact, and training learns word order."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import language_model, log_bilinear
from tallyhall.llm.language_model import ModelConfig, score_texts, train_language_model
from tallyhall.llm.log_bilinear import LogBilinear
from tallyhall.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    collect_records,
    reference_split_words,
)
from tests.support import spark_conf

# Small enough that many tokens share a symbol and most token counts must be looked up with a join.
MODEL_SHAPE = ModelConfig(symbols=64, hashed_symbols=16, listed_tokens=100, rounds=2)


def generate_sequential_text(seed: int) -> str:
    """Generate text that cycles through a 30-word vocabulary in order, with occasional random jumps."""
    rng = random.Random(seed)
    word_index = seed
    words = []
    for _ in range(1500):
        word_index = (
            word_index + (1 if rng.random() < 0.95 else rng.randrange(30))
        ) % 30
        words.append(f"{rng.choice('wW')}{word_index}")
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str | None]:
    return [*reference_split_words(text), None]


TRAINING_ROWS = [
    *((doc_id, generate_sequential_text(doc_id)) for doc_id in range(300)),
    *EDGE_CASE_ROWS,
]
SCORING_ROWS = [
    *EDGE_CASE_ROWS,
    (1, "W1 w2 unheard unheard of baba"),
    (2, generate_sequential_text(-1)),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS), MODEL_SHAPE)


def make_zipf_model() -> LogBilinear:
    unigram = 1 / np.arange(1, 301)
    return LogBilinear.untrained(unigram / unigram.sum(), context=2, width=6, seed=0)


def test_probabilities_sum_to_one_for_any_context():
    network = make_zipf_model()
    rng = np.random.default_rng(1)
    network.parameters[:] = rng.normal(0, 0.7, len(network.parameters))
    contexts = np.repeat(rng.integers(300, size=(40, 2)), 300, axis=0)
    probabilities = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(300), 40))
    ).reshape(40, 300)
    assert probabilities.sum(axis=1) == pytest.approx(np.ones(40), abs=1e-4)
    assert probabilities.std(axis=0).max() > 0.01


def test_training_does_not_diverge_on_repeated_rare_word():
    network = make_zipf_model()
    symbols = np.full(200_000, 299)
    contexts = np.column_stack([symbols, symbols])
    network.learn(
        contexts, symbols, network.choices.noise_table(), np.random.default_rng(0)
    )
    assert np.isfinite(network.parameters).all()
    assert network.log_probabilities(contexts[:1], symbols[:1])[0] > -1


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (model.train_tokens, model.vocabulary) == (counts.total(), len(counts))

    scored_rows = collect_records(score_texts(documents(spark, SCORING_ROWS), model))
    assert len(scored_rows) == len(SCORING_ROWS)
    rows_by_key = {(row["doc_id"], row["n_tokens"]): row for row in scored_rows}
    for doc_id, tokens in (
        (doc_id, reference_tokenize(text)) for doc_id, text in SCORING_ROWS
    ):
        row = rows_by_key[doc_id, len(tokens)]
        assert row["n_known"] == sum(token in counts for token in tokens)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )


def test_model_with_zeroed_parameters_matches_base_model(spark, model):
    zeroed_model = replace(
        model,
        network=replace(
            model.network, parameters=np.zeros_like(model.network.parameters)
        ),
    )
    # Correct for the unknown token's mass, which is counted once per hashed symbol but only once in the base model.
    unknown_correction = math.log10(
        1
        + 0.5
        * (MODEL_SHAPE.hashed_symbols - 1)
        / (model.train_tokens + 0.5 * (model.vocabulary + 1))
    )
    for row in collect_records(
        score_texts(documents(spark, SCORING_ROWS), zeroed_model)
    ):
        assert row["score"] == pytest.approx(
            row["base_score"] - row["n_tokens"] * unknown_correction, rel=1e-5
        )


def test_scores_match_per_token_reference(spark, model):
    def hash_token(token: str | None) -> int:
        return (
            int(split_words(pa.array([token])).hashes().view(np.int64)[0])
            if token
            else 0
        )

    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    dedicated_tokens = model.listing.tokens[: model.listing.own].tolist()
    hierarchy = model.network.choices
    input_embeddings, position_weights, output_embeddings = (
        table[:, :-1].astype(float) for table in model.network.tables()
    )

    def to_symbol(token: str | None) -> int:
        return (
            dedicated_tokens.index(token_hash)
            if (token_hash := hash_token(token)) in dedicated_tokens
            else len(dedicated_tokens) + token_hash % MODEL_SHAPE.hashed_symbols
        )

    symbol_masses = np.array(
        [0.0] * len(dedicated_tokens) + [0.5] * MODEL_SHAPE.hashed_symbols
    )
    np.add.at(
        symbol_masses,
        list(map(to_symbol, counts)),
        np.array(list(counts.values())) + 0.5,
    )

    def compute_probability(token: str | None, context: list) -> float:
        predicted = np.append(
            np.concatenate(
                [
                    input_embeddings[to_symbol(context_token)]
                    for context_token in context[::-1]
                ]
            )
            @ position_weights,
            1,
        )
        odds = np.exp(output_embeddings @ predicted)
        token_class = hierarchy.class_of[to_symbol(token)]
        class_weights = odds[: hierarchy.classes] * np.bincount(
            hierarchy.class_of, symbol_masses
        )
        in_class_weights = (
            odds[hierarchy.classes :]
            * symbol_masses
            * (hierarchy.class_of == token_class)
        )
        symbol_probability = (
            class_weights[token_class]
            / class_weights.sum()
            * in_class_weights[to_symbol(token)]
            / in_class_weights.sum()
        )
        return (
            symbol_probability * (counts[token] + 0.5) / symbol_masses[to_symbol(token)]
        )

    texts = [
        None,
        SCORING_ROWS[-2][1],
        EDGE_CASE_ROWS[-2][1],
        generate_sequential_text(-1)[:400],
    ]
    scored_by_id = collect_by_doc_id(
        score_texts(documents(spark, list(enumerate(texts))), model)
    )
    for doc_id, padded_tokens in enumerate(
        [None] * 3 + reference_tokenize(text) for text in texts
    ):
        expected = sum(
            math.log10(compute_probability(padded_tokens[i], padded_tokens[i - 3 : i]))
            for i in range(3, len(padded_tokens))
        )
        assert scored_by_id[doc_id]["score"] == pytest.approx(expected, rel=1e-4)


def test_gradient_matches_finite_differences(monkeypatch):
    rng, gradients = np.random.default_rng(2), []
    network = replace(
        make_zipf_model(),
        parameters=rng.normal(0, 0.5, len(make_zipf_model().parameters)),
    )
    contexts = rng.integers(5, size=(9, 2))
    output_indices = network._with_noise(
        rng.integers(300, size=9), network.choices.noise_table(), rng
    )

    def compute_objective() -> float:
        vectors = network.tables()[2][output_indices][:, :, :-1]
        predicted = network._predict(contexts)[1]
        log_odds = (vectors * predicted).sum(axis=2) - math.log(
            log_bilinear.NOISE_SAMPLES
        )
        return (
            -np.logaddexp(0, -log_odds[:2]).sum() - np.logaddexp(0, log_odds[2:]).sum()
        )

    monkeypatch.setattr(
        log_bilinear, "_ascend", lambda *args: gradients.append(args[:3])
    )
    network._step(contexts, output_indices)
    assert len(gradients) == 3
    for table, row_indices, gradient in gradients:
        for (i, column), expected in np.ndenumerate(gradient):
            baseline = compute_objective()
            table[row_indices[i], column] += 1e-7
            assert (compute_objective() - baseline) / 1e-7 == pytest.approx(
                expected, abs=1e-3
            )


def test_model_is_independent_of_partitioning_and_batch_size(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 20_000)
    docs_df = documents(spark, TRAINING_ROWS[240:])
    models = []
    scores = []
    for num_partitions in (1, 3, 8):
        with spark_conf(
            spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(3 * num_partitions)},
        ):
            models.append(
                train_language_model(docs_df.repartition(num_partitions), MODEL_SHAPE)
            )
            scores.append(
                sorted(
                    row["score"]
                    for row in collect_records(score_texts(docs_df, models[-1]))
                )
            )
    assert all(
        np.array_equal(model.network.parameters, models[0].network.parameters)
        for model in models
    )
    assert all(
        run_scores == pytest.approx(scores[0], rel=1e-6) for run_scores in scores
    )


def test_hashed_tokens_work_as_both_targets_and_context(spark):
    docs_df = documents(spark, TRAINING_ROWS[:150])
    model = train_language_model(docs_df, ModelConfig(symbols=2, rounds=1))
    scored_by_id = collect_by_doc_id(
        score_texts(documents(spark, [(1, generate_sequential_text(-2))]), model)
    )
    assert model.listing.own <= 2 and scored_by_id[1]["perplexity"] < 4


@pytest.mark.parametrize(("symbols", "own"), [(2, 1), (3, 3)])
def test_tokens_tied_at_vocabulary_cutoff_are_all_hashed(spark, symbols, own):
    docs_df = documents(spark, [(1, "a " * 9 + "b c " * 6 + "d " * 5)])
    assert (
        train_language_model(
            docs_df, ModelConfig(symbols=symbols, rounds=1)
        ).listing.own
        == own
    )


def test_held_out_text_has_lower_perplexity_in_order_than_shuffled(spark, model):
    words = generate_sequential_text(-2).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored_by_id = collect_by_doc_id(score_texts(documents(spark, rows), model))
    assert scored_by_id[1]["base_score"] == pytest.approx(scored_by_id[2]["base_score"])
    assert scored_by_id[1]["perplexity"] < 4 < 30 < scored_by_id[2]["perplexity"]
