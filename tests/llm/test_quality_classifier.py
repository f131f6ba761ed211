"""Tests that the factorisation machine matches its definition and learns quality from structure, words and metadata."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import quality_classifier
from tallyhall.llm.quality_classifier import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    fit_machine,
    score_quality,
    train_quality_model,
)
from tallyhall.llm.words import split_words
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    prose,
    collect_records,
    reference_split_words,
)
from tests.support import make_df

SPARSE_ROWS = SparseRows(
    np.array([0, 4, 4, 7]),
    np.array([0, 2, 3, 5, 1, 2, 4]),
    np.array([1, -2, 0.5, 1, 3, 1, -1.0]),
)


def make_random_fm_model() -> FactorisationMachine:
    rng = np.random.default_rng(0)
    return FactorisationMachine(
        *(rng.normal(0, 0.3, shape) for shape in (1, 6, (3, 6)))
    )


def text_of(doc_id: int) -> str:
    """Generate the text for a document ID, deliberately corrupting three in every ten documents."""
    words = generate_words(doc_id, 60 + doc_id % 90)
    corrupted = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 30)]
    return corrupted[doc_id % 10] if doc_id % 10 < 3 else " ".join(words)


def reference_features(text: str, metadata: int) -> dict[int, float]:
    words = reference_split_words(text)
    encoded = text.encode()
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    n_words = len(words) or 1
    n_bytes = len(encoded) or 1
    statistics = [
        math.log1p(len(words)) / 12,
        len(words) / n_bytes,
        *(
            math.sqrt(sum(byte in byte_class for byte in encoded) / n_bytes)
            for byte_class in quality_classifier.BYTE_CLASSES
        ),
        (len(words) - len(set(words))) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        sum(first == second for first, second in pairwise(words)) / n_words,
    ]
    buckets = Counter()
    for word, count in Counter(words).items():
        buckets[int(split_words(pa.array([word])).hashes()[0]) >> 48] += count
    features = {
        bucket: math.sqrt(count / n_words) for bucket, count in buckets.items()
    } | {2**16 + metadata: 1.0}
    for index, value in enumerate(statistics):
        offset = quality_classifier.STATISTICS_OFFSET + 17 * index
        features |= {offset: value, offset + 1 + min(int(16 * value), 15): 1.0}
    return features


def test_extracted_features_match_reference():
    texts = [
        *(text[:9000] for text in EDGE_CASE_TEXTS[1:]),
        *map(text_of, range(5)),
        "So so SO 12, so so.\nSo so",
    ]
    rows = quality_classifier._extract_features(
        pa.record_batch({"text": texts, "metadata": [[n] for n in range(len(texts))]})
    )
    for index, text in enumerate(texts):
        row = rows.take(np.array([index]))
        actual = dict(zip(row.features.tolist(), row.values.tolist(), strict=True))
        assert actual == pytest.approx(reference_features(text, index))


def test_linear_time_forward_pass_matches_pairwise_sum():
    model = make_random_fm_model()
    vectors = model.factors.T
    for index, probability in enumerate(model.forward(SPARSE_ROWS)[0]):
        row = SPARSE_ROWS.take(np.array([index]))
        entries = list(zip(row.features, row.values, strict=True))
        interactions = sum(
            vectors[i] @ vectors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        logit = (
            model.bias[0] + sum(model.weights[i] * x for i, x in entries) + interactions
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences():
    model = make_random_fm_model()
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.forward(SPARSE_ROWS)[0])).mean()

    for parameter, gradient in zip(
        vars(model).values(), model.gradients(SPARSE_ROWS, labels), strict=True
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_feature_interactions_learn_xor():
    xor_rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32)
    )
    labels = np.array([0, 1, 1, 0])
    assert fit_machine(xor_rows, labels, TrainingConfig(), width=4).forward(xor_rows)[
        0
    ] == pytest.approx(labels, abs=0.1)


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark):
    docs = documents(
        spark, [*((doc_id, text_of(doc_id)) for doc_id in range(500)), *EDGE_CASE_ROWS]
    )
    labels = [(doc_id, int(doc_id % 10 >= 3), 0) for doc_id in range(300)]
    labels += [
        (9000, 0, 0),
        (9006, 1, 0),
        (9100, 1, 0),
        (9003, None, 0),
        (None, 1, 0),
        (7, 1, 0),
    ]
    model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    scored = collect_records(score_quality(docs, model))
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert [scores[doc_id] > 0.5 for doc_id in range(300, 500)] == [
        doc_id % 10 >= 3 for doc_id in range(300, 500)
    ]
    assert Counter(row["doc_id"] for row in scored) == Counter(
        [*range(500), *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert scores[9000] == scores[9001]


def test_training_uses_metadata_and_respects_sample_limits(spark, monkeypatch):
    docs = documents(
        spark,
        [(doc_id, prose(0), "en", [None, "shop"][doc_id % 2]) for doc_id in range(400)],
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2, 0) for doc_id in range(2, 4000)]
    )
    sample_sizes = []

    def spy_fit_machine(rows, *args):
        sample_sizes.append((len(rows.bounds) - 1, len(rows.values)))
        return fit_machine(rows, *args)

    monkeypatch.setattr(quality_classifier, "fit_machine", spy_fit_machine)
    train_quality_model(
        docs, labels, training=TrainingConfig(rank=1, max_values=10_000)
    )
    model = train_quality_model(
        docs, labels, ["source"], TrainingConfig(rank=2, max_examples=60)
    )
    duplicate_id_docs = documents(spark, [(7, prose(i % 50)) for i in range(400)])
    train_quality_model(duplicate_id_docs, labels, training=TrainingConfig(rank=1))
    assert sample_sizes[0][1] == pytest.approx(10_000, rel=0.3)
    assert [n_examples for n_examples, _ in sample_sizes[1:]] == [60, 1]
    scored = collect_by_doc_id(score_quality(docs, model, ["source"]))
    assert scored[0]["score"] < 0.1 < 0.9 < scored[1]["score"]
