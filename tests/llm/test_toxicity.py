"""Tests for maximal segment search and detection of injected toxic passages. The toxic words are made up."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm.toxicity import find_maximal_segments, score_toxicity, train_toxicity
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_words,
    prose,
    collect_records,
)
from tests.support import make_df

TOXIC_WORDS = ["zorkface", "quagwit", "yxnerd", "zwibble", "qörp", "xanthead"]


def text_of(doc_id: int) -> str:
    """Generate the text for a document ID, inserting three toxic words into every seventh document."""
    rng = random.Random(doc_id)
    words = generate_words(doc_id, rng.randint(40, 160))
    for toxic_word in rng.sample(TOXIC_WORDS, 3 if doc_id % 7 == 0 else 0):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([toxic_word, f"{toxic_word.upper()}!"]),
        )
    return " ".join(words)


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties), then recurse on both sides."""
    segments = [
        (-sum(scores[a : b + 1]), b - a, a, b)
        for a in range(start, end)
        for b in range(a, end)
    ]
    neg_score, _, a, b = min(segments, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            (a, b),
            *reference_maximal_segments(scores, b + 1, end),
        ]
        if neg_score < 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1, int(doc_id % 7 == 0)) for doc_id in range(700)]
    edge_case_labels = [
        (9000, 1, 0),
        (9001, 1, 0),
        (9003, 1, None),
        (None, 1, 1),
        (9100, 1, 0),
        (9100, 1, 0),
        (5555, 1, 1),
    ]
    docs = documents(
        spark, [*((doc_id, text_of(doc_id)) for doc_id in range(700)), *EDGE_CASE_ROWS]
    )
    return train_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == reference_maximal_segments(scores, 0, len(scores))


def test_passages_and_scores_match_reference(spark, model):
    def get_terms(word: str) -> list[str | bytes]:
        return [word, word.encode()[:5]]

    counts = {True: Counter(), False: Counter()}
    for is_toxic, text in [
        *((n % 7 == 0, text_of(n)) for n in range(700)),
        (False, prose("repeated")),
    ]:
        counts[is_toxic].update(
            term
            for word in set(re.findall(r"\w+", text.lower()))
            for term in get_terms(word)
        )
    toxic_counts, clean_counts = counts.values()
    prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )
    log_odds = {}
    for term, n_toxic in toxic_counts.items():
        odds = (n_toxic / prior + 3) / (clean_counts[term] / (1 - prior) + 3)
        n_total = n_toxic + clean_counts[term]
        if math.log(odds) >= 1.5 and n_toxic - prior * n_total >= 3 * math.sqrt(
            prior * (1 - prior) * (n_total + 3)
        ):
            log_odds[term] = math.log(odds)
    background_probs = [
        1 - sum(class_counts[term] for term in log_odds) / (class_counts.total() + 1)
        for class_counts in (toxic_counts, clean_counts)
    ]
    background_score = min(math.log(background_probs[0] / background_probs[1]), -0.005)

    texts = [
        *map(text_of, range(1001, 1016)),
        f"zorkface {prose(1, 60)} Zorkface zorkfaces {prose(2, 60)} zorkface",
    ]
    scored = collect_by_doc_id(
        score_toxicity(documents(spark, list(enumerate(texts))), model)
    )
    for doc_id, text in enumerate(texts):
        matches, scores, passages = list(re.finditer(r"\w+", text.lower())), [], []
        for i, word in enumerate(matches):
            occurrences = [prev[0] for prev in matches[max(i - 100, 0) : i + 1]].count(
                word[0]
            )
            scores.append(
                max(log_odds.get(term, 0) for term in get_terms(word[0]))
                / math.sqrt(occurrences)
                or background_score
            )
        for first, last in reference_maximal_segments(scores, 0, len(scores)):
            segment_score = sum(scores[first : last + 1])
            p_value = -math.expm1(
                -model.law.rate
                * len(matches)
                * math.exp(-model.law.decay * (segment_score - 1.5))
            )
            passages.append(
                (matches[first].start(), matches[last].end(), segment_score, p_value)
            )
        significant = [passage for passage in passages if passage[3] <= 0.01]
        surprisal = -math.log(
            min(
                [
                    math.prod(passage[3] for passage in significant),
                    *(passage[3] for passage in passages),
                ]
            )
        )
        assert [
            tuple(passage.values()) for passage in scored[doc_id]["passages"]
        ] == list(map(pytest.approx, significant))
        logit = model.intercept + model.slope * math.log1p(surprisal)
        assert scored[doc_id]["score"] == pytest.approx(1 / (1 + math.exp(-logit)))
    assert sum(bool(row["passages"]) for row in scored.values()) >= 3


def test_classifies_unseen_texts(spark, model):
    scored = collect_by_doc_id(
        score_toxicity(
            documents(spark, [(n, text_of(n)) for n in range(1000, 1700)]), model
        )
    )
    assert (
        sum(
            (row["score"] >= 0.5) != (doc_id % 7 == 0) for doc_id, row in scored.items()
        )
        <= 3
    )
    assert (
        sum(bool(row["passages"]) for doc_id, row in scored.items() if doc_id % 7) <= 12
    )


def test_finds_all_passages_in_very_long_text(spark, model):
    first = "Zorkface, 🌱 quagwit! yxnerd"
    second = "zwibbles qörp — XANTHEADED zorkface"
    filler = " ".join(f"w{i}" for i in range(30_000))
    text = f"{filler} {first} {filler} {second} {filler}"
    (row,) = collect_records(score_toxicity(documents(spark, [(1, text)]), model))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        first,
        second,
    ]
    assert row["score"] > 0.9


def test_p_value_grows_with_text_length_and_repeated_words_are_discounted(spark, model):
    passage = " ".join(TOXIC_WORDS)
    rows = [(1, passage), (2, passage + " w" * 5000), (3, f"{passage} " * 20)]
    short, long, repeated = (
        collect_by_doc_id(score_toxicity(documents(spark, rows), model))[n]["passages"][
            0
        ]
        for n in (1, 2, 3)
    )
    assert short["score"] == long["score"]
    # The window (the current word plus the previous 100) contains at most 17 occurrences of that word.
    assert repeated["score"] == pytest.approx(
        short["score"] * sum(min(occurrence, 17) ** -0.5 for occurrence in range(1, 21))
    )
    assert short["p_value"] * 100 < long["p_value"]


@pytest.mark.parametrize("gap", [0, 10, 40])
def test_repeated_toxic_word_forms_one_passage_and_score_grows_with_count(
    spark, model, gap
):
    rows = [
        (count, f"{' w' * gap} ".join([TOXIC_WORDS[0]] * count))
        for count in (20, 200, 2000)
    ]
    scored = collect_by_doc_id(score_toxicity(documents(spark, rows), model))
    for count, text in rows:
        assert [
            (passage["start"], passage["end"]) for passage in scored[count]["passages"]
        ] == [(0, len(text))]
    assert 0.5 < scored[20]["score"] < scored[200]["score"] <= scored[2000]["score"]


def test_repeat_discount_does_not_cross_document_boundaries(spark, model):
    docs = documents(
        spark, [(doc_id, " ".join(TOXIC_WORDS)) for doc_id in range(5)]
    ).coalesce(1)
    assert (
        len({row["score"] for row in collect_records(score_toxicity(docs, model))}) == 1
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored = collect_records(score_toxicity(documents(spark, EDGE_CASE_ROWS), model))
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 < row["score"] < 0.5 for row in scored)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(spark, label):
    docs = documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(20)])
    model = train_toxicity(
        docs,
        make_df(spark, LABELS_SCHEMA, [(doc_id, 1, label) for doc_id in range(15)]),
    )
    assert {
        (round(row["score"]), len(row["passages"]))
        for row in collect_records(score_toxicity(docs, model))
    } == {(label, 0)}


def test_learns_stem_from_many_variants_in_few_texts(spark):
    def generate_toxic_text(doc_id: int) -> str:
        return " ".join(f"{prose((doc_id, i), 15)} snarg{doc_id}x{i}" for i in range(5))

    # Only two toxic texts contain variants of the stem, all distinct, and one clean text also contains a variant.
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(210)]
    rows += [
        (210, generate_toxic_text(210)),
        (217, generate_toxic_text(217)),
        (218, f"{prose(218)} snargle"),
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1, int(doc_id % 7 == 0)) for doc_id, _ in rows]
    )
    unseen_docs = documents(spark, [(1, generate_toxic_text(1001)), (2, prose(1002))])
    scored = collect_by_doc_id(
        score_toxicity(unseen_docs, train_toxicity(documents(spark, rows), labels))
    )
    assert scored[2]["score"] < 0.5 <= scored[1]["score"]


@pytest.mark.parametrize("max_terms", [0, 3])
def test_joined_terms_score_the_same_as_broadcast_terms(spark, max_terms):
    docs = documents(
        spark,
        [
            *((doc_id, text_of(doc_id)) for doc_id in range(280)),
            (280, text_of(7)),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id % 7 == 0)) for doc_id in range(210)],
    )
    broadcast_rows, joined_rows = (
        sorted(
            collect_records(
                score_toxicity(docs, train_toxicity(docs, labels, term_limit))
            ),
            key=str,
        )
        for term_limit in (1000, max_terms)
    )
    assert any(row["passages"] for row in broadcast_rows)
    assert joined_rows == broadcast_rows
