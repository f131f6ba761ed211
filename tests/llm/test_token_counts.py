"""Tests that statistics from the token length histogram match tokenising each text individually."""

import math
import os
from fractions import Fraction
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhall.llm import token_counts
from tallyhall.llm.queries import VOCABULARY_FILE
from tallyhall.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    read_ranks,
    compute_truncated_totals,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, collect_records
from tests.support import collect_sorted_rows

WHITESPACE_TEXTS = [
    "it's  \n\n 12  <|endoftext|>\t",
    "  a \x1c b\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}c  \n d\n",
    "a" + " " * 30,
]
CORPUS_ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate([*WHITESPACE_TEXTS, *(prose(i % 30, i % 30) for i in range(86))]),
]


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ranks(vocabularies):
    return read_ranks(str(vocabularies / VOCABULARY_FILE))


@pytest.fixture(scope="module")
def lengths(vocabularies):
    """Return sorted reference token counts, computed by an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        str((vocabularies / VOCABULARY_FILE).with_suffix(".json"))
    )
    tokenizer.encode_special_tokens = True
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in CORPUS_ROWS
    )


@pytest.fixture(scope="module")
def profile(spark, ranks):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 1)
        return compute_length_profile(
            compute_length_histogram(documents(spark, CORPUS_ROWS), ranks)
        )


def test_profile_has_correct_suffix_sums_for_each_length(profile, lengths):
    assert sorted(collect_records(profile), key=lambda row: row["n_tokens"]) == [
        {
            "n_tokens": limit,
            "documents": lengths.count(limit),
            "longer_documents": sum(length > limit for length in lengths),
            "total_documents": 100,
            "total_tokens": sum(lengths),
            "quantile": sum(length <= limit for length in lengths) / 100,
            "truncated_tokens": sum(min(length, limit) for length in lengths),
        }
        for limit in sorted(set(lengths))
    ]


def test_truncated_totals_match_reference_for_any_context_limit(profile, lengths):
    limits = [*range(150), 2048, 10**6]
    expected = [
        (limit, sum(min(length, limit) for length in lengths)) for limit in limits
    ]
    assert collect_sorted_rows(compute_truncated_totals(profile, limits)) == expected


def test_quantiles_are_exact(profile, lengths):
    probabilities = [Fraction(step, 200) for step in range(201)]
    expected = {
        float(p): lengths[max(math.ceil(p * 100) - 1, 0)] for p in probabilities
    }
    assert (
        dict(collect_sorted_rows(compute_length_quantiles(profile, list(expected))))
        == expected
    )


def test_handles_very_long_whitespace_run(spark, ranks):
    histogram = compute_length_histogram(
        documents(spark, [(1, " " * 1_200_000 + "a")]), ranks
    )
    assert collect_sorted_rows(histogram) == [(1_200_000, 1)]
