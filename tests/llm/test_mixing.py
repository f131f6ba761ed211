"""Tests that source mixing uses Poisson resampling, matches the target weights and is reproducible."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from tallyhall.llm.mixing import mix_sources, poisson_quantiles, compute_source_rates
from tests.llm.support import EDGE_CASE_ROWS, documents, collect_records
from tests.support import make_df, collect_sorted_rows, spark_conf

SOURCES = ["web"] * 3600 + ["books"] * 400 + [None] * 100


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(doc_id, "nine byte", "en", source) for doc_id, source in enumerate(SOURCES)],
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1.0, 17.5, 5000.0])
def test_poisson_quantiles_invert_cdf(mean):
    probabilities = np.linspace(0.0005, 0.9995, 500)
    cdf = list(
        accumulate(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(6000)
        )
    )
    actual = poisson_quantiles(
        pd.Series(probabilities), pd.Series(np.full(len(probabilities), mean))
    )
    assert actual.tolist() == np.searchsorted(cdf, probabilities, side="right").tolist()


def test_default_weight_is_proportional_to_sqrt_of_source_size(docs):
    assert collect_sorted_rows(
        compute_source_rates(docs), "source", "size", "weight", "rate"
    ) == [
        ("books", 4000, pytest.approx(2 / 9), pytest.approx(2 / 9 * 41 / 4)),
        ("web", 36000, pytest.approx(6 / 9), pytest.approx(6 / 9 * 41 / 36)),
        (None, 1000, pytest.approx(1 / 9), pytest.approx(41 / 9)),
    ]


def test_mixture_matches_weights_and_is_independent_of_partitioning(spark, docs):
    rates = compute_source_rates(docs, {"web": 1, "books": 1, "absent": 5}, epochs=2)
    mixture = collect_records(
        mix_sources(docs, rates).select("doc_id", "source", "copy", "shuffle_key")
    )
    assert len(mixture) == pytest.approx(8200, rel=0.04)
    for sample in (mixture[:1500], mixture[-1500:]):
        assert Counter(row["source"] for row in sample) == pytest.approx(
            {"web": 750, "books": 750}, rel=0.1
        )
    copy_counts = np.bincount([row["doc_id"] for row in mixture])[:3600]
    assert copy_counts.var() == pytest.approx(copy_counts.mean(), rel=0.1)
    assert mixture == sorted(mixture, key=lambda row: row["shuffle_key"])

    with spark_conf(spark, {"spark.sql.shuffle.partitions": "7"}):
        repartitioned = collect_records(
            mix_sources(docs.repartition(5), rates, labelled=False)
        )
    assert [row["doc_id"] for row in repartitioned] == [
        row["doc_id"] for row in mixture
    ]
    assert list(repartitioned[0]) == docs.columns
    assert (
        collect_records(mix_sources(docs, rates, seed=1).select(*mixture[0])) != mixture
    )


def test_upsamples_edge_case_rows_at_high_rate(spark):
    docs = documents(spark, EDGE_CASE_ROWS).where(
        "doc_id IS NULL OR doc_id NOT IN (9005, 9006)"
    )
    mixture = collect_records(
        mix_sources(docs, compute_source_rates(docs, epochs=1000))
    )
    copy_counts = Counter((row["doc_id"], row["text"]) for row in mixture)
    input_counts = Counter(
        (row["doc_id"], row["text"]) for row in collect_records(docs)
    )
    assert copy_counts == pytest.approx(
        {row: 1000 * count for row, count in input_counts.items()}, rel=0.15
    )
    assert sorted(row["copy"] for row in mixture if row["doc_id"] == 9000) == list(
        range(copy_counts[9000, None])
    )
    assert {row["rate"] for row in mixture} == {"extra"}


def test_copy_counts_match_inverse_cdf_of_row_hash(spark):
    rows = [*EDGE_CASE_ROWS, *((n, f"text {n}", "en", str(n % 3)) for n in range(300))]
    docs = documents(spark, rows)
    rates = {None: 4.0, "0": 0.4, "1": 2.5}
    expected = Counter()
    for row in collect_records(
        docs.selectExpr(
            "doc_id",
            "text",
            "source",
            "xxhash64(0, doc_id, coalesce(text, '')) AS hash",
        )
    ):
        probability, rate, copies = (
            row["hash"] / 2**64 + 0.5,
            rates.get(row["source"], 0.0),
            0,
        )
        while (
            probability := probability
            - math.exp(-rate) * rate**copies / math.factorial(copies)
        ) >= 0:
            copies += 1
        expected.update((row["doc_id"], row["text"], copy) for copy in range(copies))
    mixture = collect_records(
        mix_sources(
            docs, make_df(spark, "source string, rate double", list(rates.items()))
        )
    )
    assert (
        Counter((row["doc_id"], row["text"], row["copy"]) for row in mixture)
        == expected
    )
    assert max(len(row["text"] or "") for row in mixture) > 200_000


def test_empty_weights_return_no_rows_and_negative_weight_raises(docs):
    assert mix_sources(docs, compute_source_rates(docs, {})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs, {"web": -1})
