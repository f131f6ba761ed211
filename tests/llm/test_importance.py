"""Test weights, scores and ranks against a reference implementation, and regular sampling on skewed keys."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyhall.llm.importance import SamplingConfig, NgramConfig, resample
from tallyhall.llm.regular_sampling import build_sorted_runs, add_global_rank
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
)
from tests.support import make_df, collect_sorted_rows

TARGET_ROWS = [
    (1, "Proofs, LEMMAS and theorems; " * 9 + prose("target")),
    (2, None),
    (2, ""),
    (None, "É x_y 42"),
]
CORPUS_ROWS = [
    *((doc_id, prose(doc_id, doc_id % 50).title()) for doc_id in range(200)),
    (200, "a" * 24 + " " + "b" * 25),
]


def reference_ngram_buckets(
    text: str | None, ngram_config: NgramConfig
) -> tuple[int, list[int]]:
    normalized = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", normalized)
    ngrams = (
        words[i : i + n]
        for n in range(1, ngram_config.longest_run + 1)
        for i in range(len(words) - n + 1)
    )
    return len(words), [
        zlib.crc32(" ".join(ngram).encode()) % ngram_config.buckets for ngram in ngrams
    ]


def reference_importance_sample(
    rows: list[tuple],
    target_rows: list[tuple],
    ngram_config: NgramConfig,
    sampling_config: SamplingConfig,
) -> Counter:
    source_counts, target_counts = (
        Counter(
            b
            for _, text in corpus
            for b in reference_ngram_buckets(text, ngram_config)[1]
        )
        for corpus in (rows, target_rows)
    )
    source_total = source_counts.total() + ngram_config.buckets
    target_total = target_counts.total() + ngram_config.buckets
    scored = []
    for doc_id, text in rows:
        word_count, buckets = reference_ngram_buckets(text, ngram_config)
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        ]
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            hashlib.sha256(
                f"{sampling_config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            (
                word_count < sampling_config.min_words,
                -score,
                doc_id is None,
                (doc_id, len(buckets), weight, score),
            )
        )
    sample_size = (
        sampling_config.percent * sum(not is_short for is_short, *_ in scored) // 100
    )
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, (*_, row) in enumerate(sorted(scored), start=1)
    )


@pytest.mark.parametrize(
    ("target", "features", "draw"),
    [
        (TARGET_ROWS, NgramConfig(), SamplingConfig()),
        ([], NgramConfig(3, 97), SamplingConfig(100, 0, seed=1)),
    ],
)
def test_resample_matches_reference(spark, target, features, draw):
    resampled_df = resample(
        documents(spark, CORPUS_ROWS + EDGE_CASE_ROWS),
        make_df(spark, BENCHMARK_SCHEMA, target),
        features,
        draw,
    )
    actual = Counter(
        collect_sorted_rows(
            resampled_df, "doc_id", "n_features", "weight", "score", "rank"
        )
    )
    assert actual == reference_importance_sample(
        CORPUS_ROWS + EDGE_CASE_ROWS, target, features, draw
    )


def test_resample_favors_documents_similar_to_target(spark):
    rng = random.Random(0)
    terms = [f"term{i}" for i in range(12)]
    in_domain_rows = [
        (doc_id, " ".join(rng.choices(terms, k=40))) for doc_id in range(200)
    ]
    docs_df = documents(
        spark,
        [*in_domain_rows[:40], *((doc_id, prose(doc_id)) for doc_id in range(40, 400))],
    )
    sampled_rows = collect_records(
        resample(docs_df, make_df(spark, BENCHMARK_SCHEMA, in_domain_rows[40:])).filter(
            "rank IS NOT NULL"
        )
    )
    assert len(sampled_rows) == 100
    assert sum(row["doc_id"] < 40 for row in sampled_rows) > 36


@pytest.mark.parametrize(
    "key", ["xxhash64(id)", "id", "-id DIV 1000", "IF(id % 3 = 0, 0, id - 5000)", "0"]
)
def test_ranks_are_exact_and_segments_are_under_twice_mean_size(spark, key):
    # Skewed input: one partition holds nine times as many rows as all the others combined.
    skewed_df = (
        spark.range(0, 9000, 1, 1)
        .union(spark.range(9000, 10_000, 1, 5))
        .selectExpr(f"{key} AS key")
    )
    ranked_rows = collect_sorted_rows(
        add_global_rank(skewed_df, [col("key")], segments=7), "rank", "key"
    )
    assert (
        ranked_rows == list(enumerate(sorted(key for _, key in ranked_rows), start=1))
        and len(ranked_rows) == 10_000
    )
    segment_sizes = collect_sorted_rows(
        build_sorted_runs(skewed_df, [col("key")], 7).groupBy("_segment").count(),
        "count",
    )
    assert len(segment_sizes) == 7 and max(segment_sizes)[0] < 2 * 10_000 / 7


def test_global_rank_handles_fewer_rows_than_segments(spark):
    assert collect_sorted_rows(
        add_global_rank(spark.range(3), [-col("id")], segments=16)
    ) == [(0, 3), (1, 2), (2, 1)]
