"""Test that the Jaccard similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import jaccard_join, shingle_index
from tallyhall.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_documents,
    find_similar_pairs,
)
from tallyhall.llm.prefix_filter import choose_prefix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    prose,
    collect_records,
    reference_split_words,
)
from tests.support import collect_sorted_rows, spark_conf


def corpus() -> dict[int, str | None]:
    """Generate near-duplicate clusters, templated texts, a chain of overlapping texts, short texts, and a pair exactly at the threshold."""
    rng, texts = random.Random(4), []
    for cluster_id, (length, num_copies) in enumerate(
        [(110, 90), (60, 30), (200, 12), (30, 10), *[(70, 2)] * 15]
    ):
        for _ in range(num_copies):
            words = generate_words(cluster_id, length)[rng.choice([0, 0, 0, 9]) :]
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(
                    ["so", "and", str(rng.random())]
                )
            texts.append(rng.choice([" ", " \n"]).join(words))
    texts += [
        f"{prose('template', 90)} {prose(seed, 8 + seed % 16)}"
        for seed in range(100, 140)
    ]
    texts += [
        " ".join(f"c{i}" for i in range(start, start + 60))
        for start in range(0, 100, 5)
    ]
    texts += [" ".join(f"t{i}" for i in range(length)) for length in (34, 44, 58)]
    texts += [
        None,
        "",
        " ",
        "",
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = reference_split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    texts: dict, similarity: SimilarityConfig = SimilarityConfig()
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in sorted(texts.items())
    }
    overlaps = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in overlaps.items()
        if intersection and 100 * intersection >= similarity.percent * union
    }


def reference_connected_components(doc_ids: list[int], edges: dict) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in doc_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size limits to simulate a large corpus: many buckets, hot shingles, large hubs and multi-block tiles."""
    monkeypatch.setattr(shingle_index, "POSTINGS_PER_BUCKET", 3000)
    monkeypatch.setattr(shingle_index, "HOT_POSTINGS", 55)
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 11)


@pytest.fixture
def with_a_crowded_bitmap(as_if_huge, monkeypatch):
    """Overflow the hot shingle list into a bitmap so small that many rare shingles become false positives."""
    monkeypatch.setattr(shingle_index, "HOT_POSTINGS", 30)
    monkeypatch.setattr(shingle_index, "MAX_LISTED_SHINGLES", 20)
    monkeypatch.setattr(shingle_index, "MAX_BITMAP_WORDS", 4)


@pytest.mark.parametrize("limits", [None, "as_if_huge", "with_a_crowded_bitmap"])
def test_components_and_link_counts_match_brute_force(request, spark, limits):
    if limits:
        request.getfixturevalue(limits)
    texts = corpus()
    edges = brute_force_similar_pairs(texts)
    component_ids = reference_connected_components(list(texts), edges)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert 0.75 in edges.values()
    expected = [
        (doc_id, len(shingles(text)), component_ids[doc_id], degrees[doc_id])
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(
        cluster_documents(documents(spark, list(texts.items())))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 40)], ids=repr
)
def test_each_pair_of_distinct_sets_is_emitted_once(spark, as_if_huge, similarity):
    texts = corpus()
    pairs_df, members_df = find_similar_pairs(
        documents(spark, list(texts.items())), similarity
    )
    texts_by_set_id = {
        set_id: texts[set_id] for _, set_id in collect_sorted_rows(members_df)
    }
    assert collect_sorted_rows(pairs_df) == [
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(
            texts_by_set_id, similarity
        ).items()
    ]


def test_pair_is_emitted_once_when_first_shared_shingle_is_unindexed(spark):
    shared_text = "b1 b2 b3 " + " ".join(f"c{i}" for i in range(14))
    texts = {
        1: shared_text,
        2: f"x a1 a2 {shared_text}",
        3: f"y a1 a2 {shared_text}",
        4: f"w {shared_text[9:]}",
    }
    pairs_df, _ = find_similar_pairs(
        documents(spark, list(texts.items())), SimilarityConfig(shingle_words=1)
    )
    assert collect_sorted_rows(pairs_df, "set_id", "other_id") == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark, as_if_huge):
    texts = corpus() | {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id}
    null_id_rows = [row for row in EDGE_CASE_ROWS if row[0] is None]
    docs_df = documents(
        spark, [*texts.items(), *list(texts.items())[::9], *null_id_rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (doc_id, texts[doc_id])
        for doc_id in set(
            reference_connected_components(
                list(texts), brute_force_similar_pairs(texts)
            ).values()
        )
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    ) == Counter(expected + null_id_rows)


def test_clustering_handles_edge_case_rows(spark):
    long_row = (1, f"{prose('very long', 40_000)} and more")
    rows = collect_sorted_rows(
        cluster_documents(
            documents(
                spark, [*EDGE_CASE_ROWS, long_row, (2, "one text"), (2, "another")]
            )
        )
    )
    long_shingle_count = len(shingles(long_row[1]))
    assert rows == [
        (1, long_shingle_count, 1, 1),
        (2, 1, 2, 0),
        *((doc_id, int(doc_id > 9002), doc_id, 0) for doc_id in range(9000, 9006)),
        (9006, long_shingle_count - 2, 1, 1),
        (9100, 76, 9100, 0),
        (None, 0, None, 0),
        (None, 76, None, 0),
    ]


def test_avoids_pair_explosion_on_near_duplicates_and_shared_templates(
    spark, monkeypatch
):
    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    original_tiles = jaccard_join._tiles
    tile_row_counts = []
    words = generate_words("flood", 150)
    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    near_duplicate_rows = [
        (n, " ".join([*words[: n % 150], str(n), *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    templated_rows = [
        (n, prose("form", 84) + "".join(f" {n}-{field}" for field in range(20)))
        for n in range(3000, 6000)
    ]
    actual = collect_sorted_rows(
        cluster_documents(documents(spark, near_duplicate_rows + templated_rows)),
        "component_id",
        "n_links",
    )
    assert actual == [(0, 2999)] * 3000 + [(doc_id, 0) for doc_id, _ in templated_rows]
    assert tile_row_counts[0] < len(near_duplicate_rows)


@pytest.mark.parametrize("listed", [96, 95, 0])
def test_detects_hot_shingles_across_single_row_batches_and_on_list_overflow(
    spark, monkeypatch, listed
):
    def hash_shingles(text: str) -> np.ndarray:
        return shingle_index.compute_shingle_sets(pa.array([text]), 5)[0]

    monkeypatch.setattr(shingle_index, "HOT_POSTINGS", 256)
    monkeypatch.setattr(shingle_index, "MAX_LISTED_SHINGLES", listed)
    passage = " ".join(f"p{i}" for i in range(100))
    docs_df = documents(
        spark, [(doc_id, f"{passage} {prose(doc_id, 30)}") for doc_id in range(600)]
    )
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        _, hot_shingles = shingle_index.summarize_shingle_sets(docs_df, 5)
    assert (len(hot_shingles.listed), len(hot_shingles.bitmap)) == (
        listed,
        0 if listed == 96 else 96,
    )
    assert hot_shingles.frequencies(hash_shingles(passage)).min() >= 256
    assert (
        np.mean(hot_shingles.frequencies(hash_shingles(prose("rare", 5000))) > 0) < 0.03
    )


def test_prefix_extends_past_common_passage_only_when_cost_effective():
    weights = np.array([1, 30, 44])
    low_cost_prefix, high_cost_prefix = (
        choose_prefix(100, np.array([50, 50, last_frequency]), weights, 75)
        for last_frequency in (50, 10_000)
    )
    assert low_cost_prefix == high_cost_prefix == (1, 0, 1, 1)
    # The shortest prefix has 20 shingles from one passage, so requiring only one match would make every document containing it a candidate.
    weights = np.array([20, 30, 44])
    assert choose_prefix(100, np.array([50, 60, 10_000]), weights, 75) == (1, 1, 2, 31)
