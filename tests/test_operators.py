"""Generic operators, tested against brute-force results with hot keys split across several partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from tallyhall.operators.components import connected_components
from tallyhall.operators.diffusion import two_sided_graph
from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.ordered import look_back, with_row_number
from tallyhall.operators.overlap import jaccard_similarity_join
from tallyhall.operators.paging import split_text_into_chunks, clamp_page_numbers
from tallyhall.operators.ranking import with_rank, with_distributed_rank
from tests.support import make_df, collect_sorted_rows, spark_conf


@pytest.fixture(autouse=True, scope="module")
def several_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with spark_conf(spark, no_coalesce_conf):
        yield


@pytest.fixture
def draw():
    return random.Random(11)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    rows = [
        (1, "a", 5),
        (2, "a", 5),
        (3, "a", 5),
        (4, "a", 2),
        (5, None, 1),
        (6, None, 3),
        (7, "b", None),
    ]
    result = with_rank(
        make_df(spark, "id int, region string, score int", rows), ["region"], ["score"]
    )
    assert collect_sorted_rows(result, "id", "rank") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 2),
        (6, 1),
        (7, 1),
    ]


def test_distributed_rank_matches_rank_on_high_cardinality_scores(spark, draw):
    rows = [
        (
            n,
            draw.choice(["hot"] * 8 + ["a", None]),
            draw.choice([None, 0.5, draw.random()]),
        )
        for n in range(900)
    ]
    df = make_df(spark, "id int, region string, score double", rows)
    assert collect_sorted_rows(
        with_distributed_rank(df, ["region"], "score")
    ) == collect_sorted_rows(with_rank(df, ["region"], ["score"]))


def test_look_back_carries_running_aggregates_across_partitions(spark, draw):
    rows = [
        (
            draw.choice(["hot"] * 8 + ["a", None]),
            position,
            draw.choice([None] * 60 + [position]),
        )
        for position in range(600)
    ]
    expected, totals, last_values = [], Counter(), {}
    for key, position, value in rows:
        expected.append((position, totals[key], last_values.get(key)))
        if value is not None:
            totals[key] += value
            last_values[key] = value
    df = make_df(spark, "key string, at int, value int", draw.sample(rows, len(rows)))
    result = look_back(
        df, ["key"], ["at"], sums={"total": col("value")}, lasts={"last": col("value")}
    )
    assert collect_sorted_rows(result, "at", "total", "last") == expected


def test_global_row_numbers_are_consecutive(spark):
    assert collect_sorted_rows(with_row_number(spark.range(500), [], [desc("id")])) == [
        (number, 500 - number) for number in range(500)
    ]


def test_page_numbers_are_clamped_to_page_count(spark):
    entries_df = make_df(
        spark, "list int", [(size,) for size in (1, 10, 11) for _ in range(size)]
    )
    requests_df = make_df(
        spark, "list int, page int", [(0, 3), (1, 3), (10, 2), (11, 1), (11, 9)]
    )
    expected = [(0, 0, 0), (1, 1, 1), (10, 1, 1), (11, 1, 2), (11, 2, 2)]
    assert (
        collect_sorted_rows(clamp_page_numbers(requests_df, entries_df, ["list"]))
        == expected
    )


def test_chunks_concatenate_to_full_text(spark, draw):
    lengths = [0, 1, 6, 7, 30]
    fragments = [
        (key, position, "".join(draw.choices("ab🌱\n", k=draw.choice(lengths))))
        for key in (1, 2)
        for position in range(80)
    ]
    texts = {
        key: "".join(fragment[2] for fragment in group)
        for key, group in groupby(fragments, lambda fragment: fragment[0])
    }
    expected = [
        (key, offset // 7 + 1, text[offset : offset + 7])
        for key, text in texts.items()
        for offset in range(0, len(text), 7)
    ]
    assert (
        collect_sorted_rows(
            split_text_into_chunks(
                make_df(spark, "key int, at int, text string", fragments),
                ["key"],
                ["at"],
                7,
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark, draw):
    chain = draw.sample(range(-60, 60), 120)
    spokes = range(100, 200)
    edges = [
        *pairwise(chain),
        *((500, spoke) for spoke in spokes),
        (900, 900),
        (701, 700),
        (700, 701),
    ]
    expected = (
        dict.fromkeys(chain, -60)
        | dict.fromkeys([*spokes, 500], 100)
        | {700: 700, 701: 700}
    )
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == sorted(expected.items())


def test_values_propagate_to_every_shard_of_high_degree_node(spark):
    edges = [(-1, user) for user in range(20)] + [(-2, 0)]
    with two_sided_graph(
        make_df(spark, "group_id bigint, user_id bigint", edges), edges_per_shard=3
    ) as graph:
        initial_df = graph.nodes("group_id").withColumn("value", lit(20))
        users_df = graph.send("group_id", initial_df, "sum(value DIV sender_degree)")
        groups_df = graph.send("user_id", users_df, "sum(value)")
        assert collect_sorted_rows(users_df, "user_id", "value") == [(0, 21)] + [
            (user, 1) for user in range(1, 20)
        ]
        assert collect_sorted_rows(groups_df, "group_id", "degree", "value") == [
            (-2, 1, 21),
            (-1, 20, 40),
        ]


@pytest.fixture
def sets_with_hubs(spark, draw):
    hubs = range(1000, 1007)
    sets = {
        set_id: {
            *draw.sample(range(150), draw.randrange(7)),
            *hubs[: draw.choice([0, 3, 4])],
            draw.choice(hubs),
        }
        for set_id in range(90)
    }
    intersection_sizes = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)
    }
    pairs = {
        (a, b): (count, count / len(sets[a] | sets[b]))
        for (a, b), count in intersection_sizes.items()
    }
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return make_df(spark, "set_id bigint, member bigint", rows), pairs


@pytest.mark.parametrize("combined_hubs", [10, 4])
def test_similarity_join_finds_all_pairs_meeting_thresholds(
    sets_with_hubs, monkeypatch, combined_hubs
):
    monkeypatch.setattr("tallyhall.operators.overlap.MAX_COMBINED_HUBS", combined_hubs)
    memberships_df, pairs = sets_with_hubs
    result = jaccard_similarity_join(
        memberships_df, min_shared=3, min_jaccard=0.3, hub_degree=4
    )
    expected = [
        (*pair, shared, jaccard)
        for pair, (shared, jaccard) in pairs.items()
        if shared >= 3 and jaccard >= 0.3
    ]
    assert collect_sorted_rows(result, "a", "b", "shared", "jaccard") == expected


@pytest.mark.parametrize("combined_hubs", [10, 4])
def test_nearest_neighbors_are_exact_without_enumerating_all_pairs(
    sets_with_hubs, monkeypatch, combined_hubs
):
    monkeypatch.setattr("tallyhall.operators.overlap.MAX_COMBINED_HUBS", combined_hubs)
    memberships_df, pairs = sets_with_hubs

    def get_top_two_neighbors(rows):
        neighbors = defaultdict(list)
        for a, b, shared, jaccard in rows:
            neighbors[a].append((-jaccard, -shared, b))
            neighbors[b].append((-jaccard, -shared, a))
        return {
            set_id: sorted(candidates)[:2] for set_id, candidates in neighbors.items()
        }

    candidate_pairs = [
        (*pair, *overlap) for pair, overlap in pairs.items() if overlap[0] >= 3
    ]
    actual_pairs = collect_sorted_rows(
        jaccard_similarity_join(memberships_df, min_shared=3, nearest=2, hub_degree=4),
        "a",
        "b",
        "shared",
        "jaccard",
    )
    assert get_top_two_neighbors(actual_pairs) == get_top_two_neighbors(candidate_pairs)
    assert len(actual_pairs) < len(candidate_pairs)


def test_skew_safe_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        skew_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )
