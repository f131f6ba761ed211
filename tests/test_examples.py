"""Core business rules, tested on small datasets against hand-computed results."""

import itertools
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tallyhall.jobs import all_jobs
from tallyhall.plans.boards.regional import (
    members_leaderboard,
    messages_leaderboard,
    votes_leaderboard,
)
from tallyhall.plans.network.rings import vote_rings
from tallyhall.plans.reports.engagement import activity_concentration
from tests.awkward import NOW, MICROSECOND
from tests.support import (
    group,
    make_message_rows,
    collect_sorted_rows,
    write_input_tables,
)

MONDAY = datetime(2024, 1, 29)


def test_ranks_only_groups_with_bot_and_no_active_ban(spark, tmp_path):
    groups = [
        group(-1, banned_until=NOW - MICROSECOND),
        group(-2, banned_until=NOW),
        group(-3, bot_inside=None),
        group(-4),
    ]
    messages = make_message_rows(
        *((group_id, 1, MONDAY + MICROSECOND, 1) for group_id in (-1, -2, -3, -9)),
        (-4, 1, MONDAY, 1),
    )
    result = messages_leaderboard(
        spark, write_input_tables(tmp_path, chat_groups=groups, messages=messages)
    )
    assert collect_sorted_rows(result, "group_id", "rank") == [(-1, 1)]


def test_uses_latest_sample_and_breaks_ties_by_highest_count(spark, tmp_path):
    samples = [
        (-1, 90, MONDAY),
        (-1, 5, NOW),
        (-1, 7, NOW),
        (-2, 7, MONDAY),
        (-3, 0, NOW),
    ]
    data_dir = write_input_tables(
        tmp_path, chat_groups=[group(-1), group(-2), group(-3)], member_counts=samples
    )
    result = members_leaderboard(spark, data_dir)
    assert collect_sorted_rows(result, "group_id", "members", "rank") == [
        (-3, 0, 3),
        (-2, 7, 1),
        (-1, 7, 1),
    ]


def test_scores_shrink_towards_regional_mean(spark, tmp_path):
    # The regional mean is 231 / 59. It includes group -3, even though its nine votes are too few for it to be ranked.
    ratings_by_group = {
        -1: [5] * 10,
        -2: [5] * 12 + [4] * 28,
        -3: [1] * 9,
        -4: [2] * 10,
    }
    votes = [
        (user, group_id, vote, NOW)
        for group_id, ratings in ratings_by_group.items()
        for user, vote in enumerate(ratings)
    ]
    groups = [group(-1), group(-2), group(-3), group(-4, lang=None)]
    result = votes_leaderboard(
        spark, write_input_tables(tmp_path, chat_groups=groups, votes=votes)
    )
    assert collect_sorted_rows(result, "group_id", "average", "score", "rank") == [
        (-4, 2.0, None, 1),
        (-2, 4.3, pytest.approx((172 + 2310 / 59) / 50), 2),
        (-1, 5.0, pytest.approx((50 + 2310 / 59) / 20), 1),
    ]


def test_activity_concentration_for_four_posters(spark, tmp_path):
    counts = [1, 1, 3, 5]
    data_dir = write_input_tables(
        tmp_path,
        messages=make_message_rows(
            *((-1, user, NOW, count) for user, count in enumerate(counts))
        ),
    )
    gini = sum(abs(a - b) for a in counts for b in counts) / (2 * 4 * 10)
    assert collect_sorted_rows(activity_concentration(spark, data_dir)) == [
        (-1, 4, 10, 0.5, 2.0, 1, pytest.approx(gini))
    ]


def test_large_vote_ring_is_counted_without_enumerating_pairs(spark, tmp_path):
    # 20,000 accounts cast the same votes at nearly the same time. One extra account matches only the last, on other groups.
    size = 20_000
    vote_times = {user: NOW + user * timedelta(milliseconds=10) for user in range(size)}
    votes = [
        (user, group_id, 5, voted_at)
        for user, voted_at in vote_times.items()
        for group_id in (-1, -2, -3)
    ]
    votes += [(size - 1, group_id, 1, NOW) for group_id in (-4, -5, -6)]
    votes += [
        (size, group_id, 1, NOW + timedelta(hours=1)) for group_id in (-4, -5, -6)
    ]
    unrelated_user_ids = itertools.count(2 * size)
    votes += [
        (next(unrelated_user_ids), -n, 5, NOW + timedelta(minutes=offset))
        for n in (1, 2, 3)
        for offset in range(-299, 300, 20)
    ]
    result = (
        vote_rings(spark, write_input_tables(tmp_path, votes=votes))
        .groupBy("ring_id", "ring_size", "links")
        .count()
    )
    assert collect_sorted_rows(result) == [
        (0, size + 1, 1, 1),
        (0, size + 1, size - 1, size - 1),
        (0, size + 1, size, 1),
    ]


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in documentation] == []
