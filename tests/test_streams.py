"""Streaming jobs produce the same result regardless of batching, input order and restarts."""

import random
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhall import Warehouse
from tallyhall.plans.reports.daily import daily_activity_rollup
from tallyhall.sources.tables import MESSAGES
from tallyhall.streaming import accounts, activity, conversations, heavy_posters
from tests.awkward import NOW
from tests.support import (
    assert_matches_spec,
    append_input_file,
    make_df,
    collect_sorted_rows,
    stop,
    write_input_tables,
)


@pytest.mark.parametrize(
    "job", [activity.weekly_counts_stream, accounts.private_ingest_stream]
)
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    spark, awkward_dir, settings, job
):
    for failing_method in ("set_mark", "reclaim"):
        with pytest.MonkeyPatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="by the test"
        ):
            patcher.setattr(Warehouse, failing_method, stop)
            job(spark, awkward_dir, settings)
    assert_matches_spec(job(spark, awkward_dir, settings), awkward_dir, job.__name__)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (activity.weekly_counts_stream, 1),
        (activity.active_users_stream, 8),
        (accounts.votes_leaderboard_stream, 3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_row_batch_updates_large_state_incrementally(
    spark, tmp_path, settings, job, rows
):
    users = range(20_000)
    data_dir = write_input_tables(
        tmp_path,
        chat_groups=[{"group_id": -1, "lang": "it", "bot_inside": True}],
        messages=[(user, -1, user, NOW) for user in users],
        votes=[(user, -1, 3, NOW) for user in users],
    )
    job(spark, data_dir, settings)
    files_before = set(Path(settings.warehouse).rglob("*.parquet"))
    append_input_file(tmp_path, "messages", [(-1, -1, 7, NOW + timedelta(days=1))])
    append_input_file(
        tmp_path, "button_presses", [(1, 7, None, None, NOW, "rate:5:-1")]
    )
    assert_matches_spec(job(spark, data_dir, settings), data_dir, job.__name__)
    new_files = set(Path(settings.warehouse).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == rows


def test_late_message_merges_two_conversations(spark, reopen):
    store = reopen()

    def process_batch(*messages):
        rows = [
            (0, -1, user, NOW + timedelta(minutes=minute)) for user, minute in messages
        ]
        conversations.add_to_conversations(
            store, make_df(spark, MESSAGES.columns, rows)
        )
        return collect_sorted_rows(
            store.read(conversations.CONVERSATIONS), "messages", "posters"
        )

    assert process_batch((1, -20), (2, 10), (1, 11)) == [(1, 1), (2, 2)]
    assert process_batch((3, 0)) == [(4, 3)]


def test_live_ranking_resets_on_week_rollover_and_ignores_earlier_weeks(spark, reopen):
    store = reopen()
    activity.rerank_with_messages(store, store.read(MESSAGES))
    assert not store.read(activity.LIVE_MESSAGE_RANKS).isEmpty()
    activity.rerank_with_messages(
        store, make_df(spark, MESSAGES.columns, [(0, -1, 5, NOW + timedelta(days=5))])
    )
    activity.rerank_with_messages(store, store.read(MESSAGES))
    assert store.read(activity.LIVE_MESSAGE_RANKS).isEmpty()


def assert_heavy_hitter_bounds(result, counts: Counter, num_counters: int) -> None:
    error_bound = counts.total() / num_counters
    estimates = dict(collect_sorted_rows(result, "user_id", "messages"))
    assert set(collect_sorted_rows(result, "region_messages")) == {(counts.total(),)}
    assert {
        user for user, count in counts.items() if count > 2 * error_bound
    } <= estimates.keys()
    assert all(
        error_bound <= counts[user] <= estimate + error_bound
        for user, estimate in estimates.items()
    )


def test_heavy_posters_meet_error_bounds_with_bounded_state(spark, tmp_path, settings):
    rng = random.Random(2)
    batches = [
        [int(rng.paretovariate(0.25)) % 10**9 + shift for _ in range(8000)]
        for shift in (0, 3, 0)
    ]
    data_dir = write_input_tables(
        tmp_path, chat_groups=[{"group_id": -1, "lang": "it"}, {"group_id": -2}]
    )
    for users in batches:
        append_input_file(
            tmp_path,
            "messages",
            [(0, group, user, NOW) for user in users for group in (-1, -2)],
        )
        result = heavy_posters.heavy_posters_stream(
            spark, data_dir, replace(settings, files_per_batch=2)
        )

    counts = Counter(user for users in batches for user in users)
    assert_heavy_hitter_bounds(result, counts, heavy_posters.MAX_COUNTERS)
    num_stored_counters = (
        Warehouse(spark, data_dir, settings.warehouse)
        .read(heavy_posters.POSTER_COUNTERS)
        .count()
    )
    assert num_stored_counters < heavy_posters.MAX_COUNTERS < len(counts)
