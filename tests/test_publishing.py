"""Expiry and overwrite behavior of published leaderboards, records and digests."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from tallyhall.plans.boards import posters
from tallyhall.plans.boards.regional import (
    MEMBERS_BOARD,
    MESSAGES_BOARD,
    VOTES_BOARD,
    publish_board,
    read_board,
    serve_board,
)
from tallyhall.plans.ingest.directory import mark_groups_left
from tallyhall.sources.tables import CHAT_GROUPS
from tests.awkward import BUSY_GROUP, NOW
from tests.support import make_df, collect_sorted_rows


def later(seconds: int):
    return NOW + timedelta(seconds=seconds)


@pytest.mark.parametrize(
    ("board", "seconds"),
    [(VOTES_BOARD, 360), (MESSAGES_BOARD, 360), (MEMBERS_BOARD, 1200)],
)
def test_republishing_region_preserves_others_and_leaderboards_expire(
    reopen, board, seconds
):
    store = reopen()
    publish_board(store, board, NOW)
    all_rows = collect_sorted_rows(read_board(store, board, NOW))
    publish_board(store, board, NOW, region="it")

    assert collect_sorted_rows(read_board(store, board, later(seconds - 1))) == all_rows
    assert collect_sorted_rows(read_board(store, board, NOW, region="it")) == [
        row for row in all_rows if row[1] == "it"
    ]
    assert read_board(store, board, later(seconds)).isEmpty()


def test_full_republish_removes_stale_leaderboards(reopen):
    store = reopen()
    publish_board(store, MEMBERS_BOARD, NOW)
    mark_groups_left(store, store.read(CHAT_GROUPS).filter("lang = 'it'"))
    publish_board(store, MEMBERS_BOARD, later(1))
    assert read_board(store, MEMBERS_BOARD, later(1), region="it").isEmpty()


def test_only_missing_or_expired_leaderboards_are_computed_on_demand(spark, reopen):
    store = reopen()
    publish_board(store, MESSAGES_BOARD, NOW, region="it")

    def serve_and_get_cache_times(seconds):
        requests_df = make_df(spark, "lang string", [("it",), ("pt",), ("xx",)])
        leaderboards_df = serve_board(
            store, MESSAGES_BOARD, later(seconds), requests_df
        )
        return dict(collect_sorted_rows(leaderboards_df, "lang", "cached_at"))

    assert serve_and_get_cache_times(10) == {"it": NOW, "pt": later(10)}
    assert serve_and_get_cache_times(189) == {"it": NOW, "pt": later(10)}
    assert serve_and_get_cache_times(190) == {"it": NOW, "pt": later(190)}
    assert (
        store.read(MESSAGES_BOARD.table)
        .groupBy("group_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_single_group_leaderboard_matches_filtered_full_result(
    spark, awkward_dir, settings, reopen
):
    all_rows = collect_sorted_rows(
        posters.group_user_leaderboard(spark, awkward_dir, settings)
    )
    group_rows = collect_sorted_rows(
        posters.group_user_leaderboard(
            spark, awkward_dir, settings, group_id=BUSY_GROUP
        )
    )
    assert group_rows == [row for row in all_rows if row[0] == BUSY_GROUP]
    assert reopen().read(posters.POSTER_LISTS).count() == len(all_rows)
