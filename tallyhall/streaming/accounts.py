"""Streaming jobs that maintain the user table and the vote ranking.

Both are streaming aggregations with one small state row per user or vote. The highest update id takes
precedence, so duplicate and out-of-order updates do not affect the result.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.codes import REGIONS
from tallyhall.operators.ranking import with_distributed_rank
from tallyhall.plans.boards.measures import (
    filter_visible_groups,
    compute_weighted_scores,
)
from tallyhall.plans.boards.totals import VOTE_TOTALS, cast_votes, maintained
from tallyhall.plans.ingest.users import aggregate_private_messages, register_users
from tallyhall.plans.ingest.votes import latest_ratings
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import (
    BOT_USERS,
    BUTTON_PRESSES,
    CHAT_GROUPS,
    MESSAGE_UPDATES,
    VOTES,
    ValuePartitioning,
    Table,
)
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.runner import read_input_stream, run_stream

LIVE_VOTE_RANKS = Table(
    "live_vote_ranks",
    "group_id bigint, lang string, votes bigint, vote_sum bigint, score double, rank bigint",
    key=("group_id",),
    layout=ValuePartitioning("lang", REGIONS),
)


def rerank_with_votes(store: Warehouse, votes: DataFrame, as_of: datetime) -> None:
    """Upsert votes and recompute the ranking. A single vote shifts its region's mean, and so every score there."""
    with maintained(store, as_of, [VOTE_TOTALS]):
        cast_votes(store, votes, as_of)
        store.partition_export(VOTES)

    groups = filter_visible_groups(store.read(CHAT_GROUPS), as_of).select(
        "group_id", "lang"
    )
    scores = materialize(
        compute_weighted_scores(store.read(VOTE_TOTALS.table).join(groups, "group_id"))
    )
    store.replace(LIVE_VOTE_RANKS, with_distributed_rank(scores, ["lang"], "score"))


def private_ingest_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert users from the stream of private messages and return the user table."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    user_updates = aggregate_private_messages(
        read_input_stream(store, MESSAGE_UPDATES, settings)
    )
    run_stream(
        store,
        "private_ingest",
        user_updates,
        register_users,
        settings,
        output_mode="update",
    )
    return store.read(BOT_USERS).select(
        "user_id",
        "lang",
        "region",
        "tg_lang",
        "bot_blocked",
        "weekly_own_digest",
        "message_date",
        "registered_at",
    )


def votes_leaderboard_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the weighted vote ranking after each micro-batch of star ratings and return the final ranking."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    votes = latest_ratings(read_input_stream(store, BUTTON_PRESSES, settings))
    rerank = partial(rerank_with_votes, as_of=settings.as_of)
    run_stream(store, "vote_ranking", votes, rerank, settings, output_mode="update")
    return store.read(LIVE_VOTE_RANKS)
