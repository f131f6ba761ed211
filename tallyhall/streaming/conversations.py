"""Sessionize each group's messages into conversations.

A session window would put a busy group in a single task and could not count distinct posters exactly. Instead,
messages are pre-aggregated into half-hour buckets, too short to contain a session gap, and those are merged.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyhall.functions.clock import time_bucket
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.session import run_concurrently, materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import delete_and_insert, filter_new_rows, apply_diff
from tallyhall.sources.tables import MESSAGES, DayPartitioning, Table
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.runner import read_input_stream, run_stream

SESSION_GAP_SECONDS = 1800
SESSION_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"

CONVERSATIONS = Table(
    "group_conversations",
    "group_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, messages bigint, posters bigint",
    key=("group_id", "started_at"),
    layout=DayPartitioning("ended_at"),
)
PARTICIPANTS = Table(
    "conversation_participants",
    "group_id bigint, started_at timestamp_ntz, user_id bigint",
    key=("group_id", "started_at", "user_id"),
    layout=DayPartitioning("started_at"),
)
CONVERSATION_KEY = list(CONVERSATIONS.key)


def sessionize_intervals(intervals: DataFrame) -> DataFrame:
    """Add a `began` column with the session start time of each activity interval. Intervals may overlap."""
    group_window = Window.partitionBy("group_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("started_at") < previous_max_end + expr(SESSION_GAP)
    session_start = F.max(expr("IF(goes_on, NULL, started_at)")).over(group_window)
    return (
        intervals.withColumn("goes_on", continues_session)
        .withColumn("began", session_start)
        .drop("goes_on")
    )


def within_reach(store: Warehouse, intervals: DataFrame) -> DataFrame:
    """Load stored conversations that end later than one session gap before their group's first new interval."""
    if not store.partitions(CONVERSATIONS):
        return store.read(CONVERSATIONS)
    cutoffs = materialize(
        intervals.groupBy("group_id").agg(
            expr(f"min(started_at) - {SESSION_GAP} AS since")
        )
    )
    recent_sessions = store.read_since(
        CONVERSATIONS, cutoffs.agg(F.min("since")).first()[0] or datetime.max
    )
    return materialize(
        skew_safe_join(recent_sessions, cutoffs, ["group_id"], "inner")
        .filter("ended_at > since")
        .drop("since")
    )


def add_to_conversations(store: Warehouse, messages: DataFrame) -> None:
    """Create, extend and merge conversations from a micro-batch of messages."""
    messages = messages.withColumn(
        "half_hour", time_bucket("message_date", SESSION_GAP_SECONDS)
    )
    new_intervals = messages.groupBy("group_id", "half_hour").agg(
        F.min("message_date").alias("started_at"),
        F.max("message_date").alias("ended_at"),
        count("*").alias("messages"),
    )
    stored_sessions = within_reach(store, new_intervals)
    intervals = materialize(
        sessionize_intervals(union_by_name(new_intervals, stored_sessions))
    )

    # Participants are keyed by conversation start time, so they only need rekeying when the start moves earlier.
    rekeyed_sessions = intervals.filter(
        "half_hour IS NULL AND began < started_at"
    ).select(*CONVERSATION_KEY, "began")
    rekeyed_participants = skew_safe_join(
        store.read_near(PARTICIPANTS, rekeyed_sessions),
        rekeyed_sessions,
        CONVERSATION_KEY,
        "inner",
    )
    session_starts = intervals.filter("half_hour IS NOT NULL").select(
        "group_id", "half_hour", "began"
    )
    session_posters = union_by_name(
        rekeyed_participants,
        skew_safe_join(messages, session_starts, ["group_id", "half_hour"]),
    )
    participants = session_posters.selectExpr(
        "group_id", "began AS started_at", "user_id"
    ).distinct()
    new_participants = materialize(filter_new_rows(store, PARTICIPANTS, participants))

    partial_aggregates = union_by_name(
        intervals.withColumns(
            {
                "started_at": col("began"),
                "posters": expr("IF(began = started_at, posters, 0)"),
            }
        ),
        new_participants.withColumn("posters", lit(1)),
    )
    conversations = partial_aggregates.groupBy(*CONVERSATION_KEY).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        F.sum("posters").alias("posters"),
    )
    run_concurrently(
        store.spark,
        lambda: apply_diff(store, CONVERSATIONS, stored_sessions, conversations),
        lambda: delete_and_insert(
            store, PARTICIPANTS, remove=rekeyed_participants, add=new_participants
        ),
    )


def conversation_sessions_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain and return each group's conversations, separated by 30 minutes of inactivity."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    run_stream(
        store,
        "conversations",
        read_input_stream(store, MESSAGES, settings).drop("msg_id"),
        add_to_conversations,
        settings,
    )
    return store.read(CONVERSATIONS)
