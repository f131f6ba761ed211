"""Streaming message aggregations: weekly counts, sliding seven-day windows and the live weekly ranking.

Each micro-batch appends partial counts that are summed on read, so it only writes the keys it changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    datediff,
    expr,
    lag,
    least,
    lit,
)

from tallyhall.functions.clock import WEEK, timestamp_literal, start_of_week, week_start
from tallyhall.functions.codes import REGIONS
from tallyhall.operators.joins import union_by_name
from tallyhall.operators.ranking import with_rank
from tallyhall.plans.boards.measures import filter_visible_groups
from tallyhall.plans.reports.daily import POSTER_KEY, count_daily_poster_messages
from tallyhall.session import (
    broadcast_if_small,
    run_concurrently,
    materialize_with_count,
    materialize,
)
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import (
    CHAT_GROUPS,
    MESSAGES,
    DayPartitioning,
    ValuePartitioning,
    Table,
)
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.runner import read_input_stream, run_stream

WEEKLY_COUNTS = Table(
    "weekly_counts",
    "week_start timestamp_ntz, group_id bigint, user_id bigint, messages bigint, last_message_date timestamp_ntz",
    key=("week_start", "group_id", "user_id"),
    layout=DayPartitioning("week_start"),
    combined_by=(
        "sum(messages) AS messages",
        "max(last_message_date) AS last_message_date",
    ),
)
CURRENT_WEEK_COUNTS = Table(
    "current_week_counts",
    "group_id bigint, week_start timestamp_ntz, messages bigint",
    key=("group_id",),
)
LIVE_MESSAGE_RANKS = Table(
    "live_message_ranks",
    "group_id bigint, lang string, week_start timestamp_ntz, messages bigint, rank bigint, cached_at timestamp_ntz",
    key=("group_id",),
    layout=ValuePartitioning("lang", REGIONS),
)
DAYS_POSTED = Table(
    "days_posted",
    "group_id bigint, user_id bigint, day date",
    key=("group_id", "user_id", "day"),
    layout=DayPartitioning("day"),
)
SLIDING_WEEKS = Table(
    "sliding_weeks",
    "group_id bigint, window_start timestamp_ntz, messages bigint, active_users bigint",
    key=("group_id", "window_start"),
    layout=DayPartitioning("window_start"),
    combined_by=("sum(messages) AS messages", "sum(active_users) AS active_users"),
)
RANKING_CLOCK_KEY = "message_ranking_clock"


def add_weekly_counts(store: Warehouse, messages: DataFrame) -> None:
    """Append a batch's weekly counts. As on the leaderboards, messages at exactly Monday 00:00 are excluded."""
    counts = (
        messages.withColumn("week_start", week_start("message_date"))
        .filter("message_date > week_start")
        .groupBy(*WEEKLY_COUNTS.key)
        .agg(
            count("*").alias("messages"),
            F.max("message_date").alias("last_message_date"),
        )
    )
    store.append(WEEKLY_COUNTS, counts)


def rerank_with_messages(store: Warehouse, messages: DataFrame) -> None:
    """Rank groups for the week of the latest message seen. Hidden groups are still counted, since bans can expire."""
    counts = materialize(
        messages.withColumn("week_start", week_start("message_date"))
        .groupBy("group_id", "week_start")
        .agg(
            expr("count_if(message_date > week_start) AS messages"),
            F.max("message_date").alias("newest"),
        )
    )
    if (max_event_time := counts.agg(F.max("newest")).first()[0]) is None:
        return
    if previous_max := store.mark(RANKING_CLOCK_KEY):
        max_event_time = max(max_event_time, datetime.fromisoformat(previous_max))
    store.set_mark(RANKING_CLOCK_KEY, max_event_time.isoformat())

    current_week = union_by_name(store.read(CURRENT_WEEK_COUNTS), counts).filter(
        col("week_start") == timestamp_literal(start_of_week(max_event_time))
    )
    totals = current_week.groupBy("group_id", "week_start").agg(
        F.sum("messages").alias("messages")
    )
    store.replace(CURRENT_WEEK_COUNTS, totals)
    groups = filter_visible_groups(store.read(CHAT_GROUPS), max_event_time).select(
        "group_id", "lang"
    )
    visible_counts = (
        store.read(CURRENT_WEEK_COUNTS).filter("messages > 0").join(groups, "group_id")
    )
    store.replace(
        LIVE_MESSAGE_RANKS,
        with_rank(visible_counts, ["lang"], ["messages"]).withColumn(
            "cached_at", timestamp_literal(max_event_time)
        ),
    )


def compute_window_increments(
    daily_counts: DataFrame, stored_days: DataFrame
) -> DataFrame:
    """Compute each sliding window's message and active-user increments from a batch's daily poster counts.

    To count each poster once, a day adds an active user only to windows that contain neither an earlier
    active day for that poster nor a later one already in `stored_days`.
    """
    poster_window = Window.partitionBy(*POSTER_KEY).orderBy(
        "day", asc_nulls_first("messages")
    )
    lookahead_window = poster_window.rowsBetween(1, WEEK.days)
    days_with_gaps = union_by_name(daily_counts, stored_days).select(
        "group_id",
        "day",
        "messages",
        datediff("day", lag("day").over(poster_window)).alias("since_previous"),
        datediff(
            F.min(expr("IF(messages IS NULL, day, NULL)")).over(lookahead_window), "day"
        ).alias("until_known"),
    )
    capped_gaps = (
        least(name, lit(WEEK.days)).alias(name)
        for name in ("since_previous", "until_known")
    )
    grouped_by_gaps = days_with_gaps.dropna(subset="messages").groupBy(
        "group_id", "day", *capped_gaps
    )
    is_new_in_window = f"back < since_previous AND back + until_known >= {WEEK.days}"
    # Aggregation leaves only a few rows per group and day, so repartition by group before the sevenfold explode.
    return (
        grouped_by_gaps.agg(
            F.sum("messages").alias("messages"), count("*").alias("posters")
        )
        .repartition("group_id")
        .selectExpr("*", f"explode(sequence(0, {WEEK.days - 1})) AS back")
        .groupBy("group_id", expr("CAST(day - back AS TIMESTAMP_NTZ) AS window_start"))
        .agg(
            F.sum("messages").alias("messages"),
            expr(f"sum(IF({is_new_in_window}, posters, 0)) AS active_users"),
        )
    )


def add_to_sliding_weeks(store: Warehouse, messages: DataFrame) -> None:
    daily_counts = materialize_with_count(count_daily_poster_messages(messages))
    max_offset = WEEK.days - 1
    lookup_days = (
        daily_counts.select("day")
        .distinct()
        .selectExpr(f"explode(sequence(day - {max_offset}, day + {max_offset})) AS day")
    )
    posters = broadcast_if_small(daily_counts, *POSTER_KEY)
    stored_days = materialize(
        store.read_near(DAYS_POSTED, lookup_days).join(posters, POSTER_KEY, "left_semi")
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            SLIDING_WEEKS, compute_window_increments(daily_counts, stored_days)
        ),
        lambda: store.append(
            DAYS_POSTED,
            daily_counts.join(stored_days, list(DAYS_POSTED.key), "left_anti"),
        ),
    )


def weekly_counts_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain and return message counts per week, group and poster."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    run_stream(
        store,
        "weekly_counts",
        read_input_stream(store, MESSAGES, settings).drop("msg_id"),
        add_weekly_counts,
        settings,
    )
    return store.read(WEEKLY_COUNTS)


def leaderboard_refresh_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the regional message ranking after each micro-batch, resetting weekly, and return the final ranking."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    messages = read_input_stream(store, MESSAGES, settings).select(
        "group_id", "message_date"
    )
    run_stream(store, "message_ranking", messages, rerank_with_messages, settings)
    return store.read(LIVE_MESSAGE_RANKS)


def active_users_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each group's message and exact distinct poster counts over seven-day windows starting every midnight."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    run_stream(
        store,
        "sliding_weeks",
        read_input_stream(store, MESSAGES, settings).drop("msg_id"),
        add_to_sliding_weeks,
        settings,
    )
    return store.read(SLIDING_WEEKS)
