"""Incremental rollup of daily activity per group that handles late and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, last, lit

from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.plans.boards.measures import get_latest_samples, count_messages
from tallyhall.plans.ingest.message_log import append_to_log
from tallyhall.session import materialize_with_count, materialize, materialize_keys
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import get_existing_rows, upsert
from tallyhall.sources.message_index import LOG_INDEX, MESSAGE_ID
from tallyhall.sources.tables import (
    MEMBER_COUNTS,
    MESSAGES,
    DayPartitioning,
    HashBucketing,
    Table,
)
from tallyhall.sources.warehouse import Warehouse

DAILY_ACTIVITY = Table(
    "daily_activity",
    """group_id bigint, day date, messages bigint, posters bigint, first_posters bigint, members int,
    poster_share double""",
    key=("group_id", "day"),
    layout=DayPartitioning("day"),
)
FIRST_POSTS = Table(
    "first_posts",
    "group_id bigint, user_id bigint, day date",
    key=("group_id", "user_id"),
    layout=HashBucketing("user_id"),
)
POSTER_KEY = list(FIRST_POSTS.key)


def count_daily_poster_messages(messages: DataFrame) -> DataFrame:
    return count_messages(
        messages, *POSTER_KEY, expr("CAST(message_date AS DATE) AS day")
    )


def first_posts(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.groupBy(*POSTER_KEY).agg(
        F.min("day").alias("day"), lit(1).alias("first_posters")
    )


def daily_activity(
    daily_counts: DataFrame, first_poster_counts: DataFrame, samples: DataFrame
) -> DataFrame:
    """Aggregate poster activity and `first_posters` by group and day, with the latest member count as of end of day."""
    activity = (
        union_by_name(daily_counts, first_poster_counts)
        .groupBy("group_id", "day")
        .agg(
            F.sum("messages").alias("messages"),
            count("messages").alias("posters"),
            expr("coalesce(sum(first_posters), 0) AS first_posters"),
        )
    )
    member_counts = get_latest_samples(
        samples.withColumn("day", col("updated_date").cast("date")), "day"
    )
    forward_fill_window = Window.partitionBy("group_id").orderBy(
        "day", asc_nulls_first("messages")
    )
    return (
        union_by_name(activity, member_counts)
        .withColumn(
            "members", last("members", ignorenulls=True).over(forward_fill_window)
        )
        .filter("messages IS NOT NULL")
        .withColumn("poster_share", expr("IF(members > 0, posters / members, NULL)"))
    )


def rebuild_daily_activity(warehouse: Warehouse) -> None:
    """Rebuild the daily activity and first posts tables from the full message log."""
    daily_counts = materialize(count_daily_poster_messages(warehouse.read(MESSAGES)))
    with warehouse.atomic() as txn:
        txn.replace(FIRST_POSTS, first_posts(daily_counts))
        first_poster_counts = txn.read(FIRST_POSTS).withColumn("first_posters", lit(1))
        txn.replace(
            DAILY_ACTIVITY,
            daily_activity(daily_counts, first_poster_counts, txn.read(MEMBER_COUNTS)),
        )


def load_messages(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append the batch's new messages to the log and recompute the affected days.

    A late-arriving message can become a poster's earliest, which decrements `first_posters` on a later day.
    """
    if not warehouse.has(DAILY_ACTIVITY):
        rebuild_daily_activity(warehouse)
    LOG_INDEX.prepare(warehouse)
    with warehouse.atomic() as txn:
        existing_ids = LOG_INDEX.find(
            txn, materialize_with_count(batch.select(*MESSAGE_ID))
        )
        new_messages = materialize(
            batch.distinct().join(existing_ids, MESSAGE_ID, "left_anti")
        )
        append_to_log(txn, new_messages)

        batch_first_posts = materialize_with_count(
            first_posts(count_daily_poster_messages(new_messages))
        )
        existing_first_posts = get_existing_rows(
            txn, FIRST_POSTS, batch_first_posts
        ).withColumnRenamed("day", "old_day")
        changed_first_posts = materialize(
            batch_first_posts.join(existing_first_posts, POSTER_KEY, "left").filter(
                "old_day IS NULL OR day < old_day"
            )
        )
        upsert(txn, FIRST_POSTS, changed_first_posts)

        retractions = changed_first_posts.selectExpr(
            "group_id", "old_day AS day", "-1 AS first_posters"
        ).dropna()
        affected_keys = materialize_keys(
            union_by_name(count_daily_poster_messages(new_messages), retractions)
            .select(*DAILY_ACTIVITY.key)
            .distinct()
        )
        message_log = txn.read_near(
            MESSAGES, affected_keys.selectExpr("day AS message_date")
        )
        dated_messages = message_log.withColumn("day", col("message_date").cast("date"))
        daily_counts = count_daily_poster_messages(
            skew_safe_join(
                dated_messages, affected_keys, DAILY_ACTIVITY.key, "left_semi"
            )
        )
        existing_counts = get_existing_rows(txn, DAILY_ACTIVITY, affected_keys).select(
            *DAILY_ACTIVITY.key, "first_posters"
        )
        samples = txn.read(MEMBER_COUNTS).join(affected_keys, "group_id", "left_semi")
        upsert(
            txn,
            DAILY_ACTIVITY,
            daily_activity(
                daily_counts,
                union_by_name(existing_counts, changed_first_posts, retractions),
                samples,
            ),
        )


def daily_activity_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the daily activity table from the log, or incrementally merge a `batch` of messages, and return it."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    if batch is None:
        rebuild_daily_activity(warehouse)
    else:
        load_messages(warehouse, batch)
    return warehouse.read(DAILY_ACTIVITY)
