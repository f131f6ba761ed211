"""Per-group and global poster rankings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from tallyhall.functions.clock import WEEK, start_of_week
from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.ordered import with_row_number
from tallyhall.operators.ranking import with_rank, build_rank_lookup, top_n_per_group
from tallyhall.plans.boards.measures import count_messages_per_poster
from tallyhall.plans.boards.validity import (
    CACHE_TIMESTAMP_COLUMNS,
    with_expiry,
    filter_unexpired,
)
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import delete_and_insert
from tallyhall.sources.tables import MESSAGES, USERS_REF, Table
from tallyhall.sources.warehouse import Warehouse

POSTER_LIST_TTL_SECONDS = 180
TOP_POSTERS = 10

POSTER_LISTS = Table(
    "poster_lists",
    f"""group_id bigint, user_id bigint, messages bigint, rank bigint, name string, last_name string,
    username string, {CACHE_TIMESTAMP_COLUMNS}""",
    key=("group_id", "user_id"),
)


def get_current_week_counts(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Count `messages` per group and poster since Monday."""
    return count_messages_per_poster(
        warehouse.read_after(MESSAGES, start_of_week(as_of))
    )


def poster_lists(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Return every poster with their `rank` within the group and their name columns."""
    return skew_safe_join(
        with_rank(counts, ["group_id"], ["messages"]),
        users.drop("tg_lang", "message_date"),
        ["user_id"],
    )


def get_top_posters(
    counts: DataFrame, users: DataFrame, limit: int = TOP_POSTERS
) -> DataFrame:
    """Return each group's most active posters. Ties share a `rank`; `position` breaks them by the lower user id."""
    top_df = top_n_per_group(counts, ["group_id"], [desc("messages"), "user_id"], limit)
    rank = (
        F.rank()
        .over(Window.partitionBy("group_id").orderBy(desc("messages")))
        .cast("bigint")
    )
    ranked_df = top_df.select(
        "group_id", "user_id", "position", rank.alias("rank"), "messages"
    )
    return skew_safe_join(ranked_df, users.select("user_id", "name"), ["user_id"])


def aggregate_user_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id").agg(
        F.sum("messages").alias("messages"), count("*").alias("group_count")
    )


def with_global_rank(user_totals: DataFrame) -> DataFrame:
    """Add a unique `world_rank`, ordered by message count, group count and user id, all descending."""
    return with_row_number(
        user_totals,
        [],
        [desc("messages"), desc("group_count"), desc("user_id")],
        "world_rank",
    )


def with_global_rank_variants(user_totals: DataFrame) -> DataFrame:
    """Add the global `shared_rank` (gaps after ties), `dense_rank` (no gaps) and unique `world_rank`."""
    rank_cols = ["messages", "group_count"]
    window = Window.orderBy("shared_rank")
    rank_lookup = build_rank_lookup(user_totals, [], rank_cols, "shared_rank")
    rank_lookup = rank_lookup.withColumn(
        "dense_rank", row_number().over(window).cast("bigint")
    )
    ranked_df = skew_safe_join(with_global_rank(user_totals), rank_lookup, rank_cols)
    return ranked_df.select(
        *user_totals.columns, "shared_rank", "dense_rank", "world_rank"
    )


def group_user_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    group_id: int | None = None,
) -> DataFrame:
    """Publish and return posters ranked by message count since Monday, for all groups or only `group_id`."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    group_filter = lit(True) if group_id is None else col("group_id") == group_id
    counts = get_current_week_counts(warehouse, settings.as_of).filter(group_filter)
    leaderboards = with_expiry(
        poster_lists(counts, warehouse.read(USERS_REF)),
        settings.as_of,
        POSTER_LIST_TTL_SECONDS,
    )
    if group_id is None:
        warehouse.replace(POSTER_LISTS, leaderboards)
    else:
        delete_and_insert(
            warehouse,
            POSTER_LISTS,
            remove=warehouse.read(POSTER_LISTS).filter(group_filter),
            add=leaderboards,
        )
    return filter_unexpired(
        warehouse.read(POSTER_LISTS).filter(group_filter), settings.as_of
    ).drop("cached_at")


def top_users_per_group(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = TOP_POSTERS,
) -> DataFrame:
    """Return each group's most active posters over the last seven days."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    counts = count_messages_per_poster(
        warehouse.read_after(MESSAGES, settings.as_of - WEEK)
    )
    return get_top_posters(counts, warehouse.read(USERS_REF), limit)


def user_world_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute global ranks for all users who have posted since Monday."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    return with_global_rank_variants(
        materialize(
            aggregate_user_totals(get_current_week_counts(warehouse, settings.as_of))
        )
    )
