"""User, group and activity counts by region."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
)

from tallyhall.functions.clock import WEEK, timestamp_literal
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.plans.boards.measures import (
    count_messages_per_poster,
    filter_visible_groups,
)
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import BOT_USERS, CHAT_GROUPS, MESSAGES
from tallyhall.sources.warehouse import Warehouse


def count_users_by_region(users: DataFrame, as_of: datetime) -> DataFrame:
    is_reachable = ~col("bot_blocked")
    return users.groupBy("region").agg(
        count("*").alias("total"),
        count_if(is_reachable).alias("not_blocked"),
        count_if(
            is_reachable & (col("message_date") > timestamp_literal(as_of - WEEK))
        ).alias("active"),
    )


def count_groups_by_region(groups: DataFrame, as_of: datetime) -> DataFrame:
    has_bot = col("bot_inside")
    return groups.groupBy("lang").agg(
        count("*").alias("total"),
        count_if(has_bot).alias("inside"),
        count_if(has_bot & (col("last_date") > timestamp_literal(as_of - WEEK))).alias(
            "active"
        ),
    )


def build_activity_cube(messages: DataFrame, groups: DataFrame) -> DataFrame:
    """Count messages, groups and posters by region and category, with subtotals and a grand total."""
    dimensions = ["lang", "category"]
    counts = materialize(
        skew_safe_join(
            count_messages_per_poster(messages),
            groups.select("group_id", *dimensions),
            ["group_id"],
            "inner",
        )
    )
    # Each group belongs to one cube cell, so group counts are additive; only posters need a distinct count per level.
    posters = counts.groupBy(*dimensions, "user_id").agg(
        F.sum("messages").alias("messages")
    )
    group_counts = counts.groupBy(*dimensions).agg(
        count_distinct("group_id").alias("group_count")
    )
    return (
        union_by_name(posters, group_counts)
        .cube(*dimensions)
        .agg(
            grouping_id().alias("rolled_up"),
            F.sum("messages").alias("messages"),
            F.sum("group_count").alias("group_count"),
            count_distinct("user_id").alias("posters"),
        )
        .selectExpr(
            "array('cell', 'lang', 'category', 'all')[rolled_up] AS level",
            *dimensions,
            "messages",
            "group_count",
            "posters"
        )
    )


def users_per_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users per region: total, reachable (bot not blocked), and reachable and active in the last week."""
    users = Warehouse(spark, data_dir, settings.warehouse).read(BOT_USERS)
    return count_users_by_region(users, settings.as_of).orderBy(desc("total"), "region")


def groups_per_lang(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count groups per region: total, with the bot present, and with the bot present and active in the last week."""
    groups = Warehouse(spark, data_dir, settings.warehouse).read(CHAT_GROUPS)
    return count_groups_by_region(groups, settings.as_of).orderBy(desc("total"), "lang")


def region_category_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate visible groups' activity over the last seven days by region and category, with distinct posters per total."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    groups = filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of)
    return build_activity_cube(
        warehouse.read_after(MESSAGES, settings.as_of - WEEK), groups
    )
