"""Low-cost approximations of distinct counts and global ranks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from tallyhall.functions.clock import WEEK
from tallyhall.operators.joins import skew_safe_join
from tallyhall.plans.boards.measures import count_messages, filter_visible_groups
from tallyhall.plans.digests.groups import period_messages
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import CHAT_GROUPS, MESSAGES, Table
from tallyhall.sources.warehouse import Warehouse

# HyperLogLog sketches with 2^14 registers have a standard error under 1% and use a few kilobytes at most.
SKETCH_BITS = 14

DAILY_REACH = Table(
    "daily_reach",
    "lang string, day date, messages bigint, posters binary",
    key=("lang", "day"),
)


def build_poster_sketches(messages: DataFrame, *group_by: str) -> DataFrame:
    """Compute an exact `messages` count and a mergeable HyperLogLog sketch of `posters` per grouping key."""
    return messages.groupBy(*group_by).agg(
        count("*").alias("messages"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("posters"),
    )


def daily_reach(messages: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one summary per region and day, pre-aggregating by group to avoid joining the full message log."""
    group_sketches = build_poster_sketches(
        messages.withColumn("day", col("message_date").cast("date")), "group_id", "day"
    )
    return (
        group_sketches.join(groups.select("group_id", "lang"), "group_id")
        .groupBy("lang", "day")
        .agg(
            F.sum("messages").alias("messages"),
            hll_union_agg("posters").alias("posters"),
        )
    )


def estimate_reach_over_time(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct posters for each region."""
    region_window = Window.partitionBy("lang").orderBy(unix_date("day"))
    merged_sketch = hll_union_agg("posters")
    return summaries.select(
        "lang",
        "day",
        "messages",
        hll_sketch_estimate("posters").alias("day_users"),
        hll_sketch_estimate(
            merged_sketch.over(region_window.rangeBetween(1 - WEEK.days, 0))
        ).alias("week_users"),
        hll_sketch_estimate(merged_sketch.over(region_window)).alias("total_users"),
    )


def compute_percent_ranks(messages: DataFrame) -> DataFrame:
    """Compute, per poster, the fraction of posters with more messages, using a small histogram to avoid a global sort."""
    counts = count_messages(messages, "user_id")
    user_count = col("count")
    users_ahead = F.sum(user_count).over(Window.orderBy(desc("messages"))) - user_count
    percent_ranks = (
        counts.groupBy("messages")
        .count()
        .select(
            "messages",
            (users_ahead / F.sum(user_count).over(Window.partitionBy())).alias(
                "share_ahead"
            ),
        )
    )
    return skew_safe_join(counts, percent_ranks, ["messages"])


def active_users_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each visible group's distinct posters in both periods of the weekly digest."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    sketches = build_poster_sketches(
        period_messages(warehouse, settings.as_of), "group_id", "period"
    )
    estimates = sketches.withColumn(
        "active_users", hll_sketch_estimate("posters")
    ).drop("posters")
    return estimates.join(
        filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of).select(
            "group_id"
        ),
        "group_id",
    )


def region_reach_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a sketch per region and day, then estimate each region's reach from the stored sketches alone."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    warehouse.replace(
        DAILY_REACH, daily_reach(warehouse.read(MESSAGES), warehouse.read(CHAT_GROUPS))
    )
    return estimate_reach_over_time(warehouse.read(DAILY_REACH))


def user_rank_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return, for each poster in the last seven days, the fraction of posters ranked above them."""
    return compute_percent_ranks(
        Warehouse(spark, data_dir, settings.warehouse).read_after(
            MESSAGES, settings.as_of - WEEK
        )
    )
