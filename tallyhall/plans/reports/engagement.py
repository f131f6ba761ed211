"""Engagement metrics per group: poster retention and message concentration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tallyhall.functions.clock import WEEK, digest_period
from tallyhall.plans.boards.measures import count_messages_per_poster
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import MESSAGES
from tallyhall.sources.warehouse import Warehouse


def compute_poster_turnover(messages: DataFrame, as_of: datetime) -> DataFrame:
    activity_flags = (
        messages.withColumn("period", digest_period("message_date", as_of))
        .groupBy("group_id", "user_id")
        .agg(
            expr("bool_or(period <=> 'new') AS lately"),
            expr("bool_or(period <=> 'old') AS week_before"),
            expr("bool_or(period IS NULL) AS long_ago"),
        )
    )
    return (
        activity_flags.filter("lately OR week_before")
        .groupBy("group_id")
        .agg(
            expr("count_if(lately AND week_before) AS stayed"),
            expr("count_if(NOT lately) AS lost"),
            expr("count_if(NOT week_before AND long_ago) AS returned"),
            expr("count_if(NOT week_before AND NOT long_ago) AS joined"),
        )
        .selectExpr("*", "try_divide(stayed, stayed + lost) AS retention")
    )


def compute_concentration_metrics(messages: DataFrame) -> DataFrame:
    """Compute the median, Gini coefficient and related statistics of messages per poster in each group.

    All are derived from a histogram of posters by message count, which stays small for any group.
    """
    counts = count_messages_per_poster(messages).withColumnRenamed("messages", "each")
    histogram = counts.groupBy("group_id", "each").agg(count("*").alias("level"))
    group_window = Window.partitionBy("group_id")
    descending_window = group_window.orderBy(desc("each"))
    bin_messages = col("each") * col("level")
    cumulative_histogram = histogram.withColumns(
        {
            "above": F.sum("level").over(descending_window) - col("level"),
            "written_above": F.sum(bin_messages).over(descending_window) - bin_messages,
            "posters": F.sum("level").over(group_window),
            "messages": F.sum(bin_messages).over(group_window),
        }
    )

    def count_at_rank(rank_expr: str) -> str:
        return f"max(IF({rank_expr} BETWEEN above + 1 AND above + level, each, NULL))"

    posters_to_reach_half = (
        "(messages - 2 * written_above + 2 * each - 1) DIV (2 * each)"
    )
    # Gini numerator: each count is added once per lower-ranked poster and subtracted once per higher-ranked poster.
    pairwise_diff_sum = (
        "sum(CAST(each * level AS DECIMAL(18)) * (posters - level - 2 * above))"
    )
    return cumulative_histogram.groupBy("group_id", "posters", "messages").agg(
        expr("max(each) / messages AS top_share"),
        expr(
            f"({count_at_rank('(posters + 1) DIV 2')} + {count_at_rank('posters DIV 2 + 1')}) / 2 AS median_messages"
        ),
        expr(
            f"max(IF(2 * written_above < messages, above + least(level, {posters_to_reach_half}), NULL)) AS half_posters"
        ),
        expr(f"double({pairwise_diff_sum}) / (double(posters) * messages) AS gini"),
    )


def poster_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each group's retained, churned, reactivated and new posters over the last two weeks."""
    return compute_poster_turnover(
        Warehouse(spark, data_dir, settings.warehouse).read(MESSAGES), settings.as_of
    )


def activity_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how concentrated each group's messages were among its top posters over the last seven days."""
    return compute_concentration_metrics(
        Warehouse(spark, data_dir, settings.warehouse).read_after(
            MESSAGES, settings.as_of - WEEK
        )
    )
