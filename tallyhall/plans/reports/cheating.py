"""Detect rank manipulation through message floods, fraudulent votes or purchased members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
)

from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ordered import look_back
from tallyhall.operators.ranking import with_rank
from tallyhall.plans.boards.measures import MIN_VOTES, filter_visible_groups
from tallyhall.plans.ingest.flood import first_copies, floods, posts_of
from tallyhall.session import materialize, materialize_keys
from tallyhall.settings import DEFAULT_SETTINGS, FloodCheck, Settings
from tallyhall.sources.tables import (
    CHAT_GROUPS,
    MEMBER_COUNTS,
    MESSAGES,
    MESSAGE_UPDATES,
    VOTES,
)
from tallyhall.sources.warehouse import Warehouse

PEAK_WINDOW = "INTERVAL 1 HOUR"

# Minimum absolute and relative increase over the previous member count. A spike must meet both.
MIN_JUMP = 20
MIN_JUMP_RATIO = 0.5


def compute_flood_impact(
    updates: DataFrame, groups: DataFrame, checks: Sequence[FloodCheck]
) -> DataFrame:
    """Compute each group's message count and rank with and without flood messages."""
    posts = materialize(first_copies(posts_of(updates)))
    received_counts = posts.groupBy("group_id").agg(count("*").alias("received"))
    flood_counts = (
        floods(posts, checks)
        .groupBy("group_id")
        .agg(count("*").alias("lost"), count_distinct("user_id").alias("flooders"))
    )
    counts = materialize(
        groups.join(received_counts, "group_id")
        .join(flood_counts, "group_id", "left")
        .fillna({"lost": 0, "flooders": 0})
        .selectExpr(
            "group_id", "lang", "received", "received - lost AS kept", "flooders"
        )
    )
    return with_rank(
        with_rank(counts, ["lang"], ["received"], "received_rank"),
        ["lang"],
        ["kept"],
        "kept_rank",
    )


def find_vote_peaks(votes: DataFrame) -> DataFrame:
    """Return each group's peak vote count over sliding windows that start at a vote, and the earliest peak's start."""
    # Sweep line in descending time: a vote enters the window at its timestamp and exits one window length earlier.
    events = (
        votes.selectExpr(
            "group_id",
            f"stack(2, vote_date, 1, vote_date - {PEAK_WINDOW}, -1) AS (start, step)",
        )
        .groupBy("group_id", "start")
        .agg(F.sum("step").alias("step"), expr("max(step) > 0 AS has_vote"))
    )
    running_counts = look_back(
        events, ["group_id"], [desc("start")], sums={"later": col("step")}
    )
    window_counts = running_counts.filter("has_vote").withColumn(
        "votes", col("later") + col("step")
    )
    return window_counts.groupBy("group_id").agg(
        F.max("votes").alias("peak_votes"),
        expr("min_by(start, struct(-votes, start)) AS peak_start"),
    )


def compute_vote_fraud_signals(votes: DataFrame, messages: DataFrame) -> DataFrame:
    posters = (
        messages.select("group_id", "user_id")
        .distinct()
        .withColumn("is_insider", lit(True))
    )
    vote_stats = (
        votes.join(posters, ["group_id", "user_id"], "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("votes"),
            expr("count_if(is_insider IS NULL) AS outsider_votes"),
            expr("avg(IF(is_insider, vote, NULL)) AS insider_mean"),
            expr("avg(IF(is_insider, NULL, vote)) AS outsider_mean"),
        )
    )
    return vote_stats.filter(col("votes") >= MIN_VOTES).join(
        find_vote_peaks(votes), "group_id"
    )


def find_member_spikes(samples: DataFrame) -> DataFrame:
    """Return the member count samples whose increase over the group's previous sample meets both spike thresholds."""
    series = samples.groupBy("group_id", "updated_date").agg(
        F.max("amount").alias("amount")
    )
    lag_columns = {
        "previous_date": col("updated_date"),
        "previous_amount": col("amount"),
    }
    increase = col("amount").cast("bigint") - col("previous_amount")
    with_previous = look_back(series, ["group_id"], ["updated_date"], lasts=lag_columns)
    return with_previous.filter(
        (increase >= MIN_JUMP) & (increase >= MIN_JUMP_RATIO * col("previous_amount"))
    )


def with_activity_between_samples(spikes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `messages` and `posters` counts for the interval between each spike's two samples.

    A range join would compare all of a group's messages with all of its spikes. Instead, both are unioned into
    one timeline and each message is matched only to the next spike (a forward as-of join).
    """
    spike_days = spikes.selectExpr(
        "group_id", "explode(sequence(date(previous_date), date(updated_date))) AS day"
    )
    dated_messages = messages.selectExpr(
        "group_id", "user_id", "message_date AS at", "date(message_date) AS day"
    )
    candidate_messages = skew_safe_join(
        dated_messages,
        materialize_keys(spike_days.distinct()),
        ["group_id", "day"],
        "left_semi",
    ).drop("day")
    timeline = union_by_name(
        materialize(candidate_messages.groupBy("group_id", "at", "user_id").count()),
        spikes.selectExpr(
            "group_id",
            "updated_date AS at",
            "struct(previous_date, updated_date) AS span",
        ),
    )
    newest_first = [desc("at"), asc_nulls_first("user_id")]
    activity = (
        look_back(timeline, ["group_id"], newest_first, lasts={"jump": col("span")})
        .filter("user_id IS NOT NULL AND at > jump.previous_date")
        .groupBy("group_id", "jump.updated_date")
        .agg(
            F.sum("count").alias("messages"), count_distinct("user_id").alias("posters")
        )
    )
    return spikes.join(activity, ["group_id", "updated_date"], "left").fillna(
        {"messages": 0, "posters": 0}
    )


def flood_rank_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how each visible group's regional rank would change if flood messages were counted."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    groups = filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of)
    return compute_flood_impact(
        warehouse.read(MESSAGE_UPDATES), groups, settings.flood_checks
    )


def suspicious_votes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each rated group's votes from users who never posted in it, and its peak voting hour."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    return compute_vote_fraud_signals(warehouse.read(VOTES), warehouse.read(MESSAGES))


def member_jumps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List member count spikes with the posting activity during each, since purchased members do not post."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    return with_activity_between_samples(
        materialize(find_member_spikes(warehouse.read(MEMBER_COUNTS))),
        warehouse.read(MESSAGES),
    )
