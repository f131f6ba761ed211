"""Rank and name history for groups. The published tables hold only the current state.

Per-group windows run on rows already aggregated by day or week, so the date range bounds their partition size.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tallyhall.functions.clock import WEEK, timestamp_literal, start_of_week, week_start
from tallyhall.operators.joins import union_by_name
from tallyhall.operators.ordered import look_back
from tallyhall.operators.ranking import with_rank, with_distributed_rank
from tallyhall.plans.boards.measures import (
    MIN_VOTES,
    get_latest_samples,
    count_messages,
    rounded_vote_average,
    filter_visible_groups,
    aggregate_votes,
    compute_weighted_scores,
)
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import (
    CHAT_GROUPS,
    MEMBER_COUNTS,
    MESSAGES,
    MESSAGE_UPDATES,
    VOTES,
    Table,
)
from tallyhall.sources.warehouse import Warehouse

DAY = timedelta(days=1)
STREAK_RANK_THRESHOLD = 10
WEEKS_PER_QUARTER = 13

GROUP_NAME_VERSIONS = Table(
    "group_name_versions",
    """group_id bigint, version bigint, title string, username string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, updates bigint""",
    key=("group_id", "version"),
)


def _minus_one_microsecond(column: str) -> str:
    return f"{column} - INTERVAL '0.000001' SECOND"


def _explode_time_steps(end: Column, step: timedelta) -> Column:
    """Explode a row into one row per `step` from its `as_of` through `end`, inclusive."""
    return explode(sequence("as_of", end, expr(f"INTERVAL {step.days} DAYS")))


def compute_weekly_message_ranks(messages: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank groups by weekly message count, with the week-over-week change and the streak of consecutive top-ranked weeks."""
    weekly_messages = messages.withColumn(
        "week_start", week_start("message_date")
    ).filter("message_date > week_start")
    counts = count_messages(weekly_messages, "week_start", "group_id").join(
        groups.select("group_id", "lang"), "group_id"
    )
    ranks = with_rank(materialize(counts), ["week_start", "lang"], ["messages"])

    group_window = Window.partitionBy("group_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(group_window)) == WEEK.days
    )
    can_start_streak = isnull("previous_rank") | (
        col("previous_rank") > STREAK_RANK_THRESHOLD
    )
    streak_start = F.max(when(can_start_streak, col("week_start"))).over(group_window)
    return (
        ranks.withColumn(
            "previous_rank", when(is_consecutive_week, lag("rank").over(group_window))
        )
        .withColumn("streak_start", streak_start)
        .selectExpr(
            "week_start",
            "group_id",
            "lang",
            "messages",
            "rank",
            "previous_rank",
            "previous_rank - rank AS climb",
            f"IF(rank > {STREAK_RANK_THRESHOLD}, 0, datediff(week_start, streak_start) DIV {WEEK.days} + 1) AS top_streak",
        )
    )


def compute_daily_member_ranks(
    samples: DataFrame, groups: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Rank groups by member count at each midnight from `start` through `end`, forward-filling between samples."""
    next_midnight = expr(
        f"CAST(CAST({_minus_one_microsecond('updated_date')} AS DATE) + 1 AS TIMESTAMP_NTZ)"
    )
    dated_samples = samples.filter(
        col("updated_date") <= timestamp_literal(end)
    ).withColumn("as_of", greatest(next_midnight, timestamp_literal(start)))
    group_window = Window.partitionBy("group_id").orderBy("as_of")
    valid_until = coalesce(
        lead("as_of").over(group_window) - expr("INTERVAL 1 DAY"),
        timestamp_literal(end),
    )
    daily_snapshots = (
        get_latest_samples(dated_samples, "as_of")
        .join(groups.select("group_id", "lang"), "group_id")
        .withColumn("held_until", valid_until)
        .withColumn("as_of", _explode_time_steps(col("held_until"), DAY))
        .withColumn(
            "change", col("members").cast("bigint") - lag("members").over(group_window)
        )
    )
    ranks = with_distributed_rank(
        materialize(daily_snapshots), ["as_of", "lang"], "members"
    )
    return ranks.select(
        "as_of", "group_id", "lang", "members", "sampled_at", "rank", "change"
    )


def compute_weekly_vote_ranks(
    votes: DataFrame, groups: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Rank groups by vote score on each Monday from `start` through `end`, using the votes cast up to that point."""
    next_monday = week_start(_minus_one_microsecond("vote_date")) + expr(
        f"INTERVAL {WEEK.days} DAYS"
    )
    dated_votes = votes.filter(col("vote_date") <= timestamp_literal(end)).withColumn(
        "as_of", greatest(next_monday, timestamp_literal(start))
    )
    totals = (
        aggregate_votes(dated_votes, "as_of")
        .join(groups.select("group_id", "lang"), "group_id")
        .withColumn("as_of", _explode_time_steps(timestamp_literal(end), WEEK))
        .groupBy("as_of", "group_id", "lang")
        .agg(F.sum("votes").alias("votes"), F.sum("vote_sum").alias("vote_sum"))
    )
    ranks = with_distributed_rank(
        compute_weighted_scores(materialize(totals), ["as_of"]),
        ["as_of", "lang"],
        "score",
    )
    return ranks.select("as_of", "group_id", "lang", "votes", "score", "rank")


def compute_unweighted_vote_ranks(votes: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank groups by their rounded average rating, breaking ties by vote count."""
    totals = (
        aggregate_votes(votes)
        .filter(col("votes") >= MIN_VOTES)
        .join(groups, "group_id")
    )
    averages = totals.select(
        "group_id", "lang", "votes", rounded_vote_average().alias("average")
    )
    return with_rank(averages, ["lang"], ["average", "votes"])


def build_name_versions(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one version per chronological run of a group's updates with the same title and handle."""
    observations = (
        updates.filter("chat_type = 'group' AND group_id IS NOT NULL")
        .selectExpr(
            "group_id",
            "message_date",
            "update_id",
            "struct(group_title AS title, group_username AS username) AS names",
        )
        .distinct()
    )
    chronological_order = [asc_nulls_last("message_date"), "update_id"]
    observations = materialize(observations)
    # A sentinel row with null date and names closes each group's last version, just as a name change closes earlier ones.
    with_sentinels = union_by_name(
        observations, observations.select("group_id").distinct()
    )
    with_previous = look_back(
        with_sentinels,
        ["group_id"],
        chronological_order,
        sums={"seen": lit(1)},
        lasts={"ended": col("names")},
    )
    changes = look_back(
        materialize(with_previous.filter("NOT names <=> ended")),
        ["group_id"],
        ["seen"],
        sums={"version": lit(1)},
        lasts={"valid_from": col("message_date"), "seen_at_start": col("seen")},
    )
    return changes.filter("version > 0").selectExpr(
        "group_id",
        "version",
        "ended.*",
        "valid_from",
        "message_date AS valid_to",
        "seen - seen_at_start AS updates",
    )


def weekly_rank_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the regional message leaderboards for every week in the log."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    return compute_weekly_message_ranks(
        warehouse.read(MESSAGES),
        filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of),
    )


def members_rank_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the regional member leaderboards for every midnight of the current month."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    today = datetime.combine(settings.as_of, time.min)
    groups = filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of)
    return compute_daily_member_ranks(
        warehouse.read(MEMBER_COUNTS), groups, today.replace(day=1), today
    )


def votes_rank_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the regional vote leaderboards for every Monday of the last quarter."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    latest_monday = start_of_week(settings.as_of)
    groups = filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of)
    return compute_weekly_vote_ranks(
        warehouse.read(VOTES),
        groups,
        latest_monday - (WEEKS_PER_QUARTER - 1) * WEEK,
        latest_monday,
    )


def votes_rank_simple(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each region's groups by their unweighted average rating as of one week ago."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    votes = warehouse.read(VOTES).filter(
        col("vote_date") <= timestamp_literal(settings.as_of - WEEK)
    )
    return compute_unweighted_vote_ranks(
        votes, filter_visible_groups(warehouse.read(CHAT_GROUPS), settings.as_of)
    )


def group_name_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return each group's title and handle history, with the validity interval of each version."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    warehouse.replace(
        GROUP_NAME_VERSIONS, build_name_versions(warehouse.read(MESSAGE_UPDATES))
    )
    return warehouse.read(GROUP_NAME_VERSIONS)
