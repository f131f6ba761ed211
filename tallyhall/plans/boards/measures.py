"""Metrics used to rank groups and posters.

Fact tables are always aggregated to one row per group, or per group and poster, before any join. Map-side
partial aggregation means that skew towards one group in the log does not matter.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from tallyhall.functions.clock import timestamp_literal
from tallyhall.functions.numbers import rounded_ratio
from tallyhall.operators.joins import skew_safe_join

# Minimum votes for a group to be rated; also the weight of the regional mean in the Bayesian average.
MIN_VOTES = 10


class LeaderboardMetrics(NamedTuple):
    """Leaderboard inputs: weekly message counts, and each group's vote totals and latest member count sample."""

    week: DataFrame
    votes: DataFrame
    samples: DataFrame


def filter_visible_groups(groups: DataFrame, as_of: datetime) -> DataFrame:
    """Return the groups eligible for ranking: the bot is a member and there is no active ban."""
    is_unbanned = isnull("banned_until") | (
        col("banned_until") < timestamp_literal(as_of)
    )
    return groups.filter(col("bot_inside") & is_unbanned)


def count_messages(messages: DataFrame, *by: Column | str) -> DataFrame:
    return messages.groupBy(*by).agg(count("*").alias("messages"))


def count_messages_per_poster(messages: DataFrame) -> DataFrame:
    """Count `messages` per group and poster."""
    return count_messages(messages, "group_id", "user_id")


def get_latest_samples(samples: DataFrame, *by: str) -> DataFrame:
    """Return each group's latest `members` count and its `sampled_at` time, breaking ties by the larger count."""
    latest_df = samples.groupBy("group_id", *by).agg(
        expr("max(struct(updated_date, amount)) AS newest")
    )
    return latest_df.selectExpr(
        "group_id", *by, "newest.amount AS members", "newest.updated_date AS sampled_at"
    )


def aggregate_votes(votes: DataFrame, *by: str) -> DataFrame:
    return votes.groupBy("group_id", *by).agg(
        count("*").alias("votes"), F.sum("vote").alias("vote_sum")
    )


def rounded_vote_average() -> Column:
    """Return the mean vote (`vote_sum` / `votes`), rounded to one decimal place."""
    return rounded_ratio(col("vote_sum"), col("votes"), 1)


def compute_weighted_scores(
    vote_totals: DataFrame, by: Sequence[str] = (), min_votes: int = MIN_VOTES
) -> DataFrame:
    """Score the groups with at least `min_votes` votes, given the vote totals and `lang` of all visible groups.

    `score` is a Bayesian average: the fewer votes a group has, the more its mean shrinks towards the regional mean.
    It is computed as a single division of whole numbers so that equal fractions tie exactly, and is null for
    groups without a region.
    """
    region_keys = [*by, "lang"]
    region_totals = vote_totals.groupBy(*region_keys).agg(
        expr("CAST(sum(votes) AS DOUBLE) AS all_votes"),
        expr("CAST(sum(vote_sum) AS DOUBLE) AS all_sum"),
    )
    score_expr = f"(vote_sum * all_votes + {min_votes} * all_sum) / ((votes + {min_votes}) * all_votes)"
    score = when(isnotnull("lang"), expr(score_expr))
    eligible_df = skew_safe_join(
        vote_totals.filter(f"votes >= {min_votes}"), region_totals, region_keys
    )
    return eligible_df.select(
        *vote_totals.columns,
        rounded_vote_average().alias("average"),
        score.alias("score"),
    )
