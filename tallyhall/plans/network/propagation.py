"""Iterative score propagation on the bipartite graph of groups and their posters or voters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tallyhall.operators.diffusion import two_sided_graph
from tallyhall.operators.joins import skew_safe_join
from tallyhall.plans.boards.measures import MIN_VOTES, count_messages_per_poster
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import CHAT_GROUPS, MESSAGES, VOTES
from tallyhall.sources.warehouse import Warehouse

# Fraction of a group's PageRank that comes from its posters; the rest is distributed uniformly across groups.
DAMPING_FACTOR = 0.85

NEUTRAL_VOTE = 3.0


def compute_pagerank(messages: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute bipartite PageRank. Groups split their score evenly among posters; posters split theirs by message count."""
    with two_sided_graph(count_messages_per_poster(messages)) as graph:
        groups = graph.nodes("group_id")
        uniform_score = 1 / max(groups.count(), 1)
        groups = groups.withColumn("value", lit(uniform_score))
        for _ in range(iterations):
            score_per_message = graph.send(
                "group_id", groups, "sum(value / sender_degree) / sum(messages)"
            )
            score_expr = f"{(1 - DAMPING_FACTOR) * uniform_score}D + {DAMPING_FACTOR}D * sum(value * messages)"
            groups = materialize(graph.send("user_id", score_per_message, score_expr))
    return groups.selectExpr("group_id", "degree AS posters", "value AS score")


def propagate_region_labels(
    messages: DataFrame, groups: DataFrame, iterations: int = 5
) -> DataFrame:
    """Run label propagation: posters average their groups' region weights, and unlabeled groups average their posters'."""
    labeled_groups = groups.filter("lang IS NOT NULL").select("group_id", "lang")
    edges = materialize(
        skew_safe_join(
            messages.select("group_id", "user_id").distinct(),
            labeled_groups,
            ["group_id"],
        ).selectExpr("group_id", "user_id", "lang IS NULL AS is_unset")
    )
    unlabeled_group_posters = edges.filter("is_unset").select("user_id").distinct()
    with two_sided_graph(
        skew_safe_join(edges, unlabeled_group_posters, ["user_id"], "left_semi")
    ) as graph:
        seed_weights = materialize(
            graph.nodes("group_id")
            .join(labeled_groups, "group_id")
            .withColumn("value", lit(1.0))
        )
        inferred_weights = seed_weights.limit(0)
        for _ in range(iterations):
            user_weights = graph.send(
                "group_id",
                seed_weights.unionByName(inferred_weights),
                "sum(value) / degree",
                by=["lang"],
            )
            inferred_weights = materialize(
                graph.send(
                    "user_id",
                    user_weights,
                    "sum(value) / degree",
                    by=["lang"],
                    along="is_unset",
                )
            )
    return inferred_weights.selectExpr("group_id", "lang", "value AS weight")


@dataclass(frozen=True)
class VoteBiases:
    """Additive model: a vote is estimated as the global `mean` plus the group and user biases (their `value` columns)."""

    mean: float
    groups: DataFrame
    users: DataFrame


def filter_valid_votes(votes: DataFrame) -> DataFrame:
    return votes.filter("vote BETWEEN 1 AND 5").select("user_id", "group_id", "vote")


def fit_vote_biases(votes: DataFrame, shrinkage: int, iterations: int) -> VoteBiases:
    """Fit group and user biases by alternating least squares, regularized with `shrinkage` zero-bias pseudo-votes each."""
    mean = votes.agg(avg("vote")).first()[0] or NEUTRAL_VOTE
    bias_expr = f"sum(vote - {mean}D - value) / (degree + {shrinkage})"
    with two_sided_graph(votes) as graph:
        user_biases = graph.nodes("user_id").withColumn("value", lit(0.0))
        for _ in range(iterations):
            group_biases = graph.send("user_id", user_biases, bias_expr)
            user_biases = materialize(graph.send("group_id", group_biases, bias_expr))
        return VoteBiases(mean, materialize(group_biases), user_biases)


def compute_adjusted_ratings(votes: DataFrame, iterations: int = 10) -> DataFrame:
    valid_votes = filter_valid_votes(votes)
    biases = fit_vote_biases(valid_votes, MIN_VOTES, iterations)
    vote_stats = valid_votes.groupBy("group_id").agg(
        count("*").alias("votes"), avg("vote").alias("mean_vote")
    )
    ratings = biases.groups.select(
        "group_id", (col("value") + biases.mean).alias("rating")
    )
    return vote_stats.filter(col("votes") >= MIN_VOTES).join(ratings, "group_id")


def group_influence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each group's influence using PageRank over the group-poster graph."""
    return compute_pagerank(
        Warehouse(spark, data_dir, settings.warehouse).read(MESSAGES)
    )


def group_lang_propagation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer region weights for groups without a region from the other groups their posters write in."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    return propagate_region_labels(store.read(MESSAGES), store.read(CHAT_GROUPS))


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return group ratings adjusted for each voter's tendency to rate high or low."""
    return compute_adjusted_ratings(
        Warehouse(spark, data_dir, settings.warehouse).read(VOTES)
    )
