"""Predict the star rating that a user will give a group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhall.functions.clock import WEEK, timestamp_literal
from tallyhall.models.saving import ROUNDING_DECIMALS
from tallyhall.operators.joins import skew_safe_join
from tallyhall.plans.network.propagation import fit_vote_biases, filter_valid_votes
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import VOTES, Table
from tallyhall.sources.warehouse import Warehouse

# Less shrinkage than for published ratings, because even a few votes improve a prediction.
SHRINKAGE = 3
ITERATIONS = 3

MEAN_VOTE_KEY = "model/mean_vote"
GROUP_OFFSETS = Table(
    "group_offsets", "group_id bigint, value double", key=("group_id",)
)
VOTER_OFFSETS = Table("voter_offsets", "user_id bigint, value double", key=("user_id",))


def fit_vote_model(warehouse: Warehouse, votes: DataFrame) -> None:
    biases = fit_vote_biases(votes, SHRINKAGE, ITERATIONS)
    with warehouse.atomic() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(GROUP_OFFSETS, biases.groups),
            lambda: txn.replace(VOTER_OFFSETS, biases.users),
        )
        txn.set_mark(MEAN_VOTE_KEY, str(biases.mean))


def with_predicted_vote(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Score (user, group) pairs with the stored model. Unseen users and groups get a bias of zero."""
    scored = pairs.withColumn("predicted", lit(float(warehouse.mark(MEAN_VOTE_KEY))))
    for bias_table in (GROUP_OFFSETS, VOTER_OFFSETS):
        scored = skew_safe_join(scored, warehouse.read(bias_table), bias_table.key)
        scored = scored.withColumn(
            "predicted", expr("predicted + coalesce(value, 0)")
        ).drop("value")
    return scored.withColumn(
        "predicted",
        F.round(expr("least(greatest(predicted, 1), 5)"), ROUNDING_DECIMALS),
    )


def vote_prediction_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the votes up to a week ago and predict all later votes."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    votes = warehouse.read(VOTES)
    is_holdout = col("vote_date") > timestamp_literal(settings.as_of - WEEK)
    fit_vote_model(warehouse, filter_valid_votes(votes.filter(~is_holdout)))
    return with_predicted_vote(warehouse, filter_valid_votes(votes.filter(is_holdout)))
