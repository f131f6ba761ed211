"""Predict a group's category from the other groups that its posters are active in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import run_concurrently, materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import CHAT_GROUPS, MESSAGES, Table
from tallyhall.sources.warehouse import Warehouse

# One in this many labelled groups is held out as the test set.
TEST_SPLIT_MODULUS = 5

# Weights are decimals so that their sums are independent of task order and ties break deterministically.
POSTER_INTERESTS = Table(
    "category_model_interests",
    "user_id bigint, category string, weight decimal(8, 7)",
    key=("user_id", "category"),
)
CATEGORY_SIZES = Table(
    "category_model_sizes", "category string, groups bigint", key=("category",)
)


def fit_categories(
    warehouse: Warehouse, posters: DataFrame, train_groups: DataFrame
) -> None:
    """Store each poster's category distribution, smoothed to down-weight posters with few groups."""
    category_counts = materialize(
        skew_safe_join(posters, train_groups, ["group_id"], "inner")
        .groupBy("user_id", "category")
        .count()
    )
    user_totals = category_counts.groupBy("user_id").agg(F.sum("count").alias("total"))
    interests = skew_safe_join(category_counts, user_totals, ["user_id"]).withColumn(
        "weight", expr("count / (total + 1)")
    )
    with warehouse.atomic() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(POSTER_INTERESTS, interests),
            lambda: txn.replace(
                CATEGORY_SIZES,
                train_groups.groupBy("category").agg(count("*").alias("groups")),
            ),
        )


def with_suggested_category(
    warehouse: Warehouse, posters: DataFrame, groups: DataFrame
) -> DataFrame:
    """Predict each group's category by a weighted vote of its posters' interests.

    Groups with no known posters fall back to the most common category.
    """
    group_posters = skew_safe_join(
        posters, groups.select("group_id"), ["group_id"], "left_semi"
    )
    votes = skew_safe_join(
        group_posters, warehouse.read(POSTER_INTERESTS), ["user_id"], "inner"
    )
    predictions = (
        votes.groupBy("group_id", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group_id")
        .agg(
            expr("min_by(category, struct(-weight, category)) AS predicted"),
            expr("double(max(weight)) / (double(sum(weight)) + 1) AS confidence"),
        )
    )
    most_common_category = warehouse.read(CATEGORY_SIZES).selectExpr(
        "min_by(category, struct(-groups, category)) AS predicted",
        "coalesce(max(groups) / sum(groups), 0) AS confidence",
    )
    fallbacks = {
        name: coalesce(name, lit(value))
        for name, value in most_common_category.first().asDict().items()
    }
    return groups.join(predictions, "group_id", "left").withColumns(fallbacks)


def group_category_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict a category for every active unlabelled group, and for a held-out fifth of the labelled ones."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    posters = materialize(
        warehouse.read(MESSAGES).select("group_id", "user_id").distinct()
    )
    split_expr = f"CASE WHEN category IS NULL THEN 'unset' WHEN group_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    active_groups = warehouse.read(CHAT_GROUPS).join(
        posters.select("group_id").distinct(), "group_id"
    )
    groups = materialize(
        active_groups.selectExpr("group_id", f"{split_expr} AS split", "category")
    )
    fit_categories(warehouse, posters, groups.filter("split = 'train'"))
    return with_suggested_category(
        warehouse, posters, groups.filter("split != 'train'")
    )
