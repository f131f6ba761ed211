"""Audience overlap and community detection for groups that share posters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tallyhall.operators.components import connected_components
from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.overlap import jaccard_similarity_join
from tallyhall.operators.ranking import top_n_per_group
from tallyhall.plans.boards.measures import count_messages_per_poster
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import MESSAGES
from tallyhall.sources.warehouse import Warehouse

MAX_RELATED_GROUPS = 10
MIN_SHARED_POSTERS = 3
MIN_DUPLICATE_AUDIENCE_SIZE = 5
MIN_DUPLICATE_SIMILARITY = 0.3
MIN_REGULAR_POSTER_MESSAGES = 20


def build_memberships(messages: DataFrame) -> DataFrame:
    return materialize(
        messages.selectExpr("group_id AS set_id", "user_id AS member").distinct()
    )


def find_related_groups(
    messages: DataFrame, limit: int = MAX_RELATED_GROUPS
) -> DataFrame:
    pairs = jaccard_similarity_join(
        build_memberships(messages),
        MIN_SHARED_POSTERS,
        min_size=MIN_SHARED_POSTERS,
        nearest=limit,
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (group_id, other_group_id)", "shared", "jaccard"
    )
    return top_n_per_group(
        symmetric_pairs,
        ["group_id"],
        [desc("jaccard"), desc("shared"), "other_group_id"],
        limit,
    )


def find_near_duplicate_groups(messages: DataFrame) -> DataFrame:
    # Audiences of the minimum size cannot reach the minimum similarity with fewer than three shared posters.
    pairs = jaccard_similarity_join(
        build_memberships(messages),
        min_shared=3,
        min_jaccard=MIN_DUPLICATE_SIMILARITY,
        min_size=MIN_DUPLICATE_AUDIENCE_SIZE,
    )
    return pairs.selectExpr(
        "a AS group_id",
        "b AS other_group_id",
        "a_size AS posters",
        "b_size AS other_posters",
        "jaccard AS similarity",
    )


def detect_communities(messages: DataFrame) -> DataFrame:
    message_counts = materialize(count_messages_per_poster(messages))
    is_regular = col("messages") >= MIN_REGULAR_POSTER_MESSAGES
    regular_posters = message_counts.filter(is_regular)
    # Linking each regular poster's groups to their minimum group ID gives the same components as linking all pairs.
    min_group_ids = regular_posters.groupBy("user_id").agg(F.min("group_id").alias("b"))
    components = connected_components(
        skew_safe_join(regular_posters, min_group_ids, ["user_id"]).selectExpr(
            "group_id AS a", "b"
        )
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    return (
        message_counts.groupBy("group_id")
        .agg(count_if(is_regular).alias("regulars"))
        .join(
            skew_safe_join(
                components, component_sizes, ["component"]
            ).withColumnRenamed("node", "group_id"),
            "group_id",
            "left",
        )
        .selectExpr(
            "group_id",
            "regulars",
            "coalesce(component, group_id) AS community_id",
            "coalesce(size, 1) AS community_size",
        )
    )


def group_audience_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's ten most similar groups by Jaccard similarity of their posters."""
    return find_related_groups(
        Warehouse(spark, data_dir, settings.warehouse).read(MESSAGES)
    )


def twin_groups_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pairs of groups with approximately the same posters, such as one community listed twice."""
    return find_near_duplicate_groups(
        Warehouse(spark, data_dir, settings.warehouse).read(MESSAGES)
    )


def group_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster groups into communities: the connected components formed by shared regular posters."""
    return detect_communities(
        Warehouse(spark, data_dir, settings.warehouse).read(MESSAGES)
    )
