"""Cluster groups by their hour-of-day activity profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import MESSAGES, Table
from tallyhall.sources.warehouse import Warehouse

NUM_CLUSTERS = 6
MIN_MESSAGES = 50
HOURS = range(24)
GROUPS_PER_PARTITION = 20_000

RHYTHM_PROFILES = Table(
    "rhythm_profiles",
    "cluster int, groups bigint, mean_profile array<double>",
    key=("cluster",),
)


def build_hourly_profiles(messages: DataFrame) -> DataFrame:
    """Return the fraction of messages in each hour of the day, for each group with at least `MIN_MESSAGES`."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in HOURS)
    return (
        messages.select("group_id", F.hour("message_date").alias("hour"))
        .groupBy("group_id")
        .agg(
            count("*").alias("messages"), expr(f"array({hourly_counts_sql}) AS by_hour")
        )
        .filter(col("messages") >= MIN_MESSAGES)
        .selectExpr(
            "group_id",
            "messages",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, n -> n / messages) AS profile",
        )
    )


def with_cluster(profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    profiles = materialize(profiles)
    if (num_groups := profiles.count()) < 2:
        return profiles.withColumn("cluster", lit(0))
    # K-means initialization samples each partition, so deterministic partitioning and ordering make it reproducible.
    repartitioned = profiles.repartition(
        num_groups // GROUPS_PER_PARTITION + 1, "group_id"
    ).sortWithinPartitions("group_id")
    features = array_to_vector("profile")
    model = KMeans(k=num_clusters, seed=1, tol=1e-3, predictionCol="cluster").fit(
        repartitioned.withColumn("features", features)
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def group_rhythm_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign groups to six activity clusters, store the centroids, and return each group's distance to its centroid."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    clustered = materialize(
        with_cluster(build_hourly_profiles(warehouse.read(MESSAGES)))
    )
    centroid = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS mean_profile"
    )
    warehouse.replace(
        RHYTHM_PROFILES,
        clustered.groupBy("cluster").agg(count("*").alias("groups"), centroid),
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, mean_profile, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))"
    return skew_safe_join(
        clustered, warehouse.read(RHYTHM_PROFILES), ["cluster"]
    ).selectExpr(
        "group_id", "messages", "peak_hour", "cluster", f"{distance_expr} AS distance"
    )
