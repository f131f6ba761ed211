"""Track each group's latest member count and its change from the previous sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhall.operators.ranking import top_n_per_group
from tallyhall.session import materialize_with_count
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import get_existing_rows, upsert
from tallyhall.sources.tables import MEMBER_COUNTS, HashBucketing, Table
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.runner import read_input_stream, run_stream

LATEST_MEMBERS = Table(
    "latest_members",
    f"{MEMBER_COUNTS.columns}, previous_amount int, previous_date timestamp_ntz, change bigint",
    key=("group_id",),
    layout=HashBucketing("group_id"),
)


def merge_latest_two_samples(existing_df: DataFrame, samples: DataFrame) -> DataFrame:
    """Merge samples into the existing rows, keeping the latest two per group. Timestamp ties take the largest amount."""
    existing_samples = existing_df.selectExpr(
        "group_id",
        "stack(2, amount, updated_date, previous_amount, previous_date) AS (amount, updated_date)",
    )
    all_samples = existing_samples.dropna().unionByName(samples)
    deduplicated_samples = all_samples.groupBy("group_id", "updated_date").agg(
        F.max("amount").alias("amount")
    )
    return (
        top_n_per_group(deduplicated_samples, ["group_id"], [desc("updated_date")], 2)
        .groupBy("group_id")
        .agg(
            expr("max(IF(position = 1, amount, NULL)) AS amount"),
            F.max("updated_date").alias("updated_date"),
            expr("max(IF(position = 2, amount, NULL)) AS previous_amount"),
            expr("max(IF(position = 2, updated_date, NULL)) AS previous_date"),
        )
        .withColumn("change", col("amount").cast("bigint") - col("previous_amount"))
    )


def add_samples(store: Warehouse, samples: DataFrame) -> None:
    group_ids = materialize_with_count(samples.select("group_id").distinct())
    upsert(
        store,
        LATEST_MEMBERS,
        merge_latest_two_samples(
            get_existing_rows(store, LATEST_MEMBERS, group_ids), samples
        ),
    )


def members_latest_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each group's two latest member counts, tolerating duplicate and out-of-order samples."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    run_stream(
        store,
        "latest_members",
        read_input_stream(store, MEMBER_COUNTS, settings),
        add_samples,
        settings,
    )
    return store.read(LATEST_MEMBERS)
