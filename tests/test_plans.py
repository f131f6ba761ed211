"""Physical plan properties that the jobs rely on to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.ordered import look_back
from tallyhall.plans.boards.posters import top_users_per_group
from tallyhall.session import materialize_keys
from tests.support import spark_conf

LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, with automatic broadcast joins disabled."""
    with spark_conf(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 90_000, numPartitions=12).selectExpr(
            "id", "IF(id % 3 = 0, -1, id % 1000) AS key"
        )


def test_join_with_totals_splits_skewed_partition(skewed, final_plan):
    totals_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    shares_df = (
        skew_safe_join(skewed, totals_df, ["key"])
        .groupBy("key")
        .agg(expr("max(id / total)"))
    )
    assert "skew=true" in final_plan(shares_df)


def test_running_total_for_hot_key_is_distributed_across_partitions(skewed):
    running_totals_df = look_back(skewed, ["key"], ["id"], sums={"before": col("id")})
    partition_counts_df = (
        running_totals_df.filter("before >= 0")
        .groupBy(spark_partition_id())
        .agg(count_if(col("key") == -1))
    )
    assert (
        max(hot_key_count for _, hot_key_count in partition_counts_df.collect())
        < 15_000
    )


def test_keys_are_broadcast_only_up_to_threshold(skewed, final_plan, monkeypatch):
    monkeypatch.setattr("tallyhall.session.MAX_BROADCAST_KEYS", 10)
    for count, is_broadcast in ((10, True), (11, False)):
        keys_df = materialize_keys(skewed.select("id").filter(col("id") < count))
        assert (
            "Broadcast"
            in final_plan(skew_safe_join(skewed, keys_df, ["id"], "left_semi"))
        ) == is_broadcast


def test_top_users_scans_messages_once_and_limits_before_shuffle(
    spark, sample_dir, final_plan
):
    plan = final_plan(top_users_per_group(spark, sample_dir))
    (scan,) = re.findall(r"FileScan parquet \[group_id.*", plan)
    assert "GreaterThanOrEqual(message_date" in scan
    assert "msg_id" not in scan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
