"""Track heavy hitters, the accounts that post a large share of a region's messages, with a fixed number of counters.

Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). A counter never
overestimates, and underestimates by at most 1 / MAX_COUNTERS of the region's messages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ranking import top_n_per_group
from tallyhall.plans.boards.measures import count_messages_per_poster
from tallyhall.session import run_concurrently, materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import CHAT_GROUPS, MESSAGES, Table
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.runner import read_input_stream, run_stream

MAX_COUNTERS = 1000

POSTER_COUNTERS = Table(
    "poster_counters",
    "lang string, user_id bigint, messages bigint",
    key=("lang", "user_id"),
)
REGION_MESSAGES = Table(
    "region_messages", "lang string, messages bigint", key=("lang",)
)


def add_to_counters(
    store: Warehouse, messages: DataFrame, counters: int = MAX_COUNTERS
) -> None:
    """Merge a batch's exact counts into the summary, then subtract each region's k-th largest count (k = `counters`)."""
    regions = (
        store.read(CHAT_GROUPS).filter("lang IS NOT NULL").select("group_id", "lang")
    )
    counts = materialize(
        skew_safe_join(
            count_messages_per_poster(messages), regions, ["group_id"], "inner"
        ).drop("group_id")
    )

    def merge_counts(table: Table) -> DataFrame:
        return (
            union_by_name(store.read(table), counts)
            .groupBy(*table.key)
            .agg(F.sum("messages").alias("messages"))
        )

    decrement = F.max(expr(f"IF(position = {counters}, messages, 0)")).over(
        Window.partitionBy("lang")
    )
    top_counters = top_n_per_group(
        merge_counts(POSTER_COUNTERS), ["lang"], [desc("messages"), "user_id"], counters
    )
    decremented_counters = top_counters.withColumn(
        "messages", col("messages") - decrement
    ).filter("messages > 0")
    run_concurrently(
        store.spark,
        lambda: store.replace(POSTER_COUNTERS, decremented_counters),
        lambda: store.replace(REGION_MESSAGES, merge_counts(REGION_MESSAGES)),
    )


def heavy_posters(store: Warehouse, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return every poster with over 2 / `counters` of a region's messages, and none with under 1 / `counters`."""
    totals = store.read(REGION_MESSAGES).withColumnRenamed(
        "messages", "region_messages"
    )
    return (
        store.read(POSTER_COUNTERS)
        .join(totals, "lang")
        .filter(f"messages * {counters} > region_messages")
    )


def heavy_posters_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track and return the accounts that post more than about 0.1% of a region's messages."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    messages = read_input_stream(store, MESSAGES, settings).select(
        "group_id", "user_id"
    )
    run_stream(store, "heavy_posters", messages, add_to_counters, settings)
    return heavy_posters(store)
