"""Backfill the message log from a batch of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators.joins import skew_safe_join
from tallyhall.plans.ingest.flood import posts_of
from tallyhall.session import materialize_with_count, materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.message_index import LOG_INDEX, MESSAGE_ID
from tallyhall.sources.tables import MESSAGES, MESSAGE_UPDATES
from tallyhall.sources.warehouse import Warehouse


def append_to_log(store: Warehouse, messages: DataFrame) -> None:
    """Atomically append messages and update the log index. The messages must not already be in the log."""
    with store.atomic() as txn:
        txn.append(MESSAGES, messages)
        LOG_INDEX.note(txn, messages)


def backfill_log(store: Warehouse, updates: DataFrame) -> DataFrame:
    """Append each new message's first occurrence, skipping flood and ban checks, and return each update's `effect`."""
    posts = posts_of(updates)
    first_update_ids = materialize_with_count(
        posts.groupBy(*MESSAGE_ID).agg(F.min("update_id").alias("first_id"))
    )
    existing_keys = LOG_INDEX.find(store, first_update_ids).selectExpr(
        *MESSAGE_ID, "true AS logged"
    )
    classified_posts = materialize(
        skew_safe_join(
            posts.distinct(),
            first_update_ids.join(existing_keys, MESSAGE_ID, "left"),
            MESSAGE_ID,
        ).selectExpr(
            *posts.columns,
            "CASE WHEN logged THEN 'in_log' WHEN update_id = first_id THEN 'appended' ELSE 'repeat' END AS effect",
        )
    )
    append_to_log(store, classified_posts.filter("effect = 'appended'"))
    return classified_posts


def message_log_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the log and classify each update as appended, a duplicate within the batch, or already logged."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    return backfill_log(store, store.read(MESSAGE_UPDATES))
