"""Upsert the group table and the group and user name reference tables from group messages.

Conflicts are resolved by arrival order: the highest `update_id` wins, regardless of the message date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, min_by

from tallyhall.functions.updates import is_from_group, last_non_null
from tallyhall.plans.ingest.routing import admitted, with_ban_check
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import merge
from tallyhall.sources.tables import CHAT_GROUPS, GROUPS_REF, MESSAGE_UPDATES, USERS_REF
from tallyhall.sources.warehouse import Warehouse


def upsert_group_activity(
    store: Warehouse, updates: DataFrame, settings: Settings
) -> None:
    """Insert new groups and update each group's last activity. Private or banned groups are marked as left."""
    group_updates = with_ban_check(
        updates.filter(is_from_group()), store.read(CHAT_GROUPS), settings
    )
    activity = (
        group_updates.withColumn(
            "served_id", expr("IF(group_username IS NULL OR banned, NULL, update_id)")
        )
        .groupBy("group_id")
        .agg(
            min_by("message_date", "served_id").alias("first_date"),
            max_by("message_date", "served_id").alias("last_date"),
            expr("max(served_id) <=> max(update_id) AS stays"),
        )
    )
    merge(
        store,
        CHAT_GROUPS,
        activity,
        update={
            "last_date": "coalesce(new.last_date, old.last_date)",
            "bot_inside": "new.stays",
        },
        insert={
            "nsfw": "false",
            "weekly_digest": "true",
            "joined_the_bot": "new.first_date",
            "last_date": "new.last_date",
            "bot_inside": "new.stays",
        },
        insert_if="new.first_date IS NOT NULL",
    )


def upsert_group_names(store: Warehouse, admitted_updates: DataFrame) -> None:
    latest_names_expr = expr(
        "max_by(struct(group_title AS title, group_username AS username, message_date), update_id)"
    )
    latest = admitted_updates.groupBy("group_id").agg(latest_names_expr.alias("seen"))
    values = {
        name: f"new.seen.{name}" for name in ("title", "username", "message_date")
    }
    merge(store, GROUPS_REF, latest, update=values, insert=values)


def upsert_poster_names(store: Warehouse, admitted_updates: DataFrame) -> None:
    """Upsert the latest names, including nulls. Keep the last non-null language tag, as it is not always sent."""
    latest = admitted_updates.groupBy("user_id").agg(
        max_by("sender", "update_id").alias("sender"),
        max_by("message_date", "update_id").alias("message_date"),
        last_non_null(col("sender.language_code")).alias("tg_lang"),
    )
    values = {
        "name": "new.sender.first_name",
        "last_name": "new.sender.last_name",
        "username": "new.sender.username",
        "tg_lang": "coalesce(new.tg_lang, old.tg_lang)",
        "message_date": "new.message_date",
    }
    merge(store, USERS_REF, latest, update=values, insert=values)


def mark_groups_left(store: Warehouse, groups: DataFrame) -> None:
    """Record that the bot is no longer in these groups."""
    merge(
        store,
        CHAT_GROUPS,
        groups.select("group_id").distinct(),
        update={"bot_inside": "false"},
    )


def groups_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the incoming messages to the group table and return it."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    upsert_group_activity(store, store.read(MESSAGE_UPDATES), settings)
    return store.read(CHAT_GROUPS)


def groups_ref_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each group's latest title and username, and return the reference table."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    upsert_group_names(
        store, admitted(store.read(MESSAGE_UPDATES), store.read(CHAT_GROUPS), settings)
    )
    return store.read(GROUPS_REF)


def users_ref_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each poster's latest names and return the reference table."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    upsert_poster_names(
        store, admitted(store.read(MESSAGE_UPDATES), store.read(CHAT_GROUPS), settings)
    )
    return store.read(USERS_REF)
