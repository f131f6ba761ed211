"""Register users who send private messages to the bot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, min_by, struct

from tallyhall.functions.codes import guessed_lang
from tallyhall.functions.updates import is_private, last_non_null
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import merge
from tallyhall.sources.tables import BOT_USERS, MESSAGE_UPDATES
from tallyhall.sources.warehouse import Warehouse


def aggregate_private_messages(updates: DataFrame) -> DataFrame:
    """Return each user's `first` private message and latest message date and language tag. Supports streaming input."""
    message_struct = struct(
        "update_id",
        "message_date",
        "command",
        guessed_lang("sender.language_code").alias("lang"),
    )
    return (
        updates.filter(is_private())
        .groupBy("user_id")
        .agg(
            min_by(message_struct, "update_id").alias("first"),
            max_by("message_date", "update_id").alias("message_date"),
            last_non_null(col("sender.language_code")).alias("tg_lang"),
        )
    )


def register_users(store: Warehouse, contacts: DataFrame) -> None:
    """Upsert users, inferring the language and region of new ones and clearing `bot_blocked` for every sender.

    Each row stores the ID of the update that created it, so its registration columns can be corrected if an
    earlier update arrives late.
    """
    registration_values = {
        "lang": "new.first.lang",
        "region": "new.first.lang",
        "registered_at": "new.first.message_date",
        "registering_update_id": "new.first.update_id",
    }
    common_values = {
        "bot_blocked": "false",
        "message_date": "new.message_date",
        "tg_lang": "coalesce(new.tg_lang, old.tg_lang)",
    }
    late_arrival_corrections = {
        name: f"IF(new.first.update_id < old.registering_update_id, {value}, old.{name})"
        for name, value in registration_values.items()
    }
    merge(
        store,
        BOT_USERS,
        contacts,
        update=common_values | late_arrival_corrections,
        insert=common_values | registration_values | {"weekly_own_digest": "true"},
    )


def resolve_user_languages(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's `lang`: the stored value if registered, otherwise inferred from their first private message."""
    inferred_langs = (
        aggregate_private_messages(updates)
        .join(users, "user_id", "left_anti")
        .select("user_id", "first.lang")
    )
    return users.select("user_id", "lang").union(inferred_langs)


def find_new_users(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Return unregistered users whose first private message is /start."""
    start_senders = aggregate_private_messages(updates).filter(
        "first.command = 'start'"
    )
    return start_senders.join(users, "user_id", "left_anti").selectExpr(
        "user_id", "first.update_id", "first.message_date", "first.lang AS guessed_lang"
    )


def first_seen_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the users who start the bot for the first time, with the language to greet them in."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    return find_new_users(store.read(MESSAGE_UPDATES), store.read(BOT_USERS))
