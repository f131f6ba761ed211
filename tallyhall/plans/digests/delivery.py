"""Process digest delivery results and exclude recipients who rejected a digest from future deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tallyhall.plans.ingest.directory import mark_groups_left
from tallyhall.plans.upkeep.calls import record_failures
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import merge
from tallyhall.sources.tables import BOT_USERS, CHAT_GROUPS, SERVICE_REPLIES
from tallyhall.sources.warehouse import Warehouse


def mark_users_blocked(store: Warehouse, users: DataFrame) -> None:
    """Record that these users have blocked the bot."""
    merge(
        store,
        BOT_USERS,
        users.select("user_id").distinct(),
        update={"bot_blocked": "true"},
    )


def filter_digest_replies(replies: DataFrame) -> DataFrame:
    return replies.filter("action IN ('user_digest', 'group_digest')")


def apply_delivery_results(store: Warehouse, replies: DataFrame) -> None:
    """Mark recipients unreachable on any `unauthorized` reply, even if a retry succeeded. Only log other failures."""
    digest_replies = filter_digest_replies(replies)
    unauthorized = digest_replies.filter("outcome = 'unauthorized'")
    with store.atomic() as txn:
        run_concurrently(
            store.spark,
            lambda: mark_users_blocked(
                txn, unauthorized.filter("action = 'user_digest'")
            ),
            lambda: mark_groups_left(
                txn, unauthorized.filter("action = 'group_digest'")
            ),
            lambda: record_failures(
                txn, digest_replies.filter("outcome NOT IN ('ok', 'unauthorized')")
            ),
        )


def build_delivery_report(
    replies: DataFrame, users: DataFrame, groups: DataFrame
) -> DataFrame:
    attempts = filter_digest_replies(replies).selectExpr(
        "IF(action = 'user_digest', 'user', 'group') AS kind",
        "IF(action = 'user_digest', user_id, group_id) AS recipient_id",
        "reply_id",
        "outcome",
    )
    outcomes = (
        attempts.distinct()
        .groupBy("kind", "recipient_id")
        .agg(
            count("*").alias("attempts"),
            expr("bool_or(outcome = 'ok') AS delivered"),
            expr("bool_or(outcome = 'unauthorized') AS refused"),
        )
    )
    recipients = users.selectExpr(
        "'user' AS kind", "user_id AS recipient_id", "NOT bot_blocked AS reachable"
    ).union(groups.selectExpr("'group'", "group_id", "bot_inside"))
    return outcomes.join(recipients, ["kind", "recipient_id"])


def digest_delivery_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mark users and groups that rejected their digest, and return the delivery status of each known recipient."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    replies = store.read(SERVICE_REPLIES)
    apply_delivery_results(store, replies)
    return build_delivery_report(
        replies, store.read(BOT_USERS), store.read(CHAT_GROUPS)
    )
