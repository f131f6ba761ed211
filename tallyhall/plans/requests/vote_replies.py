"""Render and enqueue the bot's replies to requests to rate a group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from tallyhall.functions.codes import DEFAULT_LANG
from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.templates import (
    MONTH_KEYS,
    borrowing,
    filled,
    local_date,
    with_templates,
)
from tallyhall.plans.ingest.users import resolve_user_languages
from tallyhall.plans.requests.lookups import vote_prompts
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import insert_missing
from tallyhall.sources.tables import (
    BOT_USERS,
    CHAT_GROUPS,
    GROUPS_REF,
    MESSAGE_UPDATES,
    REPLY_TEMPLATES,
    TEXT_TEMPLATES,
    VOTES,
    AppendOrder,
    Table,
)
from tallyhall.sources.warehouse import Warehouse

VOTE_PROMPT_OUTBOX = Table(
    "vote_prompt_outbox",
    "update_id bigint, user_id bigint, status string, lang string, body string",
    key=("update_id",),
    layout=AppendOrder("update_id"),
)
VOTE_TEMPLATE_KEYS = ("vote_unknown", "vote_group", "vote_ask", "vote_earlier", "date")


def render_vote_replies(
    prompts: DataFrame, languages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Render each prompt in the requester's language, dropping those whose handle matches multiple groups."""
    with_lang = skew_safe_join(
        prompts.filter("status != 'ambiguous'"), languages, ["user_id"]
    ).fillna({"lang": DEFAULT_LANG})
    previous_vote = filled("vote_earlier", "stars", local_date("vote_date"))
    question = when(col("status") == "voted", previous_vote).otherwise(
        filled("vote_ask")
    )
    prompt = concat(filled("vote_group", "group_id", "username", "title"), question)
    body = when(col("status") == "unknown", filled("vote_unknown")).otherwise(prompt)
    return with_templates(
        with_lang, templates, [*VOTE_TEMPLATE_KEYS, *MONTH_KEYS]
    ).select("update_id", "user_id", "status", "lang", body.alias("body"))


def vote_prompt_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enqueue a reply to every request to rate a group, including the star rating and date of any previous vote."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    prompts = vote_prompts(
        *map(store.read, (MESSAGE_UPDATES, CHAT_GROUPS, GROUPS_REF, VOTES))
    )
    languages = resolve_user_languages(
        store.read(MESSAGE_UPDATES), store.read(BOT_USERS)
    )
    templates = borrowing(
        store.read(REPLY_TEMPLATES), store.read(TEXT_TEMPLATES), MONTH_KEYS
    )
    insert_missing(
        store, VOTE_PROMPT_OUTBOX, render_vote_replies(prompts, languages, templates)
    )
    return store.read(VOTE_PROMPT_OUTBOX)
