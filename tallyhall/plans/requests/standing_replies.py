"""Render and enqueue the bot's replies to user stats and group rank requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    expr,
    format_string,
    isnotnull,
    lit,
    max_by,
    when,
)

from tallyhall.functions.clock import timestamp_literal
from tallyhall.functions.codes import DEFAULT_LANG
from tallyhall.functions.numbers import local_number
from tallyhall.functions.text import to_string_or_empty
from tallyhall.functions.updates import (
    first_argument,
    is_from_admin,
    is_private,
    is_private_command,
)
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.paging import split_text_into_chunks
from tallyhall.operators.templates import (
    AGE_KEYS,
    borrowing,
    filled,
    local_age,
    with_templates,
)
from tallyhall.plans.boards.group_records import (
    GROUP_RECORDS,
    publish_group_records,
    read_group_records,
)
from tallyhall.plans.boards.user_records import (
    USER_RECORDS,
    publish_user_records,
    read_user_records,
)
from tallyhall.plans.boards.validity import is_expired
from tallyhall.plans.digests.users import MAX_MESSAGE_LENGTH
from tallyhall.plans.ingest.routing import admitted
from tallyhall.plans.ingest.users import resolve_user_languages
from tallyhall.plans.requests.lookups import rank_requests, with_named_group
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import insert_missing
from tallyhall.sources.tables import (
    BOT_USERS,
    CHAT_GROUPS,
    GROUPS_REF,
    MESSAGE_UPDATES,
    REPLY_TEMPLATES,
    TEXT_TEMPLATES,
    AppendOrder,
    Table,
)
from tallyhall.sources.warehouse import Warehouse

# All chunks of a request are enqueued together.
ABOUT_YOU_OUTBOX = Table(
    "about_you_outbox",
    "update_id bigint, chunk_no int, user_id bigint, lang string, body string",
    key=("update_id",),
    layout=AppendOrder("update_id"),
)
GROUP_RANK_OUTBOX = Table(
    "group_rank_outbox",
    "update_id bigint, status string, group_id bigint, lang string, body string",
    key=("update_id",),
    layout=AppendOrder("update_id"),
)

EMPTY_PLACEHOLDER = "\N{EM DASH}"
# The icon that prefixes each metric's line, in display order.
METRIC_ICONS = {
    "messages": "\N{SPEECH BALLOON}",
    "members": "\N{BUSTS IN SILHOUETTE}",
    "votes": "\N{WHITE MEDIUM STAR}",
}


def _age_at_request(computed_at: Column) -> Column:
    return local_age((col("message_date") - computed_at).cast("bigint"))


def parse_user_stats_requests(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Parse '/aboutyou' commands and the equivalent '/start' deep links, adding each requester's `lang`."""
    command = when(col("command") == "start", first_argument()).otherwise(
        col("command")
    )
    stats_updates = updates.filter(is_private() & (command == "aboutyou"))
    requests = stats_updates.select("update_id", "user_id", "message_date").distinct()
    return skew_safe_join(
        requests, resolve_user_languages(updates, users), ["user_id"]
    ).fillna({"lang": DEFAULT_LANG})


def render_user_stats_chunks(
    requests: DataFrame,
    records: DataFrame,
    templates: DataFrame,
    as_of: datetime,
    chunk_size: int = MAX_MESSAGE_LENGTH,
) -> DataFrame:
    """Render the reply to each materialized request from the requester's `records`, in chunks of `chunk_size`.

    Replies to the same user differ only in the trailing data age, so the stats are rendered and chunked once per user.
    Each request then appends its age to the last chunk, which may overflow into additional chunks.
    """
    user_key = ["user_id", "lang"]
    stats = skew_safe_join(
        records.drop("lang"),
        requests.select(*user_key).distinct(),
        ["user_id"],
        "inner",
    )
    line = filled(
        "user_line",
        local_number("group_messages"),
        "username",
        local_number("group_rank"),
    )
    total = filled(
        "user_total", *map(local_number, ["messages", "group_count", "world_rank"])
    )
    templated = with_templates(stats, templates, ["user_line", "user_total"])
    texts = materialize(
        templated.select(
            *user_key,
            "group_messages",
            "group_id",
            line.alias("text"),
            total.alias("sum"),
        )
    )
    totals = texts.select(*user_key, concat(lit("\n"), "sum").alias("text")).distinct()
    order_by = [desc_nulls_last("group_messages"), "group_id"]
    chunks = materialize(
        split_text_into_chunks(
            union_by_name(texts.drop("sum"), totals), user_key, order_by, chunk_size
        )
    )

    last_chunks = chunks.groupBy(*user_key).agg(
        F.max("chunk_no").alias("chunk_no"), max_by("body", "chunk_no").alias("body")
    )
    head_chunks = skew_safe_join(
        requests,
        chunks.join(last_chunks, [*user_key, "chunk_no"], "left_anti"),
        user_key,
        "inner",
    )
    tail_text = concat(
        coalesce("body", lit(f"{EMPTY_PLACEHOLDER}\n")),
        lit("\n"),
        _age_at_request(timestamp_literal(as_of)),
    )
    tail_chunks = (
        with_templates(
            skew_safe_join(requests, last_chunks, user_key), templates, AGE_KEYS
        )
        .withColumn("ending", tail_text)
        .selectExpr(
            "*",
            f"explode(sequence(0, int((length(ending) - 1) DIV {chunk_size}))) AS spill",
        )
        .withColumn("chunk_no", expr("coalesce(chunk_no, 1) + spill"))
        .withColumn(
            "body", expr(f"substring(ending, spill * {chunk_size} + 1, {chunk_size})")
        )
    )
    return head_chunks.select(*ABOUT_YOU_OUTBOX.schema.names).union(
        tail_chunks.select(*ABOUT_YOU_OUTBOX.schema.names)
    )


def parse_group_rank_requests(
    updates: DataFrame,
    groups: DataFrame,
    group_names: DataFrame,
    users: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Parse '/grouprank HANDLE' in private chats and '/grouprank' from group admins, adding the reply `lang`.

    Each request has a `group_id`, or a `problem` if its handle is unknown. Requests with an ambiguous handle are dropped.
    """
    commands = updates.filter("command = 'grouprank'")
    private_requests = rank_requests(
        commands.filter(is_private_command(settings)), "user_id", "message_date"
    )
    resolved_requests = with_named_group(private_requests, group_names).filter(
        "NOT problem <=> 'ambiguous'"
    )
    admin_requests = admitted(
        commands.filter(is_from_admin()), groups, settings
    ).select("update_id", "group_id", "message_date")
    return union_by_name(
        skew_safe_join(
            resolved_requests, resolve_user_languages(updates, users), ["user_id"]
        ),
        skew_safe_join(
            admin_requests.distinct(), groups.select("group_id", "lang"), ["group_id"]
        ),
    ).fillna({"lang": DEFAULT_LANG})


def render_group_rank_replies(
    requests: DataFrame, records: DataFrame, templates: DataFrame, as_of: datetime
) -> DataFrame:
    """Render one line per metric the group is ranked by, including the age of the value at request time."""
    metric_values = {
        "messages": local_number("messages"),
        "members": local_number("members"),
        "votes": format_string("%.1f|(%s)", "average", local_number("votes")),
    }

    def render_line(metric: str) -> Column:
        rank_col = f"{metric}_rank"
        age = _age_at_request(
            col("members_at") if metric == "members" else timestamp_literal(as_of)
        )
        line_format = f"{METRIC_ICONS[metric]} [%s] #%s: %s, %s\n"
        text = format_string(
            line_format,
            to_string_or_empty("region"),
            local_number(rank_col),
            metric_values[metric],
            age,
        )
        return when(isnotnull(rank_col), text)

    joined = skew_safe_join(
        requests, records.withColumn("is_ranked", lit(True)), ["group_id"]
    )
    body = (
        when(isnotnull("problem"), filled("vote_unknown"))
        .when(col("is_ranked"), concat_ws("", *map(render_line, METRIC_ICONS)))
        .otherwise(EMPTY_PLACEHOLDER)
    )
    status = expr("coalesce(problem, IF(is_ranked, 'ranked', 'unranked')) AS status")
    return with_templates(joined, templates, ["vote_unknown", *AGE_KEYS]).select(
        "update_id", status, "group_id", "lang", body.alias("body")
    )


def about_you_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enqueue a reply to every request for a user's own weekly stats, as ready-to-send messages."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    as_of = settings.as_of
    if is_expired(store.read(USER_RECORDS), as_of):
        publish_user_records(store, as_of)
    requests = materialize(
        parse_user_stats_requests(store.read(MESSAGE_UPDATES), store.read(BOT_USERS))
    )
    chunks = render_user_stats_chunks(
        requests,
        read_user_records(store, as_of, requests),
        store.read(TEXT_TEMPLATES),
        as_of,
    )
    insert_missing(store, ABOUT_YOU_OUTBOX, chunks)
    return store.read(ABOUT_YOU_OUTBOX)


def group_rank_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enqueue a reply to every group rank request, whether sent in a private chat or in the group."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    as_of = settings.as_of
    if is_expired(store.read(GROUP_RECORDS), as_of):
        publish_group_records(store, as_of)
    input_dfs = map(store.read, (MESSAGE_UPDATES, CHAT_GROUPS, GROUPS_REF, BOT_USERS))
    requests = materialize(parse_group_rank_requests(*input_dfs, settings))
    templates = borrowing(
        store.read(TEXT_TEMPLATES), store.read(REPLY_TEMPLATES), ["vote_unknown"]
    )
    replies = render_group_rank_replies(
        requests, read_group_records(store, as_of, requests), templates, as_of
    )
    insert_missing(store, GROUP_RANK_OUTBOX, replies)
    return store.read(GROUP_RANK_OUTBOX)
