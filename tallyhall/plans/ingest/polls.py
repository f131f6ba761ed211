"""Parse the chat service's raw poll responses and ingest them as typed updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    md5,
    min_by,
    struct,
    when,
)

from tallyhall.functions.clock import MICROS_PER_SECOND, from_epoch_seconds
from tallyhall.session import run_concurrently, materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import insert_missing
from tallyhall.sources.tables import POLL_RESPONSES, AppendOrder, Table
from tallyhall.sources.warehouse import Warehouse

POLLED_UPDATES = Table(
    "polled_updates",
    """update_id bigint, poll_id bigint, kind string, user_id bigint, chat_id bigint, chat_type string,
    msg_id bigint, message_date timestamp_ntz, content string""",
    key=("update_id",),
    layout=AppendOrder("update_id"),
)
QUARANTINED_POLLS = Table(
    "quarantined_polls",
    "poll_id bigint, position int, reason string, record string",
    key=("poll_id", "position"),
    layout=AppendOrder("poll_id"),
)
WHOLE_BODY_POSITION = -1

# Read elements as strings first, so one malformed element does not invalidate the rest of the array.
RESPONSE_SCHEMA = "struct<ok: boolean, result: array<string>, end_of: string>"
UPDATE_SCHEMA = """
    update_id bigint,
    message struct<message_id: bigint, date: bigint, chat: struct<id: bigint, type: string>,
                   from: struct<id: bigint>, text: string>,
    callback_query struct<from: struct<id: bigint>, data: string>
"""
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Largest absolute epoch offset, in seconds, that fits in a Spark timestamp.
MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per result element of a valid body, and a single row with `fault` set per invalid body."""
    # The parser stops after the first JSON value, so wrap the body in an array with a sentinel to detect trailing text.
    # The sentinel is the body's MD5 hash, which the body itself cannot contain.
    wrapped_body = concat(
        lit("["), "body", lit(',{"end_of":"'), md5("body"), lit('"}]')
    )
    parsed_body = from_json(
        wrapped_body, f"array<{RESPONSE_SCHEMA}>", STRICT_JSON_OPTIONS
    )
    # A double-encoded update parses to the same string as a real one; a second parse as variant tells them apart.
    variant_expr = r"""IF(contains(body, '\\"update_id'), try_variant_get(try_parse_json(body), '$.result', 'array<variant>'),
                   NULL) AS typed"""
    validated = responses.withColumn("listed", parsed_body).selectExpr(
        "poll_id",
        "body",
        "get(listed, 0).result AS result",
        variant_expr,
        """CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
                WHEN NOT get(listed, 1).end_of <=> md5(body) THEN 'not_a_json_object'
                WHEN listed[0].ok IS NOT TRUE THEN 'not_ok'
                WHEN listed[0].result IS NULL THEN 'no_result_list' END AS fault""",
    )
    return validated.selectExpr(
        "*", "posexplode(IF(fault IS NULL, result, array(body))) AS (index, record)"
    ).selectExpr(
        "poll_id",
        f"IF(fault IS NULL, index, {WHOLE_BODY_POSITION}) AS position",
        "record",
        "coalesce(fault, IF(schema_of_variant(get(typed, index)) = 'STRING', 'not_an_object', NULL)) AS fault",
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each element into typed columns, setting a rejection `reason` on invalid elements and bodies."""
    parsed_update = from_json(
        expr("IF(fault IS NULL, record, NULL)"), UPDATE_SCHEMA, STRICT_JSON_OPTIONS
    )
    flattened = (
        explode_responses(responses)
        .withColumn("update", parsed_update)
        .select("*", "update.*")
    )
    classified = flattened.selectExpr(
        "*",
        """CASE WHEN message.message_id IS NOT NULL AND message.date IS NOT NULL
                 AND message.chat.id IS NOT NULL AND message.from.id IS NOT NULL THEN 'message'
                WHEN callback_query.from.id IS NOT NULL THEN 'button' END AS kind""",
    ).withColumn("message", expr("IF(kind = 'message', message, NULL)"))
    epoch_seconds = col("message.date")
    message_date = when(
        epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        from_epoch_seconds(epoch_seconds),
    )
    return classified.withColumn("message_date", message_date).selectExpr(
        "poll_id",
        "position",
        "record",
        """coalesce(fault, CASE WHEN update_id IS NULL THEN 'no_update_id'
                                WHEN kind IS NULL THEN 'no_complete_message_or_button'
                                WHEN kind = 'message' AND message_date IS NULL THEN 'impossible_date' END) AS reason""",
        "update_id",
        "kind",
        "coalesce(message.from.id, callback_query.from.id) AS user_id",
        "message.chat.id AS chat_id",
        "message.chat.type AS chat_type",
        "message.message_id AS msg_id",
        "message_date",
        "IF(kind = 'message', message.text, callback_query.data) AS content",
    )


def ingest_responses(store: Warehouse, responses: DataFrame) -> None:
    """Insert valid updates, deduplicated to the first occurrence of each `update_id`, and quarantine invalid records."""
    parsed = materialize(
        parse_responses(responses).withColumn(
            "record", expr("nvl2(reason, record, NULL)")
        )
    )
    first_occurrence = min_by(
        struct(*POLLED_UPDATES.schema.names), struct("poll_id", "position")
    )
    updates = (
        parsed.filter("reason IS NULL")
        .groupBy("update_id")
        .agg(first_occurrence.alias("first"))
        .select("first.*")
    )
    with store.atomic() as txn:
        run_concurrently(
            store.spark,
            lambda: insert_missing(txn, POLLED_UPDATES, updates),
            lambda: insert_missing(
                txn, QUARANTINED_POLLS, parsed.filter("reason IS NOT NULL")
            ),
        )


def poll_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest the raw poll responses and return the table of deduplicated, typed updates."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    ingest_responses(store, store.read(POLL_RESPONSES))
    return store.read(POLLED_UPDATES)
