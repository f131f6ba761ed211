"""Track conversions from vote link opens to votes.

A stream-stream outer join requires watermarks and would drop late rows. Instead, both streams are unioned into one
event table, and each micro-batch recomputes the matches for its own and adjacent days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lower

from tallyhall.functions.updates import (
    ID_PATTERN,
    extract_number,
    first_argument,
    is_private,
)
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ordered import look_back
from tallyhall.plans.ingest.votes import ratings
from tallyhall.plans.requests.lookups import VOTE_LINK
from tallyhall.session import run_concurrently, materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import filter_new_rows, upsert
from tallyhall.sources.tables import (
    BUTTON_PRESSES,
    MESSAGE_UPDATES,
    DayPartitioning,
    Table,
)
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.runner import read_input_stream, run_stream

CONVERSION_WINDOW = "INTERVAL 10 MINUTES"
VOTER_KEY = ["user_id", "group_id"]

# `vote` is set for ratings and null for link opens.
LINK_EVENTS = Table(
    "vote_link_events",
    "update_id bigint, is_opening boolean, user_id bigint, group_id bigint, at timestamp_ntz, vote smallint",
    key=("update_id", "is_opening"),
    layout=DayPartitioning("at"),
)
CONVERSIONS = Table(
    "vote_conversions",
    "update_id bigint, user_id bigint, group_id bigint, opened_at timestamp_ntz, vote smallint, voted_at timestamp_ntz",
    key=("update_id",),
    layout=DayPartitioning("opened_at"),
)


def build_link_events(updates: DataFrame, presses: DataFrame) -> DataFrame:
    group_id = extract_number(lower(first_argument()), f"{VOTE_LINK}({ID_PATTERN})")
    start_commands = updates.filter(
        is_private() & (col("command") == "start")
    ).withColumn("group_id", group_id)
    link_opens = start_commands.filter("group_id IS NOT NULL")
    return union_by_name(
        link_opens.selectExpr(
            "update_id", "true AS is_opening", *VOTER_KEY, "message_date AS at"
        ),
        ratings(presses).selectExpr(
            "update_id", "false AS is_opening", *VOTER_KEY, "vote_date AS at", "vote"
        ),
    )


def match_opens_to_ratings(events: DataFrame) -> DataFrame:
    """Match each link open to the next rating within the conversion window, using an ordered scan instead of a join."""
    descending_order = [desc("at"), "is_opening", desc("update_id")]
    with_next_rating = look_back(
        events,
        VOTER_KEY,
        descending_order,
        lasts={"next": expr("IF(is_opening, NULL, struct(vote, at))")},
    )
    return (
        with_next_rating.filter("is_opening")
        .withColumn(
            "match", expr(f"IF(next.at <= at + {CONVERSION_WINDOW}, next, NULL)")
        )
        .selectExpr(
            "update_id",
            *VOTER_KEY,
            "at AS opened_at",
            "match.vote",
            "match.at AS voted_at",
        )
    )


def load_related_events(store: Warehouse, new_events: DataFrame) -> DataFrame:
    """Load the stored link opens that `new_events` may affect, and the stored ratings any of the opens may match.

    An event can affect opens on the same or the previous day, and those can match ratings up to the following day.
    """
    lookup_days = (
        new_events.selectExpr(*VOTER_KEY, "at", "explode(array(-1, 0, 1)) AS shift")
        .groupBy(*VOTER_KEY, expr("date(at) + shift AS day"))
        .agg(expr("min(shift) < 1 AS may_change"))
    )
    stored_events = store.read_near(
        LINK_EVENTS, lookup_days.selectExpr("day AS at")
    ).withColumn("day", expr("date(at)"))
    return (
        skew_safe_join(stored_events, lookup_days, [*VOTER_KEY, "day"], "inner")
        .filter("may_change OR NOT is_opening")
        .select(*new_events.columns)
    )


def match_link_events(store: Warehouse, events: DataFrame) -> None:
    new_events = materialize(filter_new_rows(store, LINK_EVENTS, events.distinct()))
    related_events = load_related_events(store, new_events)
    run_concurrently(
        store.spark,
        lambda: store.append(LINK_EVENTS, new_events),
        lambda: upsert(
            store,
            CONVERSIONS,
            match_opens_to_ratings(union_by_name(related_events, new_events)),
        ),
    )


def vote_conversion_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each vote link open to the first star rating within the next ten minutes, if any."""
    store = Warehouse(spark, data_dir, settings.warehouse)
    events = build_link_events(
        read_input_stream(store, MESSAGE_UPDATES, settings),
        read_input_stream(store, BUTTON_PRESSES, settings),
    )
    run_stream(store, "vote_conversions", events, match_link_events, settings)
    return store.read(CONVERSIONS)
