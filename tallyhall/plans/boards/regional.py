"""Regional leaderboards that rank groups by votes, messages and members."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhall.functions.clock import epoch_seconds, start_of_week
from tallyhall.functions.codes import REGIONS
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ranking import with_rank, with_distributed_rank
from tallyhall.plans.boards.measures import (
    LeaderboardMetrics,
    get_latest_samples,
    count_messages,
    filter_visible_groups,
    aggregate_votes,
    compute_weighted_scores,
)
from tallyhall.plans.boards.validity import (
    CACHE_TIMESTAMP_COLUMNS,
    with_expiry,
    filter_unexpired,
)
from tallyhall.session import materialize, materialize_keys
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.merges import delete_and_insert
from tallyhall.sources.tables import (
    CHAT_GROUPS,
    GROUPS_REF,
    MEMBER_COUNTS,
    MESSAGES,
    VOTES,
    ValuePartitioning,
    Table,
)
from tallyhall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Leaderboard:
    """A leaderboard definition, identified by `code` in button payloads and requested with the bot `command`.

    `figures` is the DDL schema of the metric columns, and `score` is the column to rank by. `measure` joins those
    metrics to the visible groups, dropping groups that have none.
    """

    name: str
    code: str
    command: str
    figures: str
    score: str
    refresh_seconds: int
    measure: Callable[[DataFrame, LeaderboardMetrics], DataFrame]

    @property
    def valid_seconds(self) -> int:
        """Cache TTL: twice the refresh interval, so rankings do not expire between refreshes."""
        return 2 * self.refresh_seconds

    @cached_property
    def table(self) -> Table:
        return Table(
            f"{self.name}_leaderboard",
            f"""group_id bigint, lang string, rank bigint, {self.figures}, title string, username string,
            nsfw boolean, category string, joined_epoch bigint, {CACHE_TIMESTAMP_COLUMNS}""",
            key=("group_id",),
            layout=ValuePartitioning("lang", REGIONS),
        )


def _compute_vote_metrics(groups: DataFrame, measures: LeaderboardMetrics) -> DataFrame:
    return compute_weighted_scores(measures.votes.join(groups, "group_id"))


def _compute_message_metrics(
    groups: DataFrame, measures: LeaderboardMetrics
) -> DataFrame:
    return (
        measures.week.groupBy("group_id")
        .agg(F.sum("messages").alias("messages"))
        .join(groups, "group_id")
    )


def _compute_member_metrics(
    groups: DataFrame, measures: LeaderboardMetrics
) -> DataFrame:
    return measures.samples.join(groups, "group_id")


VOTES_BOARD = Leaderboard(
    "votes",
    "vl",
    "leadervote",
    "votes bigint, average double, score double",
    "score",
    180,
    _compute_vote_metrics,
)
MESSAGES_BOARD = Leaderboard(
    "messages",
    "ml",
    "leadermessage",
    "messages bigint",
    "messages",
    180,
    _compute_message_metrics,
)
MEMBERS_BOARD = Leaderboard(
    "members",
    "mml",
    "leadermember",
    "members int",
    "members",
    600,
    _compute_member_metrics,
)
BOARDS = (VOTES_BOARD, MESSAGES_BOARD, MEMBERS_BOARD)


def compute_full_metrics(store: Warehouse, as_of: datetime) -> LeaderboardMetrics:
    """Recompute the metrics from the current week's messages, all votes and all member count samples."""
    weekly_counts = count_messages(
        store.read_after(MESSAGES, start_of_week(as_of)), "group_id"
    )
    return LeaderboardMetrics(
        weekly_counts,
        aggregate_votes(store.read(VOTES)),
        get_latest_samples(store.read(MEMBER_COUNTS)),
    )


def compute_rankings(
    store: Warehouse,
    boards: Sequence[Leaderboard],
    as_of: datetime,
    groups: DataFrame | None = None,
    measures: LeaderboardMetrics | None = None,
) -> DataFrame:
    """Return one row per `board` and visible group, with the board's metrics and the group's `rank`.

    All boards are ranked in one pass. Pass `groups` to limit the work to a subset of complete regions, and
    precomputed `measures` to avoid scanning the messages, votes and member count samples.
    """
    groups = filter_visible_groups(
        store.read(CHAT_GROUPS) if groups is None else groups, as_of
    )
    visible_groups = groups.select(
        "group_id", "lang", "nsfw", "category", "joined_the_bot"
    )
    measures = measures or compute_full_metrics(store, as_of)
    board_metrics = [
        board.measure(visible_groups, measures).selectExpr(
            "*",
            f"'{board.name}' AS board",
            f"CAST({board.score} AS DOUBLE) AS standing",
        )
        for board in boards
    ]
    scores = materialize(union_by_name(*board_metrics))
    partition_cols = ["board", "lang"]
    if list(boards) == [MESSAGES_BOARD]:
        return with_rank(scores, partition_cols, ["standing"])
    return with_distributed_rank(scores, partition_cols, "standing")


def with_group_names(store: Warehouse, rankings: DataFrame) -> DataFrame:
    """Add each group's title and username."""
    return rankings.join(
        store.read(GROUPS_REF).select("group_id", "title", "username"),
        "group_id",
        "left",
    )


def _build_cache_rows(
    store: Warehouse, rankings: DataFrame, as_of: datetime, ttl_seconds: int
) -> DataFrame:
    return with_expiry(
        with_group_names(store, rankings).withColumn(
            "joined_epoch", epoch_seconds("joined_the_bot")
        ),
        as_of,
        ttl_seconds,
    )


def publish_rankings(
    store: Warehouse, board: Leaderboard, rankings: DataFrame, as_of: datetime
) -> None:
    """Overwrite the board's table, for all regions, with its rows from `rankings`."""
    board_rankings = rankings.filter(col("board") == board.name)
    store.replace(
        board.table,
        _build_cache_rows(store, board_rankings, as_of, board.valid_seconds),
    )


def publish_board(
    store: Warehouse, board: Leaderboard, as_of: datetime, region: str | None = None
) -> None:
    """Rank the groups and overwrite the cached rankings for `region`, or for all regions if it is None."""
    if region is None:
        publish_rankings(store, board, compute_rankings(store, [board], as_of), as_of)
    else:
        in_region = col("lang") == region
        rankings = compute_rankings(
            store, [board], as_of, store.read(CHAT_GROUPS).filter(in_region)
        )
        new_rows = _build_cache_rows(store, rankings, as_of, board.valid_seconds)
        delete_and_insert(
            store,
            board.table,
            remove=store.read(board.table).filter(in_region),
            add=new_rows,
        )


def read_board(
    store: Warehouse, board: Leaderboard, now: datetime, region: str | None = None
) -> DataFrame:
    """Return the cached rankings that have not expired."""
    cached = store.read(board.table, [region] if region in REGIONS else None)
    return filter_unexpired(
        cached if region is None else cached.filter(col("lang") == region), now
    )


def serve_board(
    store: Warehouse, board: Leaderboard, now: datetime, regions: DataFrame
) -> DataFrame:
    """Return unexpired rankings, first caching any missing or expired `regions` (`lang`) for one refresh interval."""
    cached_regions = read_board(store, board, now).select("lang").distinct()
    missing_regions = materialize_keys(
        regions.select("lang").distinct().join(cached_regions, "lang", "left_anti")
    )
    groups = skew_safe_join(
        filter_visible_groups(store.read(CHAT_GROUPS), now),
        missing_regions,
        ["lang"],
        "left_semi",
    )
    if not groups.isEmpty():
        expired_rows = skew_safe_join(
            store.read(board.table), missing_regions, ["lang"], "left_semi"
        )
        new_rows = _build_cache_rows(
            store,
            compute_rankings(store, [board], now, groups),
            now,
            board.refresh_seconds,
        )
        delete_and_insert(store, board.table, remove=expired_rows, add=new_rows)
    return read_board(store, board, now)


def _publish_and_read(
    board: Leaderboard, store: Warehouse, as_of: datetime, region: str | None
) -> DataFrame:
    publish_board(store, board, as_of, region)
    return read_board(store, board, as_of, region)


def votes_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    region: str | None = None,
) -> DataFrame:
    """Publish and return each region's groups ranked by their weighted star score."""
    return _publish_and_read(
        VOTES_BOARD,
        Warehouse(spark, data_dir, settings.warehouse),
        settings.as_of,
        region,
    )


def messages_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    region: str | None = None,
) -> DataFrame:
    """Publish and return each region's groups ranked by their message count since Monday."""
    return _publish_and_read(
        MESSAGES_BOARD,
        Warehouse(spark, data_dir, settings.warehouse),
        settings.as_of,
        region,
    )


def members_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    region: str | None = None,
) -> DataFrame:
    """Publish and return each region's groups ranked by their latest member count."""
    return _publish_and_read(
        MEMBERS_BOARD,
        Warehouse(spark, data_dir, settings.warehouse),
        settings.as_of,
        region,
    )
