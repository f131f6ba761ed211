"""Recommend groups that a user has not posted in and is likely to join.

Groups are ranked by poster count within segments (the `shelf` column) at three levels: global, per region, and per
region and category. A user is modelled as picking a segment in proportion to how many of their own groups are in it,
then a group within it by popularity. A group's score is the sum over its three segments.

The top-N result is exact, although only the top ranks of a user's own segments are scored. Segments are nested, so in
the narrowest of a user's segments that contains a group, every higher-ranked group scores at least as well.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, get, lit, posexplode, when

from tallyhall.functions.clock import WEEK, timestamp_literal
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ordered import with_row_number
from tallyhall.operators.ranking import top_n_per_group
from tallyhall.plans.boards.measures import filter_visible_groups
from tallyhall.session import (
    materialize_with_count,
    materialize,
    materialize_keys,
    get_row_count,
    estimate_num_partitions,
)
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import CHAT_GROUPS, MESSAGES, HashBucketing, Table
from tallyhall.sources.warehouse import Warehouse

NUM_RECOMMENDATIONS = 10

# A segment's top positions are hot join keys shared by nearly all users, so they are broadcast.
HEAD_POSITIONS = 100

# A user who posts in many groups needs a deep scan of their segments. Blocks of positions spread that across tasks.
POSITIONS_PER_BLOCK = 1000

# A group's segment key at each level, from widest to narrowest; null if it has no segment at that level.
SEGMENT_KEY_EXPRS = (
    "0L",
    "nvl2(lang, xxhash64(lang), NULL)",
    "nvl2(lang || category, xxhash64(lang, category), NULL)",
)
SEGMENT_LEVELS = range(len(SEGMENT_KEY_EXPRS))

RECOMMENDATIONS = Table(
    "recommendations",
    "user_id bigint, position int, group_id bigint, score double",
    key=("user_id", "position"),
    layout=HashBucketing("user_id"),
)


def _explode_segments(groups: DataFrame) -> DataFrame:
    """Explode to one row per segment (`shelf`), with the `path` of segment keys from the widest down to that one."""
    paths = groups.withColumn(
        "path", F.expr(f"array_compact(array({', '.join(SEGMENT_KEY_EXPRS)}))")
    ).drop("lang", "category")
    return paths.select("*", posexplode("path").alias("level", "shelf")).withColumn(
        "path", F.expr("slice(path, 1, level + 1)")
    )


def _compute_segment_weights(
    interactions: DataFrame,
    groups: DataFrame,
    segment_groups: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return the user's group count (`own_groups`) and weight (`worth`) for each of their segments.

    The weight is the score a candidate group gains per poster, summed over the segment and its ancestors.
    """
    enriched = skew_safe_join(
        interactions, groups.select("group_id", "lang", "category"), ["group_id"]
    )
    exploded = _explode_segments(
        enriched.drop("group_id").repartition(num_partitions, "user_id")
    )
    user_segment_counts = exploded.groupBy("user_id", "shelf", "level", "path").agg(
        count("*").alias("own_groups")
    )
    segment_sizes = materialize_keys(
        segment_groups.groupBy("shelf").agg(F.sum("posters").alias("shelf_posters"))
    )

    def get_value_at_level(level: int, expr: str) -> Column:
        ancestor_window = Window.partitionBy("user_id", get("path", level))
        return F.max(when(col("level") == level, F.expr(expr))).over(ancestor_window)

    weight_sum = sum(
        coalesce(get_value_at_level(level, "own_groups / shelf_posters"), lit(0.0))
        for level in SEGMENT_LEVELS
    )
    user_segments = skew_safe_join(
        user_segment_counts, segment_sizes, ["shelf"], "inner"
    )
    return user_segments.select(
        "user_id",
        "shelf",
        "own_groups",
        (weight_sum / get_value_at_level(0, "own_groups")).alias("worth"),
    )


def _score_candidates(
    user_segments: DataFrame, ranked_groups: DataFrame, num_partitions: int
) -> DataFrame:
    """Return a `score` for each group in the top `depth` positions of each of a user's segments."""
    head_positions = user_segments.selectExpr(
        "*", f"explode(sequence(1L, least(depth, {HEAD_POSITIONS}))) AS place"
    )
    tail_positions = (
        user_segments.filter(f"depth > {HEAD_POSITIONS}")
        .selectExpr(
            "*",
            f"explode(sequence({HEAD_POSITIONS + 1}L, depth, {POSITIONS_PER_BLOCK})) AS first",
        )
        .repartition(num_partitions, "user_id", "shelf", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {POSITIONS_PER_BLOCK - 1}, depth))) AS place",
        )
    )
    is_head = col("place") <= HEAD_POSITIONS
    join_keys = ["shelf", "place"]
    candidates = union_by_name(
        skew_safe_join(
            head_positions,
            materialize_keys(ranked_groups.filter(is_head)),
            join_keys,
            "inner",
        ),
        skew_safe_join(
            tail_positions, ranked_groups.filter(~is_head), join_keys, "inner"
        ),
    )
    return candidates.selectExpr("user_id", "group_id", "worth * posters AS score")


def recommend_groups(
    messages: DataFrame,
    groups: DataFrame,
    eligible_groups: DataFrame,
    top_n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each poster's `top_n` eligible groups, among those that have messages but none from that poster."""
    interactions = materialize_with_count(
        messages.select("group_id", "user_id").distinct()
    )
    poster_counts = interactions.groupBy("group_id").agg(count("*").alias("posters"))
    segment_groups = materialize(
        _explode_segments(
            poster_counts.join(
                eligible_groups.select("group_id", "lang", "category"), "group_id"
            )
        )
    )
    ranked_groups = materialize(
        with_row_number(
            segment_groups.drop("path", "level"),
            ["shelf"],
            [desc("posters"), "group_id"],
            "place",
        )
    )

    # Over-fetch by the user's own group count in the segment, so a full list remains after those are excluded.
    depth = col("own_groups") + top_n
    num_partitions = estimate_num_partitions(
        interactions.sparkSession,
        get_row_count(interactions) * len(SEGMENT_KEY_EXPRS) * (top_n + 1),
    )
    user_segments = materialize(
        _compute_segment_weights(
            interactions, groups, segment_groups, num_partitions
        ).withColumn("depth", depth)
    )

    # Most users are ranked in one task. Heavy users' candidates are salted (`lane`) and reduced to a partial top N first.
    heavy_users = (
        user_segments.filter(f"depth > {HEAD_POSITIONS}")
        .groupBy("user_id")
        .agg(F.sum("depth").alias("depth"))
    )
    salt_counts = materialize_keys(
        heavy_users.selectExpr(
            "user_id", f"depth DIV {POSITIONS_PER_BLOCK} + 1 AS lanes"
        )
    )
    unseen_candidates = (
        skew_safe_join(
            union_by_name(
                _score_candidates(user_segments, ranked_groups, num_partitions),
                interactions,
            ),
            salt_counts,
            ["user_id"],
        )
        .selectExpr(
            "user_id",
            "group_id",
            "score",
            "pmod(xxhash64(group_id), coalesce(lanes, 1)) AS lane",
        )
        .repartition(num_partitions, "user_id", "lane")
        .groupBy("user_id", "lane", "group_id")
        .agg(F.max("score").alias("score"), F.expr("bool_or(score IS NULL) AS visited"))
        .filter("NOT visited")
    )
    order_by = [desc("score"), "group_id"]
    partial_top_n = top_n_per_group(
        unseen_candidates, ["user_id", "lane"], order_by, top_n
    ).drop("lane", "position")
    return top_n_per_group(
        partial_top_n.repartition(num_partitions, "user_id"),
        ["user_id"],
        order_by,
        top_n,
    )


def group_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return the top ten groups for every poster, based on messages up to a week ago."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    train_messages = warehouse.read(MESSAGES).filter(
        col("message_date") <= timestamp_literal(settings.as_of - WEEK)
    )
    groups = warehouse.read(CHAT_GROUPS)
    warehouse.replace(
        RECOMMENDATIONS,
        recommend_groups(
            train_messages, groups, filter_visible_groups(groups, settings.as_of)
        ),
    )
    return warehouse.read(RECOMMENDATIONS)
