"""Exact set similarity join that avoids enumerating every pair of sets with a common member.

Most members belong to a few sets and generate only a few pairs. A hub (a member of many sets) would generate a
quadratic number, so hubs are mostly just counted for the candidate pairs generated by non-hub members. Pairs that
share only hubs are found separately. A set with few hubs is indexed by every combination of them, so it only
joins to sets with sufficient overlap. Sets with many hubs are compared with the others in tiles, which return
only the qualifying pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ranking import top_n_per_group
from tallyhall.operators.tiles import Tile, positions_within_runs, build_tiling
from tallyhall.session import materialize, materialize_with_metrics, get_row_count

HUB_DEGREE = 32

# Limits each set to about a thousand hub combinations.
MAX_COMBINED_HUBS = 10

# Prevents floating-point error from rounding a product such as 0.3 * 10 up to 4.
FLOAT_TOLERANCE = 1e-12

PAIR_COLUMNS = ["a", "b", "a_size", "b_size"]


def jaccard_similarity_join(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: float = 0.0,
    min_size: int = 0,
    nearest: int | None = None,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return pairs of sets `a` < `b` with their sizes, `shared` member count and `jaccard` similarity.

    `memberships` must have distinct (`set_id`, `member`) rows and is read several times. All pairs that meet
    the thresholds are returned; with `nearest` set to k, only each set's k most similar ones are guaranteed.
    """
    degrees = (
        memberships.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter("degree > 1")
    )
    sizes = (
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    members = materialize(
        skew_safe_join(
            skew_safe_join(memberships, degrees, ["member"], "inner"),
            sizes,
            ["set_id"],
            "inner",
        )
    )
    non_hubs = members.filter(f"degree <= {hub_degree}")
    hubs = members.filter(f"degree > {hub_degree}")
    non_hub_pairs = materialize(
        _join_on_member(non_hubs, non_hubs)
        .filter("a < b")
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )

    profiles = materialize(
        _with_similarity_threshold(
            _build_hub_profiles(hubs), non_hub_pairs, min_shared, min_jaccard, nearest
        )
    )
    hub_pairs = find_hub_candidate_pairs(
        hubs, profiles, min_shared, min_jaccard, nearest
    ).withColumn("shared", lit(0))
    candidates = (
        union_by_name(non_hub_pairs, hub_pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    for side in "ab":
        candidates = skew_safe_join(
            candidates,
            profiles.selectExpr(f"set_id AS {side}", f"hubs AS {side}_hubs"),
            [side],
        )

    def meets_thresholds(overlap: str) -> str:
        return f"{overlap} >= {min_shared} AND {overlap} / greatest(a_size + b_size - {overlap}, 1) >= {min_jaccard}D"

    viable_pairs = materialize(
        candidates.fillna(0).filter(
            meets_thresholds("(shared + least(a_hubs, b_hubs))")
        )
    )
    partial_counts = union_by_name(
        viable_pairs.select(*PAIR_COLUMNS, "shared"),
        _find_shared_hubs(viable_pairs, hubs).selectExpr(*PAIR_COLUMNS, "1 AS shared"),
    )
    return (
        partial_counts.groupBy(*PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_thresholds("shared"))
        .selectExpr("*", "shared / (a_size + b_size - shared) AS jaccard")
    )


def find_hub_candidate_pairs(
    hubs: DataFrame,
    profiles: DataFrame,
    min_shared: int,
    min_jaccard: float,
    nearest: int | None,
) -> DataFrame:
    """Return candidate pairs that may qualify on shared hubs alone. The result may contain duplicates.

    At similarity t, the overlap is at least a fraction t of the larger set and 2t / (1 + t) of the smaller. A pair
    therefore only needs to be probed from its larger set, unless it is needed for the smaller set's `nearest`.
    """

    def required_overlap(fraction: Column | float) -> Column:
        return greatest(
            lit(min_shared),
            ceil(col("size") * fraction * (1 - FLOAT_TOLERANCE)).cast("int"),
        )

    index_fraction = min_jaccard if nearest else 2 * min_jaccard / (1 + min_jaccard)
    sets = profiles.withColumns(
        {
            "sought": required_overlap(col("floor")),
            "offered": required_overlap(index_fraction),
        }
    )
    sets = sets.withColumn("has_few", col("hubs") <= MAX_COMBINED_HUBS)
    few_hub_sets = sets.filter("has_few")
    if nearest:
        few_hub_pairs = _find_nearest_by_combination(few_hub_sets, nearest)
    else:
        few_hub_pairs = _join_on_member(
            _explode_hub_combinations(few_hub_sets, "sought", "offered"),
            _explode_hub_combinations(few_hub_sets, "offered", "hubs"),
        )
    return (
        union_by_name(few_hub_pairs, _find_tiled_pairs(hubs, sets, nearest))
        .filter("a != b")
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "IF(a < b, a_size, b_size) AS a_size",
            "IF(a < b, b_size, a_size) AS b_size",
        )
    )


def _join_on_member(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per left set, right set and common member."""
    return skew_safe_join(
        left.selectExpr("member", "set_id AS a", "size AS a_size"),
        right.selectExpr("member", "set_id AS b", "size AS b_size"),
        ["member"],
        "inner",
    ).drop("member")


def _build_hub_profiles(hubs: DataFrame) -> DataFrame:
    """Return each set's number of `hubs`, their `fingerprint` and its top hubs by degree (`widest`) in global order."""
    top_hubs = (
        top_n_per_group(hubs, ["set_id"], [desc("degree"), "member"], MAX_COMBINED_HUBS)
        .groupBy("set_id")
        .agg(
            expr("sort_array(collect_list(struct(position, member))).member AS widest")
        )
    )
    aggregates = count("*").alias("hubs"), bit_xor(xxhash64("member")).alias(
        "fingerprint"
    )
    return hubs.groupBy("set_id", "size").agg(*aggregates).join(top_hubs, "set_id")


def _with_similarity_threshold(
    profiles: DataFrame,
    non_hub_pairs: DataFrame,
    min_shared: int,
    min_jaccard: float,
    nearest: int | None,
) -> DataFrame:
    """Add each set's similarity threshold `floor`, raised if non-hub members already yield `nearest` better matches."""
    if not nearest:
        return profiles.withColumn("floor", lit(min_jaccard))
    lower_bounds = non_hub_pairs.filter(col("shared") >= min_shared).selectExpr(
        "explode(array(a, b)) AS set_id", "shared / (a_size + b_size - shared) AS floor"
    )
    thresholds = (
        top_n_per_group(lower_bounds, ["set_id"], [desc("floor")], nearest)
        .filter(col("position") == nearest)
        .drop("position")
    )
    return profiles.join(thresholds, "set_id", "left").withColumn(
        "floor", greatest("floor", lit(min_jaccard))
    )


def _explode_hub_combinations(
    sets: DataFrame, min_hubs_col: str, max_hubs_col: str
) -> DataFrame:
    """Return one row per set and hub combination in the size range, with its hash as `member` and size as `shared`."""
    bitmasks = f"filter(sequence(0, shiftleft(1, int(hubs)) - 1), bits -> bit_count(bits) BETWEEN {min_hubs_col} AND {max_hubs_col})"
    return sets.selectExpr("*", f"explode({bitmasks}) AS chosen").selectExpr(
        "set_id",
        "size",
        "bit_count(chosen) AS shared",
        "xxhash64(filter(widest, (hub, place) -> bit_get(chosen, place) = 1)) AS member",
    )


def _find_nearest_by_combination(sets: DataFrame, nearest: int) -> DataFrame:
    """Pair each set with its nearest neighbours by hubs alone. For a given combination, the smallest sets are nearest."""
    smallest_sets = (
        top_n_per_group(
            _explode_hub_combinations(sets, "offered", "hubs"),
            ["member"],
            ["size", "set_id"],
            nearest + 1,
        )
        .groupBy("member")
        .agg(collect_list(struct("set_id", "size")).alias("offers"))
        .filter("array_size(offers) > 1")
    )
    distances_expr = "transform(offers, it -> struct((size + it.size) / shared, -shared, it.set_id AS partner))"
    top_neighbours = expr(
        f"slice(array_distinct(sort_array(flatten(collect_list({distances_expr}))).partner), 1, {nearest + 1})"
    )
    matches = skew_safe_join(
        _explode_hub_combinations(sets, "sought", "hubs"),
        smallest_sets,
        ["member"],
        "inner",
    )
    neighbour_lists = matches.groupBy("set_id", "size").agg(
        top_neighbours.alias("best")
    )
    pairs = neighbour_lists.selectExpr(
        "set_id AS a", "size AS a_size", "explode(best) AS b"
    )
    return skew_safe_join(
        pairs, sets.selectExpr("set_id AS b", "size AS b_size"), ["b"]
    )


def _find_tiled_pairs(
    hubs: DataFrame, sets: DataFrame, nearest: int | None
) -> DataFrame:
    """Find pairs involving a set with many hubs: all that meet the threshold on hubs alone, or each set's `nearest`.

    Among sets with identical hubs, hub-only similarity depends only on size, so only the smallest few can be nearest.
    """

    def compare_tile(tile_entries: pa.Table) -> pa.Table:
        tile, batches = Tile(tile_entries), []
        size, min_overlap, threshold, is_indexed = map(
            tile.of_owners, ("size", "sought", "floor", "offers")
        )
        for a, b, overlap in tile.shared(spare=min_overlap - 1, offering=is_indexed):
            jaccard = overlap / (size[a] + size[b] - overlap)
            selected = np.flatnonzero(
                (overlap >= min_overlap[a])
                & (jaccard >= threshold[a])
                & (bool(nearest) | (a < b))
            )
            if nearest:
                selected = selected[
                    np.lexsort((-overlap[selected], -jaccard[selected], a[selected]))
                ]
                selected = selected[positions_within_runs(a[selected]) < nearest]
            a, b = a[selected], b[selected]
            batches.append(
                pa.table(
                    [tile.ids[a], tile.ids[b], size[a], size[b], overlap[selected]],
                    [*PAIR_COLUMNS, "shared"],
                )
            )
        return pa.concat_tables(batches)

    sets = sets.filter("hubs >= least(sought, offered)")
    indexed_sets = (
        top_n_per_group(sets, ["hubs", "fingerprint"], ["size", "set_id"], nearest + 1)
        if nearest
        else sets
    )
    set_attributes = sets.join(
        indexed_sets.selectExpr("set_id", "true AS offers"), "set_id", "left"
    ).selectExpr(
        "set_id",
        "hubs AS entries",
        "has_few AS minor",
        "sought",
        "floor",
        "offers IS TRUE AS offers",
    )
    entries = skew_safe_join(hubs.drop("degree"), set_attributes, ["set_id"], "inner")
    entries, metrics = materialize_with_metrics(
        entries.withColumnsRenamed({"set_id": "owner", "member": "subject"}),
        major=count_if(~col("minor")),
    )
    tiles, oversized = build_tiling(
        entries if metrics["major"] else entries.limit(0), get_row_count(entries)
    )
    pairs = tiles.applyInArrow(
        compare_tile, ", ".join(f"{name} bigint" for name in (*PAIR_COLUMNS, "shared"))
    )
    if nearest:
        jaccard = expr("shared / (a_size + b_size - shared)")
        pairs = top_n_per_group(
            pairs, ["a"], [desc(jaccard), desc("shared"), "b"], nearest
        )
    oversized = oversized.selectExpr("owner AS set_id", "subject AS member", "size")
    return pairs.select(*PAIR_COLUMNS).unionByName(
        _join_on_member(oversized, oversized).distinct()
    )


def _find_shared_hubs(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return one row per pair and shared hub, probing from the set with fewer hubs."""
    oriented_pairs = pairs.selectExpr(
        "*", "IF(a_hubs <= b_hubs, a, b) AS fewer", "IF(a_hubs <= b_hubs, b, a) AS more"
    )
    probes = skew_safe_join(
        oriented_pairs, hubs.selectExpr("set_id AS fewer", "member"), ["fewer"], "inner"
    )
    return skew_safe_join(
        probes, hubs.selectExpr("set_id AS more", "member"), ["more", "member"], "inner"
    )
