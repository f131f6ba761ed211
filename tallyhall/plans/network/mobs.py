"""Count links between accounts in dense voting clusters without materializing a row per pair.

Accounts that cast the same vote in a two-hour window are bucketed by *hub*, the minimum ID among them. Each bucket is
hashed into blocks, and each pair of blocks forms a *tile* that one task compares with matrix operations. A tile emits
one row per linked account, with its partner count in that tile and a representative of its connected component in
place of the individual edges. Exact counts still require one comparison per pair, but each takes nanoseconds and the
work is parallelized across tiles.

Each account is replicated once per block, so both the block count and the block size scale with the square root of
the bucket size: four times the accounts produce eight times the rows in four times the tiles.

A high-volume account would replicate its entire vote list to a large number of hubs. Such accounts are compared using
`operators.tiles` instead, which shuffles votes as individual rows.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
)

from tallyhall.operators.components import local_connected_components
from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.tiles import Tile, build_tiling
from tallyhall.session import materialize

# Block size for small buckets. Larger blocks are compared in strips of this many rows to bound the matrix size.
BLOCS_PER_BLOCK = 1024


def build_dense_tiles(bloc_votes: DataFrame) -> DataFrame:
    """Return one row per bloc and tile, with all the bloc's `votes` and the `earlier` hubs it also belongs to."""
    window_keys = ["group_id", "vote", "first_hour"]
    windowed_votes = bloc_votes.where("telling").selectExpr(
        "*", "explode(array(hour - 1, hour)) AS first_hour"
    )
    hubs = (
        windowed_votes.groupBy(*window_keys)
        .agg(F.min("bloc").alias("hub"), count("*").alias("voters"))
        .where("voters > 1")
    )
    hub_members = materialize(
        skew_safe_join(windowed_votes, hubs, window_keys, "inner")
        .select("bloc", "hub")
        .distinct()
    )
    num_blocks = F.round(sqrt(count("*") / BLOCS_PER_BLOCK)).cast("bigint")
    block_counts = hub_members.groupBy("hub").agg(
        greatest(num_blocks, lit(1)).alias("blocks")
    )

    preceding_window = (
        Window.partitionBy("bloc")
        .orderBy("hub")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_hubs = collect_list(expr("struct(hub AS subject, 0L AS at)")).over(
        preceding_window
    )
    vote_list = collect_list(expr("struct(xxhash64(group_id, vote) AS subject, at)"))
    return (
        skew_safe_join(hub_members, block_counts, ["hub"])
        .withColumn("earlier", earlier_hubs)
        .join(
            bloc_votes.groupBy("bloc", "accounts").agg(vote_list.alias("votes")), "bloc"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(bloc), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
    )


def find_dense_links(
    bloc_votes: DataFrame, max_time_diff: int, min_agreements: int
) -> DataFrame:
    """Return rows of a `bloc`, an `anchor` in the same connected component, and a partial count of its `partners`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        bloc_ids, account_counts, block_ids = (
            tile[name].to_numpy() for name in ("bloc", "accounts", "block")
        )
        low_block = tile["low_block"][0].as_py()
        high_block = tile["high_block"][0].as_py()
        partner_counts = np.zeros(len(bloc_ids), np.int64)
        anchors = np.arange(len(bloc_ids))
        for left, right in _iter_strip_pairs(block_ids, low_block, high_block):
            is_linked = (
                _count_agreements(tile["votes"], left, right, max_time_diff)
                >= min_agreements
            )
            is_linked &= (
                _count_agreements(tile["earlier"], left, right, max_time_diff) == 0
            )
            rows, columns = np.nonzero(
                np.triu(is_linked, 1) if left[0] == right[0] else is_linked
            )
            src, dst = left[rows], right[columns]
            np.add.at(
                partner_counts, np.append(src, dst), account_counts[np.append(dst, src)]
            )
            anchors = local_connected_components(
                len(bloc_ids), anchors[src], anchors[dst]
            )[anchors]
        return pa.table(
            {"bloc": bloc_ids, "anchor": bloc_ids[anchors], "partners": partner_counts}
        ).filter(partner_counts > 0)

    tiles = build_dense_tiles(bloc_votes).groupBy("hub", "low_block", "high_block")
    return tiles.applyInArrow(
        compare_tile, "bloc bigint, anchor bigint, partners bigint"
    )


def find_heavy_links(
    bloc_votes: DataFrame, num_votes: int, max_time_diff: int, min_agreements: int
) -> DataFrame:
    """Like `find_dense_links`, for pairs with a non-`minor` bloc. `num_votes` is the row count of `bloc_votes`."""

    def compare_tile(tile_entries: pa.Table) -> pa.Table:
        tile = Tile(tile_entries)
        account_counts = tile.of_owners("accounts")
        num_blocs = len(tile.ids)
        partner_counts = np.zeros(num_blocs, np.int64)
        anchors = np.arange(num_blocs)
        for src, dst, agreements in tile.shared(max_time_diff):
            src = src[agreements >= min_agreements]
            dst = dst[agreements >= min_agreements]
            np.add.at(partner_counts, src, account_counts[dst])
            anchors = local_connected_components(num_blocs, anchors[src], anchors[dst])[
                anchors
            ]
        return pa.table(
            {"bloc": tile.ids, "anchor": tile.ids[anchors], "partners": partner_counts}
        ).filter(partner_counts > 0)

    entries = bloc_votes.selectExpr(
        "bloc AS owner",
        "xxhash64(group_id, vote) AS subject",
        "at",
        "hour",
        "accounts",
        "entries",
        "minor",
    )
    tiles, oversized_entries = build_tiling(entries, num_votes)
    probe_entries = oversized_entries.selectExpr(
        "subject",
        "explode(sequence(hour - 1, hour + 1)) AS hour",
        "owner AS bloc",
        "at AS own",
    )
    oversized_links = (
        skew_safe_join(probe_entries, oversized_entries, ["subject", "hour"], "inner")
        .where(f"bloc != owner AND abs(own - at) <= {max_time_diff}")
        .groupBy(
            "bloc", col("owner").alias("anchor"), col("accounts").alias("partners")
        )
        .count()
        .where(col("count") >= min_agreements)
    )
    return tiles.applyInArrow(
        compare_tile, "bloc bigint, anchor bigint, partners bigint"
    ).union(oversized_links.drop("count"))


def _iter_strip_pairs(
    block_ids: np.ndarray, low_block: int, high_block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the pairs of row-index strips to compare in a tile, one strip from each of its blocks."""

    def split_block(block_id: int) -> list[np.ndarray]:
        rows = np.flatnonzero(block_ids == block_id)
        return [
            rows[start : start + BLOCS_PER_BLOCK]
            for start in range(0, len(rows), BLOCS_PER_BLOCK)
        ]

    return (
        combinations_with_replacement(split_block(low_block), 2)
        if low_block == high_block
        else product(split_block(low_block), split_block(high_block))
    )


def _count_agreements(
    entry_lists: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    max_time_diff: int,
) -> np.ndarray:
    """For each pair of left and right rows, count the shared subjects with timestamps at most `max_time_diff` apart."""

    def group_by_subject(rows: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        selected_lists = entry_lists.take(rows).combine_chunks()
        entries = pa.RecordBatch.from_struct_array(selected_lists.flatten())
        parent_indices = selected_lists.value_parent_indices().to_numpy()
        subject_indices = entries.to_pandas().groupby("subject").indices
        times = entries["at"].to_numpy()
        return {
            subject: (parent_indices[indices], times[indices])
            for subject, indices in subject_indices.items()
        }

    counts = np.zeros((len(left), len(right)), np.int16)
    left_by_subject = group_by_subject(left)
    right_by_subject = group_by_subject(right)
    for subject in left_by_subject.keys() & right_by_subject.keys():
        (rows, left_times), (columns, right_times) = (
            left_by_subject[subject],
            right_by_subject[subject],
        )
        counts[np.ix_(rows, columns)] += (
            np.abs(left_times[:, None] - right_times) <= max_time_diff
        )
    return counts
