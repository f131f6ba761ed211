"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Rows with the same key form a group that is never split, and groups are ordered by key. A binary search finds the
smallest capacity at which greedy packing fits in the requested number of shards, and that packing sets the boundaries.

The search never collects all groups. It runs on per-key-range totals and assumes that a multi-group range can be split
anywhere, which gives a lower bound on the capacity. Spark then refines the ranges around the boundaries until every
boundary falls between two groups. At that point the lower bound is feasible, and therefore optimal.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    greatest,
    lit,
    octet_length,
    pandas_udf,
)

from tallyhall.llm.corpus import alias_passthrough_columns, text_hash, text_or_empty
from tallyhall.operators.ordered import with_row_number
from tallyhall.session import materialize

RECORD_HEADER_BYTES = 16
RANGES_PER_PASS = 8192
MIN_SUBRANGES = 8
LOWEST_KEY = -(1 << 63)
HIGHEST_KEY = (1 << 63) - 1


class KeyRange(NamedTuple):
    """An inclusive range of keys from `first` to `last`, with its total size and row count."""

    first: int
    last: int
    size: int = 0
    rows: int = 0


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus the record header."""
    return octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    scatter: bool = False,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and `slot`, its consecutive zero-based position within the shard.

    `key` must be an integer column. It defaults to a hash of the text, so identical texts share a shard and every shard
    is a random sample of the texts. `size` defaults to `record_size`. Slots are ordered by key and `doc_id`; with
    `scatter` they are permuted so that rows with the same key are spread across their shard.

    Texts are never split, regardless of length: the capacity is at least the size of the largest group.

    Null and empty texts form one group. Null keys sort first, and sizes that are null or below 1 count as 1. Duplicate
    rows each get their own slot. With fewer groups than shards, the trailing shards are empty. Existing `size`, `shard`
    and `slot` columns are replaced.
    """
    aliased_cols, restored_cols = alias_passthrough_columns(
        docs, ["size", "shard", "slot"]
    )
    sized_df = docs.select(
        coalesce(
            (text_hash() if key is None else key).cast("bigint"), lit(LOWEST_KEY)
        ).alias("key"),
        greatest(
            (record_size() if size is None else size).cast("bigint"), lit(1)
        ).alias("size"),
        "doc_id",
        *aliased_cols,
    )
    plan = plan_shards(materialize(sized_df.select("key", "size")), num_shards)
    row_counts = [shard.rows for shard in plan]
    strides = [
        _golden_ratio_stride(num_rows) if scatter else 1 for num_rows in row_counts
    ]
    layout_df = docs.sparkSession.createDataFrame(
        pd.DataFrame(
            {
                "shard": range(len(plan)),
                "rows": row_counts,
                "upto": np.cumsum(row_counts),
                "stride": strides,
            }
        ),
        "shard int, rows bigint, upto bigint, stride bigint",
    )
    slot = expr(
        "bigint((position - 1 - upto + rows) * CAST(stride AS DECIMAL(19)) % rows) AS slot"
    )
    sharded_df = with_row_number(sized_df, [], ["key", "doc_id"]).withColumn(
        "shard", _range_index(plan)
    )
    return sharded_df.join(broadcast(layout_df), "shard", "left").select(
        *restored_cols, "size", "shard", slot
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard. Reading a shard's files in name order gives rows in slot order."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def plan_shards(sizes_df: DataFrame, num_shards: int) -> list[KeyRange]:
    """Return the key range of each shard, given rows with a `key` and a positive `size`.

    A group that exceeds the capacity gets its own shard. That group then unavoidably determines the largest shard, and
    the search continues to balance the remaining shards.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard: {num_shards}")
    ranges = _compute_subrange_totals(sizes_df, [KeyRange(LOWEST_KEY, HIGHEST_KEY)])
    # Refinement shifts the boundaries slightly, so each pass also refines a growing number of neighbouring ranges.
    for radius in count(2, 2):
        offsets = [0, *accumulate(r.size for r in ranges)]
        cuts = _find_minimax_cuts(ranges, offsets, num_shards)
        cut_indices = [bisect_right(offsets, cut) - 1 for cut in cuts]
        unaligned_indices = [
            idx
            for idx, cut in zip(cut_indices, cuts, strict=True)
            if offsets[idx] != cut
        ]
        nearby_ranges = {
            r
            for idx in unaligned_indices
            for r in ranges[max(idx - radius, 0) : idx + radius + 1]
        }
        to_refine = {
            r
            for r in (nearby_ranges if len(ranges) >= num_shards else ranges)
            if r.first != r.last
        }
        if not to_refine:
            break
        ranges = sorted(
            [
                *(set(ranges) - to_refine),
                *_compute_subrange_totals(sizes_df, sorted(to_refine)),
            ]
        )
    return [
        _joined(ranges[start:end])
        for start, end in _split_largest_shards(cut_indices, offsets, num_shards)
    ]


def _find_minimax_cuts(
    ranges: Sequence[KeyRange], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Return the greedy cut points for the smallest feasible capacity, as cumulative sizes from 0 to the total."""
    total_size = offsets[-1]

    def pack_greedily(capacity: int) -> list[int]:
        cuts = [0]
        while cuts[-1] < total_size and len(cuts) <= num_shards:
            next_cut = min(cuts[-1] + capacity, total_size)
            idx = bisect_right(offsets, next_cut) - 1
            if next_cut < total_size and ranges[idx].first == ranges[idx].last:
                next_cut = offsets[idx] if offsets[idx] > cuts[-1] else offsets[idx + 1]
            cuts.append(next_cut)
        return cuts

    return pack_greedily(
        bisect_left(
            range(total_size),
            True,
            lo=1,
            key=lambda c: pack_greedily(c)[-1] == total_size,
        )
    )


def _split_largest_shards(
    cut_indices: Sequence[int], offsets: Sequence[int], num_shards: int
) -> list[tuple[int, int]]:
    """Halve the largest shards while unused shards remain, which happens when many groups have the same size."""

    def make_heap_entry(start: int, end: int) -> tuple[bool, int, int, int]:
        return end - start == 1, offsets[start] - offsets[end], start, end

    heap = sorted(make_heap_entry(start, end) for start, end in pairwise(cut_indices))
    while len(heap) < min(num_shards, len(offsets) - 1):
        *_, start, end = heapq.heappop(heap)
        mid = bisect_left(
            offsets, (offsets[start] + offsets[end]) // 2, start + 1, end - 1
        )
        heapq.heappush(heap, make_heap_entry(start, mid))
        heapq.heappush(heap, make_heap_entry(mid, end))
    return sorted((start, end) for *_, start, end in heap)


def _joined(ranges: Sequence[KeyRange]) -> KeyRange:
    _, _, sizes, row_counts = zip(*ranges, strict=True)
    return KeyRange(ranges[0].first, ranges[-1].last, sum(sizes), sum(row_counts))


def _compute_subrange_totals(
    sizes_df: DataFrame, ranges: Sequence[KeyRange]
) -> list[KeyRange]:
    """Split sorted ranges into equal-width subranges and return the totals of the non-empty ones."""
    num_splits = max(RANGES_PER_PASS // len(ranges), MIN_SUBRANGES)
    subranges = []
    for first, last, *_ in ranges:
        boundaries = sorted(
            {
                first + (last + 1 - first) * i // num_splits
                for i in range(num_splits + 1)
            }
        )
        subranges += [KeyRange(low, high - 1) for low, high in pairwise(boundaries)]
    totals_df = sizes_df.groupBy(_range_index(subranges).alias("part")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(KeyRange(*stats) for idx, *stats in totals_df.collect() if idx >= 0)


def _range_index(ranges: Sequence[KeyRange]) -> Column:
    """Return the index of the sorted range that contains each row's `key`, or -1 if there is none."""
    lower_bounds = np.array([r.first for r in ranges], np.int64)
    upper_bounds = np.array([r.last for r in ranges], np.int64)

    @pandas_udf("int")
    def find_range_index(keys: pd.Series) -> pd.Series:
        num_started = np.searchsorted(lower_bounds, keys, side="right")
        num_ended = np.searchsorted(upper_bounds, keys)
        return pd.Series(np.where(num_started > num_ended, num_ended, -1))

    return find_range_index("key")


def _golden_ratio_stride(num_rows: int) -> int:
    """Return a stride coprime to `num_rows` that permutes the slots, spacing adjacent rows by the golden ratio."""
    return next(
        stride
        for stride in count(round(num_rows * (math.sqrt(5) - 1) / 2))
        if math.gcd(stride, num_rows) == 1
    )
