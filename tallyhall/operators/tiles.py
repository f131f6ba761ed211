"""Count the subjects shared by pairs of owners (e.g. posters shared by groups) without creating a row per pair.

Owners are hash-partitioned into blocks with similar entry counts, and each pair of blocks forms a *tile*. An entry is
replicated to a tile only if the other block also contains its subject. One task counts all pairs in a tile in bounded
batches and returns only the required results. Exact counts still take one operation per subject that a pair shares,
but each costs only nanoseconds.

Block count and block size both grow with the square root of the entry count, until blocks reach a size limit that fits
comfortably in one task. An owner with more entries than a block is oversized (`giant`). It gets a dedicated block and
contributes no more to a tile than the other block contains. Oversized owners never outnumber the regular blocks, so
they are paired with each other by a direct Spark join.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tallyhall.operators.joins import skew_safe_join

MIN_BLOCK_SIZE = 2**15
MAX_BLOCK_SIZE = 2**22
PAIRS_PER_STEP = 2**21
WORD_BITS = 64


class Tiling(NamedTuple):
    tiles: GroupedData
    giants: DataFrame


def build_tiling(entries: DataFrame, num_entries: int) -> Tiling:
    """Partition `num_entries` materialized entries into tiles.

    Each entry has an `owner`, a `subject`, its owner's number of `entries`, and a `minor` flag. Two minor owners are
    never compared. Within a tile, `side` distinguishes the two blocks; it is null when a block is paired with itself.
    """
    num_blocks = max(
        math.ceil(math.sqrt(num_entries / MIN_BLOCK_SIZE)),
        math.ceil(num_entries / MAX_BLOCK_SIZE),
        1,
    )
    is_oversized = f"entries > {num_entries // num_blocks} AND NOT minor"
    block_id = f"IF({is_oversized}, owner, pmod(xxhash64(owner), {num_blocks}))"
    blocked_entries = entries.selectExpr(
        "*", f"struct(minor, {is_oversized} AS giant, {block_id} AS number) AS block"
    )
    blocks_by_subject = (
        blocked_entries.groupBy("subject", col("block").alias("other"))
        .agg(F.count("*").alias("holders"))
        .groupBy("subject")
        .agg(collect_list(struct("other", "holders")).alias("others"))
    )
    replicated_entries = (
        skew_safe_join(blocked_entries, blocks_by_subject, ["subject"], "inner")
        .selectExpr(*blocked_entries.columns, "inline(others)")
        .filter(
            "NOT (block.minor AND other.minor OR block.giant AND other.giant) AND (block != other OR holders > 1)"
        )
        .selectExpr(
            *entries.drop("entries", "minor").columns,
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "IF(block = other, NULL, block < other) AS side",
        )
    )
    return Tiling(
        replicated_entries.groupBy("low", "high"), entries.filter(is_oversized)
    )


class Tile:
    """The in-memory entries of one tile. Owners are indexed from 0 in the order of their `ids`."""

    def __init__(self, entries: pa.Table) -> None:
        self._entries = entries
        self.ids, self._first, self._owner = np.unique(
            entries["owner"], return_index=True, return_inverse=True
        )
        self._subject = np.unique(entries["subject"], return_inverse=True)[1]

    def of_owners(self, column: str) -> np.ndarray:
        return self._entries[column].to_numpy()[self._first]

    def shared(
        self,
        max_time_gap: int | None = None,
        spare: np.ndarray | None = None,
        offering: np.ndarray | bool = True,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (owner, partner, shared subject count). All of an owner's pairs are in the same batch.

        With `max_time_gap`, a subject only counts if the two entries' `at` times differ by at most that much. Without
        it, partners sharing `spare` subjects or fewer with an owner may be pruned. `offering` marks the owners that
        are eligible as partners.
        """
        is_self_join = self._entries["side"].null_count > 0
        side = np.ones(len(self.ids), bool) if is_self_join else self.of_owners("side")
        for probe_side, build_side in (
            [(side, side)] if is_self_join else [(side, ~side), (~side, side)]
        ):
            probe_mask = probe_side[self._owner]
            build_mask = (build_side & offering)[self._owner]
            bit_index = self._commonest(build_mask)
            is_skipped = self._spared(
                probe_mask,
                bit_index,
                np.zeros(len(self.ids)) if spare is None else spare,
            )
            probe_bitsets = self._words(bit_index, is_skipped)
            build_bitsets = self._words(bit_index, build_mask & (bit_index >= 0))
            for owner, partner, count in self._matches(
                probe_mask & ~is_skipped, build_mask, max_time_gap
            ):
                yield owner, partner, count + np.bitwise_count(
                    probe_bitsets[owner] & build_bitsets[partner]
                )

    def _commonest(self, build_mask: np.ndarray) -> np.ndarray:
        """Return each entry's subject rank among the `WORD_BITS` most frequent build-side subjects, or -1."""
        frequencies = np.bincount(
            self._subject[build_mask], minlength=self._subject.max() + 1
        )
        ranks = np.full(len(frequencies), -1)
        top_subjects = np.argsort(-frequencies)[:WORD_BITS]
        ranks[top_subjects] = np.arange(len(top_subjects))
        return ranks[self._subject]

    def _spared(
        self, probe_mask: np.ndarray, bit_index: np.ndarray, spare: np.ndarray
    ) -> np.ndarray:
        """Flag each owner's most frequent subjects to skip in candidate generation. They still count towards overlap."""
        frequent_idx = np.flatnonzero(probe_mask & (bit_index >= 0))
        frequent_idx = frequent_idx[
            np.lexsort((bit_index[frequent_idx], self._owner[frequent_idx]))
        ]
        is_skipped = np.zeros(len(probe_mask), bool)
        is_skipped[frequent_idx] = (
            positions_within_runs(self._owner[frequent_idx])
            < spare[self._owner[frequent_idx]]
        )
        return is_skipped

    def _words(self, bit_index: np.ndarray, mask: np.ndarray) -> np.ndarray:
        bitsets = np.zeros(len(self.ids), np.uint64)
        np.bitwise_or.at(
            bitsets,
            self._owner[mask],
            np.uint64(1) << bit_index[mask].astype(np.uint64),
        )
        return bitsets

    def _matches(
        self, probe_mask: np.ndarray, build_mask: np.ndarray, max_time_gap: int | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of match counts per pair. Sorting by subject and time makes each probe's matches contiguous."""
        times = (
            np.zeros(len(probe_mask), np.int64)
            if max_time_gap is None
            else self._entries["at"].to_numpy()
        )
        distinct_times = np.unique(times)
        num_owners = len(self.ids)

        def sort_key(indices: np.ndarray, time_offset: int) -> np.ndarray:
            return self._subject[indices] * (len(distinct_times) + 1) + np.searchsorted(
                distinct_times, times[indices] + time_offset
            )

        build_idx = np.flatnonzero(build_mask)
        probe_idx = np.flatnonzero(probe_mask)
        build_idx = build_idx[np.argsort(sort_key(build_idx, 0))]
        probe_idx = probe_idx[np.argsort(self._owner[probe_idx])]
        build_keys = sort_key(build_idx, 0)
        build_owners = self._owner[build_idx]
        probe_owners = self._owner[probe_idx]
        starts = np.searchsorted(build_keys, sort_key(probe_idx, -(max_time_gap or 0)))
        lengths = (
            np.searchsorted(build_keys, sort_key(probe_idx, (max_time_gap or 0) + 1))
            - starts
        )

        match_offsets = np.cumsum(lengths) - lengths
        batch_ids = (
            match_offsets[np.searchsorted(probe_owners, probe_owners)] // PAIRS_PER_STEP
        )
        for batch in np.split(
            np.arange(len(probe_owners)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            pair_keys = np.zeros(0, np.int64)
            counts = np.zeros(0, np.int64)
            # A batch only needs multiple chunks when a single owner has a very large number of matches.
            chunk_ids = (np.cumsum(lengths[batch]) - lengths[batch]) // (
                2 * PAIRS_PER_STEP
            )
            for chunk in np.split(batch, np.flatnonzero(np.diff(chunk_ids)) + 1):
                chunk_lengths = lengths[chunk]
                match_idx = np.arange(chunk_lengths.sum()) + np.repeat(
                    starts[chunk] - np.cumsum(chunk_lengths) + chunk_lengths,
                    chunk_lengths,
                )
                chunk_counts = np.unique(
                    np.repeat(probe_owners[chunk] * num_owners, chunk_lengths)
                    + build_owners[match_idx],
                    return_counts=True,
                )
                pair_keys, counts = (
                    _merge_counts(pair_keys, counts, *chunk_counts)
                    if len(pair_keys)
                    else chunk_counts
                )
            owner, partner = np.divmod(pair_keys, num_owners)
            yield owner[owner != partner], partner[owner != partner], counts[
                owner != partner
            ]


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray, new_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    merged_keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
    return merged_keys, np.bincount(inverse, np.append(counts, new_counts)).astype(
        np.int64
    )
