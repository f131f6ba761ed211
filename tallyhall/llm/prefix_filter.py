"""Adaptive prefix filtering (Wang, Li and Feng 2012), run locally within a Spark task.

With shingles ordered by ascending frequency, a set of size n with minimum overlap o has a prefix of n - o + l shingles
for any l >= 1. Two similar sets share at least min(l1, l2) prefix shingles. A longer prefix needs more index lookups
but leaves fewer candidates to verify, so the prefix length is chosen per set.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhall.llm.words import segment_positions

COLUMNS_PER_PRODUCT = 2048

PREFIX_SCHEMA = "probing int, indexing int, prefix int, required bigint"


class PrefixLengths(NamedTuple):
    """Prefix lengths, measured in shingle bundles.

    Similar sets overlap within their `probing` prefixes, and the smaller set within its `indexing` prefix.
    `prefix` is the extended prefix, in which `required` shingles must match.
    """

    probing: int
    indexing: int
    prefix: int
    required: int


class SparseMatrix(NamedTuple):
    """A COO sparse matrix with `height` rows: entry i has value `weights[i]` at row `rows[i]`, column `keys[i]`."""

    height: int
    rows: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


def choose_prefix(
    size: int, frequencies: np.ndarray, weights: np.ndarray, threshold_pct: int
) -> PrefixLengths:
    """Return the lowest-cost prefix for a set, given the frequencies and weights of its shared bundles.

    The remaining shingles are unique to the set and sort first.
    """
    cum_sizes = size - weights.sum() + np.cumsum(weights)
    overlap = -(-threshold_pct * size // 100)
    overlap_with_larger = -(-2 * threshold_pct * size // (100 + threshold_pct))
    probing, indexing = np.searchsorted(
        cum_sizes - weights, [size - overlap + 1, size - overlap_with_larger + 1]
    )
    valid_prefixes = slice(probing - 1, None)
    required = cum_sizes[valid_prefixes] - (size - overlap)
    lookups = np.cumsum(frequencies - 1)[valid_prefixes]
    # Each candidate accounts for at least `required` of the prefix's total matches with other sets.
    max_candidates = np.cumsum((frequencies - 1.0) * weights)[valid_prefixes] / required
    best = np.argmin(lookups + max_candidates * len(weights))
    return PrefixLengths(probing, indexing, probing + best, required[best])


def add_prefix_columns(
    batches: Iterable[pa.RecordBatch], threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    """Append the `PREFIX_SCHEMA` columns to batches of sets with `size` and `bundles` columns."""
    dtypes = pa.int32(), pa.int32(), pa.int32(), pa.int64()
    for batch in batches:
        splits = np.cumsum(batch["bundles"].value_lengths())
        frequencies, _, weights = (
            np.split(np.array(field), splits)
            for field in batch["bundles"].flatten().flatten()
        )
        prefixes = [
            choose_prefix(*row, threshold_pct)
            for row in zip(batch["size"].to_pylist(), frequencies, weights)
        ]
        for name, dtype in zip(PrefixLengths._fields, dtypes, strict=True):
            batch = batch.append_column(
                name, pa.array([getattr(prefix, name) for prefix in prefixes], dtype)
            )
        yield batch


def find_similar_rows(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    pair_mask: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and exact overlap of each `pair_mask` pair meeting the Jaccard threshold."""

    def column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left[name].to_numpy()[:, None], right[name].to_numpy()

    matches = compute_overlaps(
        *(
            entries(side["keys"], side["weights"], side["prefix"])
            for side in (left, right)
        )
    )
    size_mask = 100 * np.minimum(*column_pair("size")) >= threshold_pct * np.maximum(
        *column_pair("size")
    )
    candidates = (
        pair_mask & size_mask & (matches >= np.minimum(*column_pair("required")))
    )

    left_idx = np.flatnonzero(candidates.any(axis=1))
    right_idx = np.flatnonzero(candidates.any(axis=0))
    overlaps = compute_overlaps(
        *(
            entries(side["keys"], side["weights"])
            for side in (left.take(left_idx), right.take(right_idx))
        )
    )
    grid = np.ix_(left_idx, right_idx)
    is_similar = candidates[grid] & (
        100 * overlaps
        >= threshold_pct * (np.add(*column_pair("size"))[grid] - overlaps)
    )
    left_hits, right_hits = np.nonzero(is_similar)
    return left_idx[left_hits], right_idx[right_hits], overlaps[is_similar]


def entries(
    keys: pa.ListArray,
    weights: pa.ListArray | None = None,
    limits: pa.Array | None = None,
) -> SparseMatrix:
    """Build a sparse matrix from each row's keys, optionally truncated to per-row `limits`. Weights default to 1."""
    lengths = keys.value_lengths().to_numpy()
    flat_keys = keys.flatten().to_numpy()
    rows = np.repeat(np.arange(len(keys)), lengths)
    flat_weights = (
        np.ones(len(flat_keys)) if weights is None else weights.flatten().to_numpy()
    )
    selection = (
        slice(None)
        if limits is None
        else segment_positions(lengths) < limits.to_numpy()[rows]
    )
    return SparseMatrix(
        len(keys), rows[selection], flat_keys[selection], flat_weights[selection]
    )


def compute_overlaps(left: SparseMatrix, right: SparseMatrix) -> np.ndarray:
    """Return the total weight of the shared keys for each pair of left and right rows."""
    common_keys = np.intersect1d(left.keys, right.keys)
    overlaps = np.zeros((left.height, right.height))
    for start in range(0, len(common_keys), COLUMNS_PER_PRODUCT):
        keys = common_keys[start : start + COLUMNS_PER_PRODUCT]
        overlaps += _to_dense(left, keys) @ np.sign(_to_dense(right, keys)).T
    return overlaps.astype(np.int64)


def _to_dense(sparse: SparseMatrix, keys: np.ndarray) -> np.ndarray:
    columns = np.minimum(np.searchsorted(keys, sparse.keys), len(keys) - 1)
    found = keys[columns] == sparse.keys
    matrix = np.zeros((sparse.height, len(keys)))
    matrix[sparse.rows[found], columns[found]] = sparse.weights[found]
    return matrix
