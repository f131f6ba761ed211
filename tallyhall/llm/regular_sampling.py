"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer 1992).

Each partition is sorted into a run and sampled at a fixed stride. Evenly spaced samples become the splitters, which
range-partition all runs into segments. Segments between the same two splitters are shuffled to one task and merged,
and a row's rank is its position in the merged segment plus the number of rows in all preceding segments.

The skew bound is deterministic: a merged segment exceeds the average size by at most one stride per run, so it is at
most twice the average. Ties are broken by position in the run, so this holds even if all keys are equal. Only the
splitters and one count per run or segment are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    pandas_udf,
    row_number,
)

from tallyhall.llm.corpus import get_shuffle_partitions
from tallyhall.operators.ordered import with_row_number
from tallyhall.session import materialize

# The lowest 33 bits of `monotonically_increasing_id` hold the row number within a partition.
RUN_CAPACITY = 1 << 33


def add_global_rank(
    df: DataFrame, keys: Sequence[Column], segments: int | None = None
) -> DataFrame:
    """Add a 1-based `rank` column in ascending order of `keys`, which must be non-null integers.

    Rows that tie on all keys get consecutive ranks in arbitrary order.
    """
    segments = segments or get_shuffle_partitions(df)
    runs = build_sorted_runs(df, keys, segments)
    segment_sizes = dict(runs.groupBy("_segment").count().collect())
    offsets = accumulate(
        (segment_sizes.get(segment, 0) for segment in range(segments - 1)), initial=0
    )
    offsets_pdf = pd.DataFrame(enumerate(offsets), columns=["_segment", "_below"])
    # Each task receives a sequence of sorted runs, which Spark's TimSort merges, spilling to disk if needed.
    segment_window = Window.partitionBy("_segment").orderBy(*_sort_columns(keys))
    return (
        runs.repartitionById(segments, "_segment")
        .withColumn("_merged", row_number().over(segment_window))
        .join(
            broadcast(
                df.sparkSession.createDataFrame(
                    offsets_pdf, "_segment int, _below bigint"
                )
            ),
            "_segment",
        )
        .select(*df.columns, expr("_below + _merged AS rank"))
    )


def build_sorted_runs(
    df: DataFrame, keys: Sequence[Column], segments: int
) -> DataFrame:
    """Sort and materialize each partition as a run, then assign each row to a `_segment`."""
    *key_cols, row_id_col = sort_cols = _sort_columns(keys)
    keyed = df.withColumns(
        {name: key.cast("bigint") for name, key in zip(key_cols, keys, strict=True)}
    )
    # Row ids are assigned and materialized in the same task, so a retry cannot mix ids from two attempts.
    runs = materialize(
        keyed.sortWithinPartitions(*key_cols).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    splitters = _select_splitters(runs.select(*sort_cols), segments)

    @pandas_udf("int")
    def assign_segment(*columns: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _encode_sort_keys(columns)))

    return runs.withColumn("_segment", assign_segment(*sort_cols))


def _sort_columns(keys: Sequence[Column]) -> list[str]:
    return [*(f"_key_{index}" for index in range(len(keys))), "_place"]


def _select_splitters(keys: DataFrame, segments: int) -> np.ndarray:
    """Return the upper bound of each segment except the last. All runs use one stride, so their lengths may differ."""
    run_lengths = [
        length
        for _, length in keys.groupBy(expr(f"_place DIV {RUN_CAPACITY}"))
        .count()
        .collect()
    ]
    stride = max(sum(run_lengths) // (segments * max(len(run_lengths), 1)), 1)
    n_samples = max(sum(length // stride for length in run_lengths), 1)
    samples = with_row_number(
        keys.where(f"(_place % {RUN_CAPACITY} + 1) % {stride} = 0"), [], keys.columns
    )
    is_boundary = f"position * {segments} DIV {n_samples} > (position - 1) * {segments} DIV {n_samples}"
    splitters = (
        samples.where(f"{is_boundary} AND position < {n_samples}")
        .drop("position")
        .toArrow()
    )
    return np.sort(_encode_sort_keys(splitters.columns))


def _encode_sort_keys(columns: Sequence[Sequence[int]]) -> np.ndarray:
    """Encode rows of signed integers as order-preserving byte strings."""
    unsigned = (
        np.column_stack([np.asarray(column, np.int64) for column in columns]).view(
            np.uint64
        )
        ^ 1 << 63
    )
    return unsigned.astype(">u8").view(f"S{8 * len(columns)}").ravel()
