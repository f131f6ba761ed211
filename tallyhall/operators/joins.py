"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join that lets Spark always split skewed partitions. `right_df` should have few rows per key.

    Adaptive query execution (AQE) broadcasts `right_df` if it is small at runtime, and otherwise splits a hot
    key's partition across tasks. AQE skips the split when an adjacent aggregation or join shares the join's
    partitioning, as happens whenever aggregates are joined back to their source rows. Adding a hash of the
    keys to the join condition gives the join its own partitioning.
    """
    if mismatched_keys := [
        key for key in keys if dict(left_df.dtypes)[key] != dict(right_df.dtypes)[key]
    ]:
        raise TypeError(
            f"join keys must be of one type on both sides to hash alike: {mismatched_keys}"
        )
    hash_expr = f"xxhash64({', '.join(keys)})"
    key_aliases = {f"_their_{key}": key for key in keys}
    value_cols = [name for name in right_df.columns if name not in keys]
    left = left_df.selectExpr("*", f"{hash_expr} AS _hash")
    right = right_df.selectExpr(
        f"{hash_expr} AS _their_hash",
        *(f"{key} AS {name}" for name, key in key_aliases.items()),
        *value_cols,
    )
    condition = " AND ".join(
        [
            "_hash = _their_hash",
            *(f"{key} <=> {name}" for name, key in key_aliases.items()),
        ]
    )
    return left.join(right, expr(condition), how).drop(
        "_hash", "_their_hash", *key_aliases
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
