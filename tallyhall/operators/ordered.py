"""Running totals, previous values and row numbers within groups of any size.

A window function processes each group in a single task. These operators instead range-partition on the group
and sort keys, which splits a large group into consecutive, evenly sized partitions. Windows run within each
partition and are then combined with the aggregates carried over from the group's preceding partitions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize_with_count, materialize, get_row_count

# A single task sorts a group of this many rows in about a second.
MAX_UNSLICED_GROUP = 200_000


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition id `_slice` and a `_row` id that is consecutive within it.

    Partition bounds are sampled, so the result is materialized to give all downstream reads the same partitioning.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def look_back(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each row's group. `order` must have no ties.

    Each entry in `sums` adds the sum over the preceding rows, or 0 if there are none. Each entry in `lasts`
    adds the last non-null preceding value.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    partitioned_df = _range_partition(rows.withColumns(sums | lasts), [*by, *order])
    slice_keys = [*by, "_slice"]

    def build_running_aggregates(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sum_cols = {name: F.sum(name).over(window) for name in sums}
        return sum_cols | {
            name: last(name, ignorenulls=True).over(window) for name in lasts
        }

    partition_aggregates = partitioned_df.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            expr(f"max_by({name}, IF({name} IS NULL, NULL, _row)) AS {name}")
            for name in lasts
        ),
    )
    carry_cols = {
        f"_carried_{name}": value
        for name, value in build_running_aggregates(by, "_slice").items()
    }
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carry_df = (
        partition_aggregates.withColumns(carry_cols)
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in carry_cols))
        .select(*slice_keys, *carry_cols)
    )
    partial_df = partitioned_df.withColumns(
        build_running_aggregates(slice_keys, "_row")
    )
    return skew_safe_join(partial_df, broadcast(carry_df), slice_keys).selectExpr(
        *rows.columns,
        *(
            f"coalesce({name}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sums
        ),
        *(f"coalesce({name}, _carried_{name}) AS {name}" for name in lasts),
    )


def with_running_aggregates_by_key(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    sizing_df: DataFrame | None = None,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Variant of `look_back` optimized for mostly small groups. `rows` must be deterministic across reads.

    Range partitioning costs two extra shuffles and a materialization, so groups are counted first and only large
    ones are split. Two optional hints reduce the cost without changing the result. `sizing_df` holds nearly all rows
    of each group and is counted instead of `rows`. `max_group_size` is an approximate upper bound on group size;
    counting is skipped if it rules out large groups.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_cols = {
        name: coalesce(F.sum(value).over(window), lit(0))
        for name, value in (sums or {}).items()
    }
    last_cols = {
        name: last(value, ignorenulls=True).over(window)
        for name, value in (lasts or {}).items()
    }
    if max_group_size <= MAX_UNSLICED_GROUP:
        return rows.withColumns(sum_cols | last_cols)
    group_sizes = (rows if sizing_df is None else sizing_df).groupBy(*by).count()
    if not get_row_count(
        hot_keys := materialize_with_count(
            group_sizes.filter(col("count") > MAX_UNSLICED_GROUP).drop("count")
        )
    ):
        return rows.withColumns(sum_cols | last_cols)
    small_groups_df = skew_safe_join(
        rows, broadcast(hot_keys), by, "left_anti"
    ).withColumns(sum_cols | last_cols)
    return small_groups_df.unionByName(
        look_back(
            skew_safe_join(rows, broadcast(hot_keys), by, "left_semi"),
            by,
            order,
            sums,
            lasts,
        )
    )


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if `by` is empty."""
    if by:
        return look_back(rows, by, order, sums={name: lit(1)}).withColumn(
            name, col(name) + 1
        )
    # A global row number is the position within the partition, offset by the row count of the preceding partitions.
    partitioned_df = _range_partition(rows, order)
    offsets, total_rows = {}, 0
    for partition_id, row_count, max_row_id in sorted(
        partitioned_df.groupBy("_slice").agg(count("*"), F.max("_row")).collect()
    ):
        total_rows += row_count
        offsets[partition_id] = total_rows - max_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned_df.selectExpr(
        *rows.columns, f"_row + array({offsets_sql})[_slice] AS {name}"
    )
