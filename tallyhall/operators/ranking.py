"""Ranking and top-N operators that avoid sorting an entire region or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first

from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.ordered import look_back


def build_rank_lookup(
    df: DataFrame,
    by: Sequence[str],
    count_cols: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Map each distinct count in a group to its rank: 1 plus the number of the group's rows with a higher count.

    Only the histogram of counts is sorted. It stays small regardless of input size, because counts that sum to N
    have fewer than sqrt(2N) distinct values.
    """
    histogram = df.groupBy(*by, *count_cols).agg(count("*").alias("_level"))
    window = Window.partitionBy(*by).orderBy(
        *(desc_nulls_first(col_name) for col_name in count_cols)
    )
    return histogram.select(
        *by,
        *count_cols,
        (F.sum("_level").over(window) - col("_level") + 1).alias(output_col),
    )


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    count_cols: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Add each row's rank within its group, with gaps after ties as in SQL RANK. `df` is read twice."""
    return skew_safe_join(
        df, build_rank_lookup(df, by, count_cols, output_col), [*by, *count_cols]
    )


def with_distributed_rank(
    df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Variant of `with_rank` for high-cardinality scores, where the histogram itself must be distributed."""
    histogram = df.groupBy(*by, score_col).agg(count("*").alias("_level"))
    cumulative_counts = look_back(
        histogram, by, [desc_nulls_first(score_col)], sums={"_ahead": col("_level")}
    )
    return skew_safe_join(
        df,
        cumulative_counts.selectExpr(*by, score_col, "_ahead + 1 AS rank"),
        [*by, score_col],
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based row number.

    For limits up to 1,000, Spark applies the group limit to each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn(output_col, row_number).filter(f"{output_col} <= {limit}")
    return top_df.withColumn(output_col, col(output_col).cast("bigint"))
