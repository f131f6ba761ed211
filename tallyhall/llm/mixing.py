"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size in the mixture divided by its actual size. Each document is replicated a
Poisson-distributed number of times with that mean, so every source reaches its weight in expectation without sorting
or counting its documents. Sampling and the final order are hash-based, so the mixture is deterministic across reruns,
task retries and different partitionings.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    pandas_udf,
    shiftright,
    when,
    xxhash64,
)

from tallyhall.llm.corpus import (
    alias_passthrough_columns,
    get_shuffle_partitions,
    text_or_empty,
)
from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import broadcast_if_small, materialize

COPIES_PER_BLOCK = 256


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size`, target `weight` and the sampling `rate` needed to reach that weight.

    Sizes are in UTF-8 bytes, plus one per document for its terminator. The mixture is `epochs` times the input size.
    `weights` are normalized to sum to 1 over the sources present, and sources missing from it get a rate of 0. Without
    `weights`, each weight is proportional to size ** (1 / `temperature`). A null source is treated like any other.
    """
    if not (
        temperature > 0
        and all(
            0 <= number < math.inf for number in (epochs, *(weights or {}).values())
        )
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    sizes = docs.groupBy(col("source").cast("string")).agg(
        F.sum(octet_length(text_or_empty()) + 1).alias("size")
    )
    sources = materialize(sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    fraction = col("weight") / (total_weight or 1.0)
    return sources.withColumns(
        {
            "weight": fraction,
            "rate": fraction * (epochs * (total_size or 0)) / col("size"),
        }
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, labelled: bool = True
) -> DataFrame:
    """Resample rows at the rates from `compute_source_rates` and shuffle the result.

    Sampling depends only on `seed`, `doc_id` and the text, so duplicate rows get the same number of copies, and null
    ids and texts are sampled like any others. Sources without a rate are dropped. If `labelled`, the output includes a
    zero-based `copy` index and the `shuffle_key` it is sorted by, replacing any input columns with those names.
    Long texts are not truncated, and empty input gives an empty result.
    """
    label_cols = ["copy", "shuffle_key"] if labelled else []
    aliased_cols, restored_cols = alias_passthrough_columns(docs, label_cols)
    sample_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    hashed = docs.select(
        col("source").cast("string"), sample_hash.alias("draw"), *aliased_cols
    )
    with_rates = skew_safe_join(
        hashed, broadcast_if_small(rates.select("source", "rate")), ["source"], "inner"
    )
    quantile_udf = pandas_udf(poisson_quantiles, "bigint")
    blocks = with_rates.withColumn(
        "copies", quantile_udf(_hash_to_uniform("draw"), "rate")
    ).withColumn(
        "first",
        explode(
            expr(f"IF(copies > 0, sequence(0L, copies - 1, {COPIES_PER_BLOCK}), NULL)")
        ),
    )
    if not rates.where(col("rate") > COPIES_PER_BLOCK).isEmpty():
        # A few heavily upsampled documents make up much of the mixture, so repartition to avoid skew in the explode.
        blocks = blocks.repartition(get_shuffle_partitions(docs), "draw", "first")
    replicated = blocks.withColumn(
        "copy",
        explode(
            expr(f"sequence(first, least(first + {COPIES_PER_BLOCK}, copies) - 1)")
        ),
    )
    return _sort_by_hash(
        replicated.withColumn("shuffle_key", xxhash64("draw", "copy"))
    ).select(*restored_cols, *label_cols)


def poisson_quantiles(levels: pd.Series, means: pd.Series) -> pd.Series:
    """Evaluate the inverse Poisson CDF: for each level in [0, 1), return the lowest count whose CDF exceeds it."""
    counts = np.zeros(len(levels), np.int64)
    for mean, indices in means.groupby(means).indices.items():
        if mean > 0:
            # Truncate the support: the probability mass in the tails is below double precision.
            half_width = 10 * math.sqrt(mean) + 20
            support = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
            log_pmf = np.cumsum(np.log(mean / np.maximum(support, 1)))
            cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
            counts[indices] = support[
                np.searchsorted(cdf / cdf[-1], levels.to_numpy()[indices], side="right")
            ]
    return pd.Series(counts)


def _hash_to_uniform(hash_col: str) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1), preserving order."""
    return shiftright(hash_col, 11) / float(1 << 53) + 0.5


def _sort_by_hash(df: DataFrame) -> DataFrame:
    """Sort by `shuffle_key`. Hashes are uniform, so equal-width range partitions avoid a global sort's sampling pass."""
    n_partitions = get_shuffle_partitions(df)
    partition_id = floor(_hash_to_uniform("shuffle_key") * n_partitions).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
