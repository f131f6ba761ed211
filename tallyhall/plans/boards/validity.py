"""Cache expiry helpers. Published results record when they were computed and when they expire."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhall.functions.clock import timestamp_literal

CACHE_TIMESTAMP_COLUMNS = "cached_at timestamp_ntz, expires_at timestamp_ntz"


def with_expiry(df: DataFrame, as_of: datetime, ttl_seconds: int) -> DataFrame:
    return df.withColumns(
        {
            "cached_at": timestamp_literal(as_of),
            "expires_at": timestamp_literal(as_of + timedelta(seconds=ttl_seconds)),
        }
    )


def filter_unexpired(cached: DataFrame, now: datetime) -> DataFrame:
    return cached.filter(col("expires_at") > timestamp_literal(now)).drop("expires_at")


def is_expired(cached: DataFrame, now: datetime) -> bool:
    """Return True if the cache has no unexpired rows."""
    return filter_unexpired(cached, now).isEmpty()
