"""SparkSession setup, plus helpers for truncating lineage and running independent writes concurrently."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a month of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streams and iterative jobs rerun the same few hundred stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # By default, even the smallest sort or aggregation starts by zeroing a memory page of up to 64 MB.
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# A hash table of this many key tuples takes well under 100 MB.
MAX_BROADCAST_KEYS = 500_000

# Sorting or aggregating this many narrow rows takes about 200 MB per task.
ROWS_PER_TASK = 2_000_000

_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `spark-submit` supplies the master if none is given."""
    builder = SparkSession.builder.appName("tallyhall").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on storage that the cluster shares"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="tallyhall-")
        )
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Materialize one iteration of a loop that self-joins its result.

    A checkpoint inherits the planner's size estimate, which such a loop squares on every iteration until planning
    takes longer than execution. Rebuilding the DataFrame from the checkpoint's RDD discards that estimate.
    """
    checkpointed_jdf = materialize(rows)._jdf
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` with `materialize_fn`, observing the row count and any numeric `aggregates` in the same job."""
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    materialized = materialize_fn(
        rows.observe(observation, count("*").alias("_rows"), *metric_cols)
    )
    metrics = observation.get
    row_count = metrics.pop("_rows")
    # The optimizer eliminates joins with a DataFrame that it knows is empty.
    materialized = materialized if row_count else materialized.limit(0)
    _ROW_COUNTS[materialized] = row_count
    return materialized, metrics


def materialize_with_count(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and cache the row count, unless already cached, so `get_row_count` triggers no job."""
    return rows if rows in _ROW_COUNTS else materialize_with_metrics(rows)[0]


def get_row_count(rows: DataFrame) -> int:
    return _ROW_COUNTS[rows] if rows in _ROW_COUNTS else rows.count()


def broadcast_if_small(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Select `key_cols` (all columns by default) from the materialized `rows`, for filtering a large table.

    Up to `MAX_BROADCAST_KEYS` rows are broadcast to avoid shuffling that table; larger inputs get no join hint.
    """
    keys = rows.select(*key_cols) if key_cols else rows
    return broadcast(keys) if get_row_count(rows) <= MAX_BROADCAST_KEYS else keys


def materialize_keys(keys: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize_with_count(keys))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and splits `rows` rows into at most `ROWS_PER_TASK` per task.

    Adaptive query execution sizes tasks by compressed input bytes, a poor estimate for tasks that explode their rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
