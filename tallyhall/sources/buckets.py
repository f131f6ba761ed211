"""Bucketed tables, registered in the session catalog so Spark knows they are already hash-partitioned by key.

Each write creates its own partition, identified by its `batch` number. The tables are external and are re-registered
by every session that needs them, so Spark's in-memory catalog is sufficient.
"""

import hashlib
import threading
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhall.sources.tables import Table

BUCKETS_CONF_KEY = "spark.tallyhall.buckets"


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count, or else the shuffle partition count (capped at the core count in local mode)."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    context = spark.sparkContext
    default = (
        min(shuffle_partitions, context.defaultParallelism)
        if context.master.startswith("local")
        else shuffle_partitions
    )
    return int(spark.conf.get(BUCKETS_CONF_KEY, str(default)))


class BucketedTables:
    """The bucketed tables under `root`. All have the same number of `buckets`, so they can be joined without a shuffle."""

    def __init__(self, spark: SparkSession, root: str, buckets: int) -> None:
        self._spark = spark
        self._root = root
        self._buckets = buckets
        self._prefix = (
            f"tallyhall_{hashlib.sha256(f'{root}/{buckets}'.encode()).hexdigest()[:12]}"
        )
        self._declared: dict[str, set[int]] = {}
        self._lock = threading.Lock()

    def read(self, table: Table, batch_ids: Collection[int]) -> DataFrame:
        """Read the given batches, including the `batch` column and the `removed` tombstone flag."""
        return self._spark.table(self._declare(table, batch_ids)).filter(
            f"batch IN ({', '.join(map(str, batch_ids))})"
        )

    def append(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append a batch, writing one sorted file per bucket."""
        bucketed = df.repartition(self._buckets, *table.key).withColumn(
            "batch", lit(batch_id)
        )
        bucketed.write.insertInto(self._declare(table, []))
        with self._lock:
            self._declared[table.name].add(batch_id)

    def drop(self, table: Table, batch_id: int) -> None:
        self._spark.sql(
            f"ALTER TABLE {self._declare(table, [])} DROP IF EXISTS PARTITION (batch = {batch_id})"
        )

    def _declare(self, table: Table, batch_ids: Collection[int]) -> str:
        name = f"{self._prefix}_{table.name}"
        with self._lock:
            if table.name not in self._declared:
                sort_cols = dict.fromkeys([table.layout.column, *table.key])
                location = f"{self._root}/{table.name}".replace("\\", "\\\\").replace(
                    "'", "\\'"
                )
                self._spark.sql(
                    f"""CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}, removed boolean, batch bigint)
                        USING parquet PARTITIONED BY (batch) LOCATION '{location}'
                        CLUSTERED BY ({", ".join(table.key)}) SORTED BY ({", ".join(sort_cols)})
                        INTO {self._buckets} BUCKETS"""
                )
            registered = self._declared.setdefault(table.name, set())
            if unregistered := set(batch_ids) - registered:
                partition_specs = " ".join(
                    f"PARTITION (batch = {batch_id})" for batch_id in unregistered
                )
                self._spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}"
                )
                registered |= unregistered
        return name
