"""Table storage on append-only, numbered Parquet batches.

Overwriting Parquet in place loses rows if a job fails midway, and cannot update two tables atomically. So every write
creates a new batch, and a small versioned JSON manifest lists the folders that make up each table. Writing the next
manifest commits a job's changes atomically. Only one writer process is supported at a time.

Row updates and count increments are also appended, then merged on read with a `groupBy`. A partition is compacted
into a single batch once it reaches `MAX_BATCHES`.
"""

import copy
import hashlib
import json
import secrets
import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract

from tallyhall.functions.clock import timestamp_literal
from tallyhall.session import (
    broadcast_if_small,
    materialize_with_count,
    new_temp_path,
    get_row_count,
)
from tallyhall.sources.buckets import BucketedTables, get_default_num_buckets
from tallyhall.sources.export import create_empty_df, table_path
from tallyhall.sources.files import StoragePath
from tallyhall.sources.tables import AppendOrder, DayPartitioning, Table

MAX_BATCHES = 32
MAX_LISTED_IDS = 1000

# Labels for folders that do not hold a named partition: a raw export, rows of an unpartitioned table, updates to
# those rows, or a compacted segment of an append-ordered table.
UNSORTED = "*"
ROWS = "rows"
CHANGES = "changes"
CLOSED = "closed"

# Maps each folder path to its partition value or one of the labels above.
FolderMap = dict[str, str]


def build_pruning_filter(column: str, df: DataFrame, rises: bool = False) -> Column:
    """Build a filter covering the ids in the materialized `df`, so Spark can prune buckets, files and row groups.

    Small inputs use an IN list. Large ones use a min/max range, which only helps if ids increase in append order
    (`rises`); otherwise nothing is pruned.
    """
    if (row_count := get_row_count(df)) > MAX_LISTED_IDS:
        return (
            col(column).between(*df.agg(F.min(column), F.max(column)).first())
            if rises
            else lit(True)
        )
    ids = {
        f"{value}L"
        for (value,) in (df.select(column).collect() if row_count else [])
        if value is not None
    }
    return expr(f"{column} IN ({', '.join(ids)})" if ids else "false")


def _parse_batch_id(path: str) -> int:
    return int(path.rpartition("/batch=")[2].partition("/")[0])


class Warehouse:
    """Versioned tables stored under `root`. Exported tables start from their read-only files in `data_dir`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = StoragePath(spark, data_dir).uri()
        self.root = StoragePath(spark, root).uri() if root else new_temp_path(spark)
        self._parent: Warehouse | None = None
        self._lock = threading.Lock()
        # For each folder written by this instance, track its table and the last version that referenced it.
        self._own: dict[str, Table] = {}
        self._last_listed: dict[str, int] = {}
        self._state = {
            "version": 0,
            "buckets": get_default_num_buckets(spark),
            "tables": {},
            "marks": {},
        }
        if root and (versions := StoragePath(spark, f"{root}/versions").children()):
            self._state = json.loads(
                StoragePath(spark, f"{root}/versions/{versions[-1]}").read_text()
            )
        self._bucketed = BucketedTables(spark, self.root, self._state["buckets"])

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written to this warehouse."""
        return table.name in self._state["tables"]

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse or in the input directory."""
        return (
            self.has(table)
            or StoragePath(self.spark, table_path(self.data_dir, table)).exists()
        )

    def revision(self, table: Table) -> str:
        """Return a fingerprint that changes whenever the table does, used to detect stale derived tables."""
        return hashlib.sha256(
            json.dumps(sorted(self._folders(table))).encode()
        ).hexdigest()

    def partitions(self, table: Table) -> set[str]:
        return set(self._folders(table).values())

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table, pruning folders that cannot contain `partitions` if given."""
        return self._resolved(table, self._folders(table, partitions))

    def read_since(self, table: Table, start: datetime) -> DataFrame:
        """Read the rows of a day-partitioned table dated at or after `start`."""
        days = [
            day for day in self.partitions(table) if day >= start.date().isoformat()
        ]
        return self.read(table, days).filter(
            col(table.layout.column) >= timestamp_literal(start)
        )

    def read_after(self, table: Table, start: datetime) -> DataFrame:
        """Read the rows of a day-partitioned table dated strictly after `start`."""
        return self.read_since(table, start + timedelta(microseconds=1))

    def read_near(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Read a pruned superset of the rows that match `lookup_df` on the table's layout column."""
        if table.is_partitioned:
            return self._resolved(table, self._folders_near(table, lookup_df))
        if table.layout and self.has(table):
            return self.read(table).filter(
                build_pruning_filter(
                    table.layout.column, lookup_df, rises=not table.is_bucketed
                )
            )
        return self.read(table)

    def create(self, table: Table) -> None:
        """Create an empty table that has no export."""
        self._commit({table.name: {}}, {}, expected={table.name: None})

    def partition_export(self, table: Table) -> None:
        """Rewrite a table's raw export into its layout, once. Until then, every read is a full scan."""
        if export_folders := self._folders(table, []):
            self._write(table, self._scan(table, export_folders), export_folders)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Their keys must be new unless the table aggregates rows on read."""
        if table.is_bucketed:
            self.partition_export(table)
        self._write(table, df, instead_of={})
        self._compact(table)

    def amend(self, table: Table, df: DataFrame) -> None:
        """Append one change record per key to a bucketed table. Records flagged `removed` are tombstones."""
        self.partition_export(table)
        self._write(table, df, instead_of={}, holds=CHANGES)
        self._compact(table)

    def replace(
        self, table: Table, df: DataFrame, partition: str | None = None
    ) -> None:
        """Overwrite the whole table, or a single partition, with `df`."""
        superseded = {
            path: label
            for path, label in self._folders(table).items()
            if partition in (None, label)
        }
        self._write(table, df, superseded, partition)

    def rewrite(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the folders containing the keys in `changes` with `merge_fn(existing_rows, changes)`."""
        folders = self._folders(table)
        if table.is_partitioned and len(folders) > 1:
            changes = materialize_with_count(changes)
            folders = self._folders_near(table, changes)
            if len(folders) > max(1, len(set(folders.values()) - {UNSORTED})):
                folders = self._folders_holding(table, folders, changes)
        self._write(table, merge_fn(self._resolved(table, folders), changes), folders)

    def expire(self, table: Table, cutoff: datetime) -> DataFrame:
        """Delete the rows dated before `cutoff` from a day-partitioned table and return them.

        Fully expired partitions are dropped without being read; only a day split by the cutoff is rewritten.
        """
        cutoff_day = cutoff.date().isoformat()
        current_folders = self._state["tables"].get(table.name)
        expired_folders = self._folders(
            table, [day for day in self.partitions(table) if day < cutoff_day]
        )
        boundary_folders = self._folders(
            table, [] if cutoff.time() == time.min else [cutoff_day]
        )
        is_expired = col(table.layout.column) < timestamp_literal(cutoff)
        if boundary_folders:
            self._write(
                table,
                self._scan(table, boundary_folders).filter(~is_expired),
                expired_folders | boundary_folders,
            )
        elif expired_folders:
            retained_folders = {
                path: label
                for path, label in current_folders.items()
                if path not in expired_folders
            }
            self._commit(
                {table.name: retained_folders},
                {},
                expected={table.name: current_folders},
            )
        return self._scan(table, expired_folders | boundary_folders).filter(is_expired)

    def mark(self, job: str) -> str | None:
        """Return the job's last recorded progress marker, if any."""
        return self._state["marks"].get(job)

    def set_mark(self, job: str, mark: str) -> None:
        self._commit(tables={}, marks={job: mark})

    @contextmanager
    def atomic(self) -> Iterator["Warehouse"]:
        """Open a transaction whose changes are committed atomically if the block exits without error."""
        txn = copy.copy(self)
        txn._parent = self
        base_state = txn._state
        yield txn
        tables, marks = (
            {
                name: value
                for name, value in txn._state[section].items()
                if base_state[section].get(name) != value
            }
            for section in ("tables", "marks")
        )
        if tables or marks:
            self._commit(
                tables,
                marks,
                expected={name: base_state["tables"].get(name) for name in tables},
            )

    def once(
        self, job: str, mark: object, action: Callable[["Warehouse"], object]
    ) -> None:
        """Run `action` in a transaction, unless the job's last completed run had the same progress marker."""
        if self.mark(job) != str(mark):
            with self.atomic() as txn:
                action(txn)
                txn.set_mark(job, str(mark))

    def reclaim(self, grace: int) -> None:
        """Delete folders written by this instance that none of the last `grace` versions references."""
        for path, version in list(self._last_listed.items()):
            if version <= self._state["version"] - grace:
                if self._own[path].is_bucketed:
                    self._bucketed.drop(self._own[path], _parse_batch_id(path))
                StoragePath(self.spark, path).remove()
                del self._last_listed[path], self._own[path]

    def unused_folders(self) -> list[str]:
        """List folders that no table references. Those from earlier runs are left for an operator to clean up."""

        def list_subfolders(folder: str, prefix: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in StoragePath(self.spark, folder).children()
                if name.startswith(prefix)
            ]

        return [
            folder
            for name, current_folders in self._state["tables"].items()
            for batch_path in list_subfolders(f"{self.root}/{name}", "batch=")
            for folder in list_subfolders(batch_path, "part=") or [batch_path]
            if folder not in current_folders
        ]

    def _folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> FolderMap:
        initial_folders = (
            {table_path(self.data_dir, table): UNSORTED} if table.exported else {}
        )
        folders = self._state["tables"].get(table.name, initial_folders)
        if partitions is None:
            return folders
        selected_labels = {UNSORTED, *partitions}
        return {
            path: label for path, label in folders.items() if label in selected_labels
        }

    def _folders_near(self, table: Table, lookup_df: DataFrame) -> FolderMap:
        if len(self.partitions(table)) <= 1:
            return self._folders(table)
        return self._folders(
            table,
            [
                label
                for (label,) in lookup_df.select(table.layout.label())
                .distinct()
                .collect()
            ],
        )

    def _folders_holding(
        self, table: Table, folders: FolderMap, lookup_df: DataFrame
    ) -> FolderMap:
        """Prune partitions made up of many batches to the folders that contain a key from `lookup_df`."""
        keys = broadcast_if_small(lookup_df, *table.key)
        folder_suffix = regexp_extract(
            "_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1
        ).alias("ending")
        matched_df = (
            self._scan(table, folders)
            .select(*table.key, folder_suffix)
            .join(keys, list(table.key), "left_semi")
        )
        matched_suffixes = {
            row.ending for row in matched_df.select("ending").distinct().collect()
        }
        suffix_by_path = {
            path: "/".join(path.split("/")[-2:])
            for path, label in folders.items()
            if label != UNSORTED
        }
        has_export_match = not matched_suffixes <= set(suffix_by_path.values())
        return {
            path: label
            for path, label in folders.items()
            if (
                has_export_match
                if label == UNSORTED
                else suffix_by_path[path] in matched_suffixes
            )
        }

    def _scan(self, table: Table, folders: FolderMap) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        if table.is_bucketed and UNSORTED not in folders.values():
            return self._bucketed.read(table, list(map(_parse_batch_id, folders)))
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _resolved(self, table: Table, folders: FolderMap) -> DataFrame:
        df = self._scan(table, folders)
        if table.combined_by and len(folders) > len(set(folders.values())):
            df = df.groupBy(*table.key).agg(*map(expr, table.combined_by))
        elif table.is_bucketed and CHANGES in folders.values():
            value_columns = [
                name
                for name in (*table.schema.names, "removed")
                if name not in table.key
            ]
            latest_values = (
                expr(f"max_by({name}, batch) AS {name}") for name in value_columns
            )
            df = df.groupBy(*table.key).agg(*latest_values).filter("NOT removed")
        return df.selectExpr(*table.schema.names)

    def _compact(self, table: Table) -> None:
        folders = {
            path: label
            for path, label in self._folders(table).items()
            if label != CLOSED
        }
        batch_counts = Counter(
            label if table.is_partitioned else ROWS for label in folders.values()
        )
        full_partitions = {
            label for label, count in batch_counts.items() if count >= MAX_BATCHES
        }
        if to_compact := {
            path: label
            for path, label in folders.items()
            if label in full_partitions or ROWS in full_partitions
        }:
            output_label = CLOSED if isinstance(table.layout, AppendOrder) else None
            self._write(
                table, self._resolved(table, to_compact), to_compact, output_label
            )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        instead_of: FolderMap,
        holds: str | None = None,
    ) -> None:
        expected = {table.name: self._state["tables"].get(table.name)}
        folders = self._folders(table)
        # Increase the batch id by a random step to avoid colliding with files left by an aborted write.
        last_batch_id = max(
            (
                _parse_batch_id(path)
                for path, label in folders.items()
                if label != UNSORTED
            ),
            default=0,
        )
        batch_id = last_batch_id + 1 + secrets.randbits(32)
        batch_path = f"{self.root}/{table.name}/batch={batch_id}"

        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in table.schema
        ]
        if table.is_bucketed:
            self._bucketed.append(
                table,
                df.selectExpr(*cast_exprs, "removed" if holds == CHANGES else "false"),
                batch_id,
            )
        elif isinstance(table.layout, DayPartitioning) and not holds:
            # A date gives the same folder name as the string label, but avoids per-row formatting and sorts numerically.
            dated_df = df.selectExpr(*cast_exprs).withColumn("part", table.layout.day())
            # When writing many days, rebalancing gives each small partition one file and splits large ones across tasks.
            dated_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                batch_path
            )
        elif table.is_partitioned and not holds:
            df.selectExpr(*cast_exprs).withColumn(
                "part", table.layout.label()
            ).write.partitionBy("part").parquet(batch_path)
        else:
            df.selectExpr(*cast_exprs).write.parquet(
                f"{batch_path}/part={holds}" if table.is_partitioned else batch_path
            )

        child_names = StoragePath(self.spark, batch_path).children()
        if table.is_partitioned:
            new_folders = {
                f"{batch_path}/{name}": name.removeprefix("part=")
                for name in child_names
            }
        else:
            new_folders = {batch_path: holds or ROWS} if child_names else {}
        with self._lock:
            self._own.update(dict.fromkeys(new_folders, table))
            self._last_listed.update(
                dict.fromkeys(new_folders, self._state["version"] + 1)
            )
        retained_folders = {
            path: label for path, label in folders.items() if path not in instead_of
        }
        self._commit({table.name: retained_folders | new_folders}, {}, expected)

    def _commit(self, tables: dict, marks: dict, expected: dict | None = None) -> None:
        with self._lock:
            for name, expected_folders in (expected or {}).items():
                if self._state["tables"].get(name) != expected_folders:
                    raise RuntimeError(
                        f"table {name} was changed by another job in the meantime"
                    )
            state = self._state | {
                "version": self._state["version"] + (self._parent is None),
                "tables": self._state["tables"] | tables,
                "marks": self._state["marks"] | marks,
            }
            if self._parent is None:
                manifest_path = StoragePath(
                    self.spark, f"{self.root}/versions/{state['version']:012d}.json"
                )
                manifest_path.create_text(json.dumps(state))
                referenced_paths = {
                    path for folders in state["tables"].values() for path in folders
                }
                self._last_listed.update(
                    dict.fromkeys(
                        referenced_paths & self._last_listed.keys(), state["version"]
                    )
                )
            self._state = state
