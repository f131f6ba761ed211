"""Row-level changes to stored tables, implemented as joins on the table's key.

Keys are unique and non-null, so these joins are not skewed. A bucketed table is never shuffled: the changes are
shuffled to match its buckets, and only the changed rows are written.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyhall.session import (
    broadcast_if_small,
    materialize_with_count,
    materialize_with_metrics,
    get_row_count,
)
from tallyhall.sources.tables import Table
from tallyhall.sources.warehouse import Warehouse


def merge(
    store: Warehouse,
    table: Table,
    changes: DataFrame,
    update: Mapping[str, str],
    insert: Mapping[str, str] | None = None,
    insert_if: str = "true",
) -> None:
    """Apply `changes`, which must have one row per key, with SQL MERGE semantics.

    `update` and `insert` map columns to SQL expressions over `old` (the target row) and `new` (the source row).
    Other columns keep their value, or are null in an inserted row. Without `insert`, unmatched source rows are ignored.
    The first merge into an exported table also converts it to its bucketed layout.
    """

    def build_merge_expr(name: str) -> str:
        return f"""CASE WHEN new.present IS NULL THEN old.{name}
                        WHEN old.present IS NULL THEN {(insert or {}).get(name, "NULL")}
                        ELSE {update.get(name, f"old.{name}")} END AS {name}"""

    def merge_rows(target: DataFrame, source: DataFrame) -> DataFrame:
        old = target.withColumn("present", lit(True)).alias("old")
        new = source.withColumn("present", lit(True)).alias("new")
        if insert is None:
            joined = old.join(new, list(table.key), "left")
        else:
            joined = old.join(new, list(table.key), "full").filter(
                f"old.present OR ({insert_if})"
            )
        return joined.selectExpr(
            *table.key,
            *(
                build_merge_expr(name)
                for name in target.columns
                if name not in table.key
            ),
        )

    if not (table.is_bucketed and store.has(table)):
        store.rewrite(table, changes, merge_rows)
    elif get_row_count(changes := materialize_with_count(changes)):
        upsert(
            store, table, merge_rows(get_existing_rows(store, table, changes), changes)
        )


def upsert(store: Warehouse, table: Table, rows: DataFrame) -> None:
    """Write complete rows, replacing any existing row with the same key."""
    rows = rows.select(*table.schema.names)
    if table.is_bucketed and store.has(table):
        store.amend(table, rows.withColumn("removed", lit(False)))
    else:
        store.rewrite(
            table,
            rows,
            lambda target, source: target.join(
                source, list(table.key), "left_anti"
            ).unionByName(source),
        )


def delete_and_insert(
    store: Warehouse, table: Table, remove: DataFrame, add: DataFrame
) -> None:
    """Delete the existing rows in `remove` and insert the rows in `add`, in a single write."""
    columns, key = table.schema.names, list(table.key)
    add = add.select(*columns)
    if not store.partitions(table) or not get_row_count(
        remove := materialize_with_count(remove)
    ):
        store.append(table, add)
    elif table.is_bucketed:
        tombstones = remove.join(add, key, "left_anti").selectExpr(
            *columns, "true AS removed"
        )
        store.amend(table, tombstones.union(add.withColumn("removed", lit(False))))
    else:
        store.rewrite(
            table,
            remove,
            lambda target, deletes: target.join(deletes, key, "left_anti").unionByName(
                add
            ),
        )


def get_existing_rows(store: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Return the stored rows whose key appears in the materialized `rows`."""
    return store.read_near(table, rows).join(
        broadcast_if_small(rows, *table.key), list(table.key), "left_semi"
    )


def filter_new_rows(store: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the table yet. Rows with the same key must belong to the same partition."""
    if not store.partitions(table):
        return rows
    if not get_row_count(rows := materialize_with_count(rows)):
        return rows
    return rows.join(
        get_existing_rows(store, table, rows), list(table.key), "left_anti"
    )


def insert_missing(store: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append the rows whose key is not in the table yet, which makes the load idempotent."""
    store.append(table, filter_new_rows(store, table, rows))


def compute_net_changes(table: Table, signed_changes: DataFrame) -> DataFrame:
    """Sum `sign` over identical rows and drop those that net to zero."""
    return (
        signed_changes.groupBy(*table.schema.names)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows only in `after` with `sign` 1, and the rows only in `before` with `sign` -1."""
    columns = table.schema.names
    return compute_net_changes(
        table,
        before.selectExpr(*columns, "-1 AS sign").union(
            after.selectExpr(*columns, "1")
        ),
    )


def apply_diff(
    store: Warehouse, table: Table, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Replace the stored rows in `before` with the rows in `after`, leaving rows present in both untouched.

    Returns the changes: inserted rows with `sign` 1 and deleted rows with `sign` -1.
    """
    if not store.partitions(table):
        store.append(table, after)
        return store.read(table).selectExpr("*", "1L AS sign")
    changes, metrics = materialize_with_metrics(
        diff_rows(table, before, after), removals=expr("count_if(sign < 0)")
    )
    if metrics["removals"]:
        delete_and_insert(
            store,
            table,
            remove=changes.filter("sign < 0"),
            add=changes.filter("sign > 0"),
        )
    elif get_row_count(changes):
        store.append(table, changes)
    return changes
