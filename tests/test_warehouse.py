"""Warehouse tables: atomic commits and writes that touch only the affected files."""

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhall import Warehouse
from tallyhall.session import materialize_with_count
from tallyhall.sources.buckets import BUCKETS_CONF_KEY
from tallyhall.sources.merges import (
    delete_and_insert,
    insert_missing,
    merge,
    get_existing_rows,
    upsert,
)
from tallyhall.sources.tables import (
    MESSAGES,
    VOTES,
    AppendOrder,
    DayPartitioning,
    HashBucketing,
    ValuePartitioning,
    Table,
)
from tests.support import SimulatedCrash, make_df, collect_sorted_rows, spark_conf, stop

SCORES_TABLE = Table(
    "scores", "id bigint, points bigint", key=("id",), layout=HashBucketing("id")
)
EVENTS_TABLE = Table(
    "events", "id bigint, at timestamp_ntz", key=("id",), layout=DayPartitioning("at")
)


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day_of_month, hour)


def list_data_files(store: Warehouse, table: Table) -> set[str]:
    return set(store.read(table).inputFiles())


def test_multi_table_commit_is_atomic(spark, reopen):
    def write_both_tables(txn):
        txn.replace(SCORES_TABLE, make_df(spark, SCORES_TABLE.columns, [(1, 1)]))
        txn.append(EVENTS_TABLE, make_df(spark, EVENTS_TABLE.columns, [(1, day(1))]))
        assert not reopen().has(SCORES_TABLE)

    with pytest.raises(SimulatedCrash):
        reopen().once("load", 1, lambda txn: (write_both_tables(txn), stop()))
    assert reopen().read(EVENTS_TABLE).isEmpty()

    reopen().once("load", 1, write_both_tables)
    reopen().once("load", 1, stop)
    assert (
        collect_sorted_rows(reopen().read(SCORES_TABLE)),
        collect_sorted_rows(reopen().read(EVENTS_TABLE)),
    ) == ([(1, 1)], [(1, day(1))])


def test_write_from_stale_snapshot_is_rejected(spark, reopen):
    store, concurrent_store = reopen(), reopen()
    df = make_df(spark, SCORES_TABLE.columns, [(1, 1)])
    with pytest.raises(RuntimeError, match="another job"), store.atomic() as txn:
        txn.replace(SCORES_TABLE, df)
        store.replace(SCORES_TABLE, df)
    with pytest.raises(FileExistsError):
        concurrent_store.replace(SCORES_TABLE, df)


@pytest.mark.parametrize(
    "table",
    [SCORES_TABLE, replace(VOTES, exported=False)],
    ids=lambda table: table.name,
)
def test_merge_does_not_shuffle_target_table(spark, reopen, monkeypatch, capsys, table):
    def generate_rows(count):
        expressions = (
            "id",
            "1L AS points",
            "id AS user_id",
            "-id AS group_id",
            "1S AS vote",
            "NULL AS vote_date",
        )
        return spark.range(count).selectExpr(*expressions)

    store = reopen()
    value_column = table.schema.names[len(table.key)]
    store.replace(table, generate_rows(500))
    upsert(store, table, generate_rows(3))

    monkeypatch.setattr("tallyhall.session.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("tallyhall.sources.warehouse.MAX_LISTED_IDS", 0)
    monkeypatch.setattr(
        Warehouse, "amend", lambda _store, _table, merged_df: merged_df.explain()
    )
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge(
            store,
            table,
            generate_rows(200),
            update={value_column: f"old.{value_column} + 1"},
        )
    plan = capsys.readouterr().out.splitlines()

    (scan_index,) = (i for i, line in enumerate(plan) if "FileScan" in line)
    split_at_join = "".join(plan[:scan_index]).rpartition("SortMergeJoin")
    assert (
        "Bucketed: true" in plan[scan_index]
        and split_at_join[1]
        and "Exchange" not in split_at_join[2]
    )


def test_small_key_lookup_prunes_buckets(spark, reopen):
    with spark_conf(spark, {BUCKETS_CONF_KEY: "7"}):
        reopen().replace(SCORES_TABLE, spark.range(300).selectExpr("id", "0 AS points"))
    buckets = [
        Path(file.removeprefix("file:"))
        for file in list_data_files(reopen(), SCORES_TABLE)
    ]
    for bucket in buckets:
        if 5 not in pq.read_table(bucket, partitioning=None)["id"].to_pylist():
            bucket.write_bytes(b"deliberately corrupted for the test")
    assert (
        len(buckets),
        collect_sorted_rows(
            get_existing_rows(
                reopen(), SCORES_TABLE, materialize_with_count(spark.range(5, 6))
            )
        ),
    ) == (7, [(5, 0)])


@pytest.mark.parametrize(
    "layout", [HashBucketing("id"), AppendOrder("id"), None], ids=str
)
@pytest.mark.parametrize("wanted", [0, 3, 4])
def test_lookup_is_correct_below_and_above_id_list_limit(
    spark, reopen, monkeypatch, layout, wanted
):
    monkeypatch.setattr("tallyhall.sources.warehouse.MAX_LISTED_IDS", 3)
    store = reopen()
    table = replace(SCORES_TABLE, layout=layout)
    store.append(table, spark.range(-9, 9).selectExpr("id", "0 AS points"))
    keys_df = materialize_with_count(spark.range(wanted).selectExpr("4 * id - 5 AS id"))
    assert collect_sorted_rows(
        get_existing_rows(store, table, keys_df), "id"
    ) == collect_sorted_rows(keys_df)


def test_changes_are_appended_and_merged_on_read_without_catalog_entry(spark, reopen):
    def add_points(*rows):
        assignments = {"points": "coalesce(old.points, 0) + new.points"}
        merge(
            reopen(),
            SCORES_TABLE,
            make_df(spark, SCORES_TABLE.columns, list(rows)),
            assignments,
            insert=assignments,
        )

    reopen().replace(SCORES_TABLE, spark.range(1000).selectExpr("id", "0 AS points"))
    base_files = list_data_files(reopen(), SCORES_TABLE)
    revision = reopen().revision(SCORES_TABLE)
    add_points((7, 5), (-1, 2), (8, 1))
    add_points((7, 1), (9, None))
    deletes_df = reopen().read(SCORES_TABLE).filter("id IN (8, 10)")
    delete_and_insert(
        reopen(),
        SCORES_TABLE,
        remove=deletes_df,
        add=make_df(spark, SCORES_TABLE.columns, [(10, 4)]),
    )
    assert (
        base_files < list_data_files(reopen(), SCORES_TABLE)
        and reopen().revision(SCORES_TABLE) != revision
    )

    (table_name,) = set(
        re.findall(
            r"tallyhall_\w+_scores",
            reopen().read(SCORES_TABLE)._jdf.queryExecution().toString(),
        )
    )
    spark.sql(f"DROP TABLE {table_name}")
    assert collect_sorted_rows(
        reopen().read(SCORES_TABLE).filter("NOT points <=> 0")
    ) == [(-1, 2), (7, 6), (9, None), (10, 4)]
    assert reopen().read(SCORES_TABLE).count() == 1000


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (SCORES_TABLE, [(0, 2), (1, 1)]),
        (
            replace(SCORES_TABLE, combined_by=("sum(points) AS points",)),
            [(0, 2), (1, 1)],
        ),
        (replace(SCORES_TABLE, layout=AppendOrder("id")), [(0, 0), (0, 2), (1, 1)]),
    ],
    ids=["versions", "sums", "appends"],
)
def test_table_is_compacted_at_batch_limit(spark, reopen, monkeypatch, table, expected):
    monkeypatch.setattr("tallyhall.sources.warehouse.MAX_BATCHES", 3)
    store, batch_counts = reopen(), []
    for i in range(3):
        write = upsert if table == SCORES_TABLE else Warehouse.append
        write(store, table, make_df(spark, SCORES_TABLE.columns, [(i % 2, i)]))
        batch_counts.append(
            len({Path(file).parent for file in list_data_files(store, table)})
        )
    assert (batch_counts, collect_sorted_rows(store.read(table))) == (
        [1, 2, 1],
        expected,
    )


def test_append_ordered_rows_are_compacted_only_once(spark, reopen, monkeypatch):
    monkeypatch.setattr("tallyhall.sources.warehouse.MAX_BATCHES", 2)
    store = reopen()
    outbox = replace(SCORES_TABLE, layout=AppendOrder("id"))
    file_snapshots = []
    for i in range(4):
        insert_missing(
            store, outbox, make_df(spark, SCORES_TABLE.columns, [(0, 0), (i + 1, 0)])
        )
        file_snapshots.append(list_data_files(store, outbox))
    assert file_snapshots[1] < file_snapshots[3] and collect_sorted_rows(
        store.read(outbox), "id"
    ) == [(i,) for i in range(5)]


def test_only_partition_at_batch_limit_is_compacted(spark, reopen, monkeypatch):
    monkeypatch.setattr("tallyhall.sources.warehouse.MAX_BATCHES", 2)
    store = reopen()
    store.append(
        EVENTS_TABLE, make_df(spark, EVENTS_TABLE.columns, [(1, day(1)), (2, day(2))])
    )
    files_before = list_data_files(store, EVENTS_TABLE)
    store.append(EVENTS_TABLE, make_df(spark, EVENTS_TABLE.columns, [(3, day(2))]))
    assert (
        len(list_data_files(store, EVENTS_TABLE)) == 2
        and len(files_before & list_data_files(store, EVENTS_TABLE)) == 1
    )
    assert collect_sorted_rows(store.read(EVENTS_TABLE), "id") == [(1,), (2,), (3,)]


def test_delete_rewrites_only_affected_batch(spark, reopen):
    store = reopen()
    exported_count = store.read(MESSAGES).count()
    batches = [
        make_df(
            spark, MESSAGES.columns, [(id_, -1, 1, day(5)), (id_ + 1, -1, 1, day(5))]
        )
        for id_ in (1, 3)
    ]
    store.append(MESSAGES, batches[0])
    unaffected_files = list_data_files(store, MESSAGES)
    store.append(MESSAGES, batches[1])

    delete_and_insert(
        store, MESSAGES, remove=batches[1].filter("msg_id = 3"), add=batches[1].limit(0)
    )
    assert unaffected_files < list_data_files(store, MESSAGES)
    assert collect_sorted_rows(
        store.read(MESSAGES).filter("group_id = -1"), "msg_id"
    ) == [(1,), (2,), (4,)]

    delete_and_insert(
        store,
        MESSAGES,
        remove=store.read(MESSAGES).filter("msg_id = 900"),
        add=batches[1].limit(0),
    )
    assert store.read(MESSAGES).count() == exported_count + 2


def test_reads_and_expiry_prune_day_partitions(spark, reopen):
    store = reopen()
    rows = list(enumerate([day(1), day(2, 5), day(2, 6), day(3)]))
    for _ in range(2):
        insert_missing(store, EVENTS_TABLE, make_df(spark, EVENTS_TABLE.columns, rows))
    last_day_files = set(store.read_since(EVENTS_TABLE, day(3)).inputFiles())
    assert len(last_day_files) == 1

    assert collect_sorted_rows(store.expire(EVENTS_TABLE, day(2, 6))) == rows[:2]
    assert collect_sorted_rows(store.read(EVENTS_TABLE)) == rows[2:]
    assert last_day_files < list_data_files(store, EVENTS_TABLE)


def test_unsafe_partition_values_round_trip(spark, reopen):
    table = Table(
        "by_lang",
        "id bigint, lang string",
        key=("id",),
        layout=ValuePartitioning("lang", ("it",)),
    )
    rows = list(enumerate(["it", "IT", "", None, "../x=1", "x" * 400]))
    reopen().replace(table, make_df(spark, table.columns, rows))
    assert collect_sorted_rows(reopen().read(table)) == rows


def test_reclaim_deletes_only_superseded_directories_from_current_run(spark, reopen):
    def write_version(store):
        store.replace(SCORES_TABLE, make_df(spark, SCORES_TABLE.columns, [(1, 1)]))
        return Path(store.read(SCORES_TABLE).inputFiles()[0].removeprefix("file:"))

    previous_run_file = write_version(reopen())
    store = reopen()
    oldest_file = write_version(store)
    older_file = write_version(store)
    current_file = write_version(store)
    store.reclaim(grace=2)
    assert [
        path.exists()
        for path in (previous_run_file, oldest_file, older_file, current_file)
    ] == [True, False, True, True]
    assert set(reopen().unused_folders()) == {
        f"file:{path.parent}" for path in (previous_run_file, older_file)
    }


def test_reclaim_deletes_expired_partitions_and_keeps_input_files(spark, reopen):
    store = reopen()
    (exported_file,) = (
        Path(file.removeprefix("file:")) for file in list_data_files(store, MESSAGES)
    )
    store.partition_export(MESSAGES)
    partition_files = {
        Path(file.removeprefix("file:")) for file in list_data_files(store, MESSAGES)
    }
    store.expire(MESSAGES, day(10))
    store.reclaim(grace=1)
    assert {
        (file.exists(), file.parent.name >= "part=2024-01-10")
        for file in partition_files
    } == {(True, True), (False, False)}
    assert exported_file.exists() and not reopen().unused_folders()
