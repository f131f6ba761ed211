"""Maintenance jobs apply their changes exactly once, even when interrupted and restarted."""

import random
from dataclasses import replace

import pytest

from tallyhall import Warehouse
from tallyhall.plans.reports import daily, quality
from tallyhall.sources.tables import CHAT_GROUPS, MESSAGES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_spec,
    make_df,
    collect_sorted_rows,
    stop,
    write_input_tables,
)


def inside(store: Warehouse) -> set[tuple]:
    return set(
        collect_sorted_rows(store.read(CHAT_GROUPS).filter("bot_inside"), "group_id")
    )


def test_stored_audit_findings_match_reported_counts(
    spark, awkward_dir, settings, reopen
):
    report_df = quality.integrity_audit(spark, awkward_dir, settings)
    stored_counts_df = reopen().read(quality.AUDIT_FINDINGS).groupBy("rule").count()
    assert collect_sorted_rows(stored_counts_df) == collect_sorted_rows(
        report_df, "rule", "failed"
    )


def test_daily_rollup_is_independent_of_batching(
    spark, awkward_dir, settings, tmp_path
):
    tables = generate_edge_case_tables()
    messages = random.Random(5).sample(tables["messages"], len(tables["messages"]))
    data_dir = write_input_tables(
        tmp_path / "input",
        messages=messages[:400],
        member_counts=tables["member_counts"],
    )
    for batch in (messages[1000:], messages[300:1000], messages[1000:]):
        rollup_df = daily.daily_activity_rollup(
            spark, data_dir, settings, make_df(spark, MESSAGES.columns, batch)
        )
    assert_matches_spec(rollup_df, awkward_dir, "daily_activity_rollup")
