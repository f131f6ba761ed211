"""Ingest jobs: warehouse output and rerun behavior."""

import json
import random

import pytest
from tallyhall.plans.ingest import message_log, polls
from tallyhall.sources.tables import MESSAGES
from tests.support import make_df, collect_sorted_rows


def test_backfill_adds_exactly_the_appended_messages(
    spark, awkward_dir, settings, reopen
):
    rows_before = collect_sorted_rows(reopen().read(MESSAGES))
    appended_df = message_log.message_log_append(spark, awkward_dir, settings).filter(
        "effect = 'appended'"
    )
    assert collect_sorted_rows(reopen().read(MESSAGES)) == sorted(
        rows_before + collect_sorted_rows(appended_df, *MESSAGES.schema.names)
    )


def test_invalid_responses_are_tagged_with_rejection_reason(spark):
    # Synthetic responses, deliberately malformed.
    bodies = [
        None,
        '{"ok":true,"result":[]} <html>',
        '{"ok":false}',
        '{"ok":true}',
        '{"ok":true,"result":[{"update_id":"1"},{"update_id":2},{"update_id":3,"callback_query":{"from":{"id":4}}}]}',
        '{"ok":true,"result":[{"update_id":3,"callback_query":{"from":{"id":4}}}]},{}] junk',
    ]
    parsed_df = polls.parse_responses(
        make_df(spark, "poll_id bigint, body string", list(enumerate(bodies)))
    )
    assert collect_sorted_rows(parsed_df, "poll_id", "position", "reason") == [
        (0, -1, "empty_body"),
        (1, -1, "not_a_json_object"),
        (2, -1, "not_ok"),
        (3, -1, "no_result_list"),
        (4, 0, "no_update_id"),
        (4, 1, "no_complete_message_or_button"),
        (4, 2, None),
        (5, -1, "not_a_json_object"),
    ]


def test_rejects_only_dates_outside_timestamp_range(spark):
    message = {"message_id": 1, "chat": {"id": 2}, "from": {"id": 3}}
    dates = [
        1_707_868_809,
        1_707_868_809_000,
        -(10**11),
        polls.MAX_EPOCH_SECONDS,
        polls.MAX_EPOCH_SECONDS + 1,
    ]
    body = json.dumps(
        {
            "ok": True,
            "result": [
                {"update_id": 1, "message": message | {"date": epoch_seconds}}
                for epoch_seconds in dates
            ],
        }
    )
    parsed_df = polls.parse_responses(
        make_df(spark, "poll_id bigint, body string", [(0, body)])
    )
    assert collect_sorted_rows(
        parsed_df.selectExpr("position", "year(message_date)", "reason")
    ) == [
        *(
            (position, year, None)
            for position, year in enumerate([2024, 56090, -1199, 294247])
        ),
        (4, None, "impossible_date"),
    ]
