"""Helpers to build live service events and deliver them in batches. All chats are made up for the tests."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhall import Settings, Warehouse
from tests.awkward import NOW
from tests.support import append_input_file

TEA, CHESS, NEW, QUIET = -1, -2, -3, -4
ANN, BO = 1, 2
FEED_COLUMNS = {
    "message_updates": ("update_id", "message_date"),
    "button_presses": ("update_id", "pressed_at"),
    "service_replies": ("reply_id", "called_at"),
    "later_replies": ("reply_id", "called_at"),
}
SEED_TABLES = {
    "chat_groups": [
        {
            "group_id": TEA,
            "lang": "it",
            "bot_inside": True,
            "weekly_digest": True,
            "last_date": NOW,
        },
        {
            "group_id": CHESS,
            "bot_inside": True,
            "weekly_digest": True,
            "last_date": NOW,
        },
        {
            "group_id": QUIET,
            "lang": "it",
            "bot_inside": True,
            "last_date": NOW + timedelta(days=9),
        },
    ],
    "groups_ref": [(TEA, "Tea", "tea", NOW), (CHESS, "Chess", "chess", NOW)],
    "bot_users": [
        {
            "user_id": ANN,
            "lang": "en",
            "region": "it",
            "weekly_own_digest": True,
            "bot_blocked": False,
        }
    ],
    "users_ref": [{"user_id": ANN, "name": "Ann"}],
    "messages": [
        (-1, QUIET, BO, NOW - timedelta(days=2)),
        (0, TEA, ANN, NOW - timedelta(hours=1)),
    ],
    "member_counts": [(TEA, 40, NOW - timedelta(hours=2))],
    "votes": [(ANN, TEA, 2, NOW)],
    "reply_templates": [
        ("feedback_thanks", "en", "thanks"),
        ("feedback_thanks", "pt", "obrigado"),
    ],
    "text_templates": [("greeting", "en", "Hello {0}")],
}


def make_group_message(group: int, handle: str | None, **overrides: object) -> tuple:
    row = {
        "chat_type": "group",
        "group_id": group,
        "group_username": handle,
        "user_id": ANN,
    }
    return "message_updates", row | {"sender": {"first_name": "Annie"}} | overrides


def make_command_event(
    user: int, command: str | None, *args: object, **overrides: object
) -> tuple:
    row = {
        "chat_type": "private",
        "user_id": user,
        "command": command,
        "args": list(map(str, args)),
    }
    return "message_updates", row | overrides


def make_button_event(user: int, payload: str, group: int | None = None) -> tuple:
    return "button_presses", {
        "user_id": user,
        "group_id": group,
        "sender_status": "creator",
        "payload": payload,
    }


def make_reply_event(
    action: str, group: int, outcome: str, **overrides: object
) -> tuple:
    return (
        "later_replies",
        {"action": action, "group_id": group, "outcome": outcome} | overrides,
    )


def build_feed_rows(
    events: Mapping[int, tuple], interval: timedelta = timedelta(hours=1)
) -> dict[str, list[dict]]:
    """Group events into rows by feed. An event's timestamp defaults to `NOW + interval * event_id`."""
    feeds = {feed_name: [] for feed_name in FEED_COLUMNS}
    for event_id, (feed_name, row) in events.items():
        feeds[feed_name].append(
            dict(
                zip(
                    FEED_COLUMNS[feed_name],
                    (event_id, NOW + interval * event_id),
                    strict=True,
                ),
                msg_id=event_id,
            )
            | row
        )
    return feeds


def run_job_in_batches(
    spark: SparkSession,
    input_dir: Path,
    job: Callable,
    batches: Iterable,
    settings: Settings,
) -> Warehouse:
    """Append each batch's input files, given as (table name, rows) pairs, and run the job after each batch."""
    settings = replace(settings, warehouse=str(input_dir / "warehouse"))
    for batch in batches:
        for table_name, rows in batch:
            append_input_file(input_dir, table_name, rows)
        job(spark, str(input_dir), settings)
    return Warehouse(spark, str(input_dir), settings.warehouse)
