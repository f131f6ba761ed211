"""Table and storage layout classes, and the definitions of the service's tables and feeds."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DayPartitioning:
    """One partition per calendar day of a date or timestamp column."""

    column: str

    def day(self) -> Column:
        return col(self.column).cast("date")

    def label(self) -> Column:
        return self.day().cast("string")


@dataclass(frozen=True)
class ValuePartitioning:
    """One partition per expected value. Nulls and all other values share one, so user input cannot set directory names."""

    column: str
    expected: tuple[str, ...]

    def label(self) -> Column:
        value = col(self.column)
        return when(value.isin(*self.expected), value).otherwise("unlisted")


@dataclass(frozen=True)
class HashBucketing:
    """A table in Spark's catalog, bucketed by its key and sorted by `column`, the ID used for lookups.

    Keys are unique, so buckets are not skewed. Joining or grouping on the key does not shuffle the table.
    """

    column: str


@dataclass(frozen=True)
class AppendOrder:
    """Rows are stored in insertion order. The ID `column` is increasing, so Parquet statistics let lookups skip old files."""

    column: str


@dataclass(frozen=True)
class Table:
    """A table's DDL schema, key and storage layout. A table that is only read and written in full needs no layout.

    An `exported` table is initialized from the file of the same name in the input directory. `bookkeeping` lists
    internal columns that only the stored table has; they read as null from the export. With `combined_by`, one SQL
    aggregate per non-key column, rows are updated by appending more rows with the same key.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    layout: DayPartitioning | ValuePartitioning | HashBucketing | AppendOrder | None = (
        None
    )
    exported: bool = False
    bookkeeping: str = ""
    combined_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(filter(None, [self.columns, self.bookkeeping]))
        )

    @property
    def is_bucketed(self) -> bool:
        return isinstance(self.layout, HashBucketing)

    @property
    def is_partitioned(self) -> bool:
        return isinstance(self.layout, DayPartitioning | ValuePartitioning)


MESSAGES = Table(
    "messages",
    "msg_id bigint, group_id bigint, user_id bigint, message_date timestamp_ntz",
    key=("group_id", "msg_id"),
    layout=DayPartitioning("message_date"),
    exported=True,
)
CHAT_GROUPS = Table(
    "chat_groups",
    """group_id bigint, lang string, nsfw boolean, weekly_digest boolean, joined_the_bot timestamp_ntz,
    banned_on timestamp_ntz, banned_until timestamp_ntz, ban_reason string, bot_inside boolean,
    last_date timestamp_ntz, category string""",
    key=("group_id",),
    layout=HashBucketing("group_id"),
    exported=True,
)
GROUPS_REF = Table(
    "groups_ref",
    "group_id bigint, title string, username string, message_date timestamp_ntz",
    key=("group_id",),
    layout=HashBucketing("group_id"),
    exported=True,
)
BOT_USERS = Table(
    "bot_users",
    """user_id bigint, lang string, region string, tg_lang string, bot_blocked boolean,
    banned_on timestamp_ntz, banned_until timestamp_ntz, weekly_own_digest boolean,
    weekly_groups_digest array<string>, message_date timestamp_ntz, registered_at timestamp_ntz""",
    key=("user_id",),
    layout=HashBucketing("user_id"),
    exported=True,
    bookkeeping="registering_update_id bigint",
)
USERS_REF = Table(
    "users_ref",
    """user_id bigint, name string, last_name string, username string, tg_lang string,
    message_date timestamp_ntz""",
    key=("user_id",),
    layout=HashBucketing("user_id"),
    exported=True,
)
VOTES = Table(
    "votes",
    "user_id bigint, group_id bigint, vote smallint, vote_date timestamp_ntz",
    key=("user_id", "group_id"),
    layout=HashBucketing("user_id"),
    exported=True,
)
MEMBER_COUNTS = Table(
    "member_counts",
    "group_id bigint, amount int, updated_date timestamp_ntz",
    key=("group_id", "updated_date", "amount"),
    layout=DayPartitioning("updated_date"),
    exported=True,
)
STORED_TABLES = (
    MESSAGES,
    CHAT_GROUPS,
    GROUPS_REF,
    BOT_USERS,
    USERS_REF,
    VOTES,
    MEMBER_COUNTS,
)

TEXT_TEMPLATES = Table(
    "text_templates",
    "template_key string, lang string, template string",
    key=("template_key", "lang"),
    exported=True,
)
REPLY_TEMPLATES = replace(TEXT_TEMPLATES, name="reply_templates")

MESSAGE_UPDATES = Table(
    "message_updates",
    """update_id bigint, msg_id bigint, chat_type string, group_id bigint, group_title string,
    group_username string, user_id bigint,
    sender struct<first_name: string, last_name: string, username: string, language_code: string>,
    sender_status string, message_date timestamp_ntz, text string, command string, args array<string>,
    new_member_ids array<bigint>, reply_user_id bigint, reply_text string, forward_user_id bigint""",
    key=("update_id",),
    layout=DayPartitioning("message_date"),
    exported=True,
)
BUTTON_PRESSES = Table(
    "button_presses",
    """update_id bigint, user_id bigint, group_id bigint, sender_status string, pressed_at timestamp_ntz,
    payload string""",
    key=("update_id",),
    layout=DayPartitioning("pressed_at"),
    exported=True,
)
SERVICE_REPLIES = Table(
    "service_replies",
    """reply_id bigint, action string, group_id bigint, user_id bigint, called_at timestamp_ntz,
    outcome string, amount int, title string, username string""",
    key=("reply_id",),
    layout=DayPartitioning("called_at"),
    exported=True,
)
# Additional feeds with the same schemas as those above. They are optional in the input directory.
COMMAND_UPDATES = replace(MESSAGE_UPDATES, name="command_updates")
LATER_REPLIES = replace(SERVICE_REPLIES, name="later_replies")

POLL_RESPONSES = Table(
    "poll_responses",
    "poll_id bigint, polled_at timestamp_ntz, body string",
    key=("poll_id",),
    layout=DayPartitioning("polled_at"),
    exported=True,
)
