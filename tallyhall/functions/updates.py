"""Classify incoming messages and button presses, and parse their arguments and payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    when,
)

from tallyhall.settings import Settings

# Invisible prefix of the bot's feedback prompt, used to detect replies to it.
FEEDBACK_MARKER = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Patterns for an id that fits in a bigint, and for a positive integer of up to nine digits.
ID_PATTERN = "-?[0-9]{1,18}"
POSITIVE_INT_PATTERN = "(?=0*[1-9])[0-9]{1,9}"


def is_from_group() -> Column:
    return expr("chat_type = 'group' AND group_id IS NOT NULL AND user_id IS NOT NULL")


def is_from_public_group() -> Column:
    return is_from_group() & expr("group_username IS NOT NULL")


def is_private() -> Column:
    return expr("chat_type = 'private' AND user_id IS NOT NULL")


def is_bot_added(settings: Settings) -> Column:
    return expr(f"array_contains(new_member_ids, {settings.bot_id}) IS TRUE")


def is_feedback(settings: Settings) -> Column:
    is_prompt_reply = (col("reply_user_id") == settings.bot_id) & col(
        "reply_text"
    ).startswith(FEEDBACK_MARKER)
    return is_prompt_reply.eqNullSafe(True)


def is_feedback_answer(settings: Settings) -> Column:
    """Check whether the update is the owner's reply to feedback that was forwarded to them."""
    return expr(f"""user_id = {settings.owner_id} AND forward_user_id IS NOT NULL
            AND reply_user_id IN ({settings.bot_id}, {settings.owner_id})""")


def is_private_command(settings: Settings) -> Column:
    """Check for a command in a private chat. Replies to the feedback prompt or to feedback count as plain text."""
    is_relayed = is_feedback(settings) | is_feedback_answer(settings).eqNullSafe(True)
    return is_private() & isnotnull("command") & ~is_relayed


def is_from_operator(settings: Settings) -> Column:
    return col("user_id").isin(*settings.operator_ids).eqNullSafe(True)


def is_from_admin() -> Column:
    return expr("(sender_status IN ('creator', 'administrator')) IS TRUE")


def first_argument() -> Column:
    return expr("get(args, 0)")


def has_one_argument() -> Column:
    return expr("array_size(args) = 1")


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group if the pattern matches the entire text, otherwise return the empty string."""
    return regexp_extract(text, rf"\A(?:{pattern})\z", group)


def extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group as a bigint if the pattern matches the entire text, otherwise return null."""
    return when(
        matches_fully(text, pattern), extract_group(text, pattern, group).cast("bigint")
    )


def parse_canonical_id(text: Column) -> Column:
    """Parse an id in canonical decimal form (no padding, plus sign or leading zero), otherwise return null."""
    parsed_id = text.try_cast("bigint")
    return when(parsed_id.cast("string") == text, parsed_id)


def normalize_handle(text: Column) -> Column:
    """Normalize a public handle for comparison: lowercase it and, if it starts with '@', remove every '@'."""
    return lower(when(text.startswith("@"), replace(text, lit("@"))).otherwise(text))


def last_non_null(value: Column, order_by: str = "update_id") -> Column:
    """Aggregate function that returns the latest non-null value, ordered by `order_by`."""
    return max_by(value, when(value.isNotNull(), col(order_by)))
