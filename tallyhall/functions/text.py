"""Sanitize, truncate and format user-provided text for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    substring,
    translate,
    when,
)

MAX_NAME_LENGTH = 30
ELLIPSIS = "..."

# Emojis shown in lists and ratings.
STAR = "\N{WHITE MEDIUM STAR}\N{VARIATION SELECTOR-16}"
ADULT_BADGE = "\N{NO ONE UNDER EIGHTEEN SYMBOL}"
NEW_BADGE = "\N{SQUARED NEW}"

# Markdown special characters and their safe replacements.
MARKDOWN_REPLACEMENTS = {
    "*": "+",
    "_": "-",
    "[": "|",
    "]": "|",
    "(": "|",
    ")": "|",
    "`": "'",
}

# HTML special characters and their entities. The ampersand must be replaced first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def to_string_or_empty(value: Column | str) -> Column:
    """Convert a value to a string, mapping null to the empty string."""
    return concat_ws("", value)


def truncate_text(text: Column, limit: int = MAX_NAME_LENGTH) -> Column:
    """Truncate text to at most `limit` code points, ending in an ellipsis if it was shortened."""
    truncated = concat(substring(text, 1, limit - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(text) > limit, truncated).otherwise(text)


def sanitize_markdown(text: Column) -> Column:
    return translate(
        text, "".join(MARKDOWN_REPLACEMENTS), "".join(MARKDOWN_REPLACEMENTS.values())
    )


def escape_markdown(text: Column) -> Column:
    """Backslash-escape characters that start Markdown formatting so that the text renders literally."""
    return regexp_replace(text, r"[*_\[`]", r"\\$0")


def escape_html(text: Column) -> Column:
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def display_name(username: Column | str, name: Column | str) -> Column:
    """Return '@username', falling back to the first name if there is no username."""
    return coalesce(concat(lit("@"), username), name)


def stars(vote: Column) -> Column:
    return repeat(lit(STAR), vote)


def age_unit(seconds: Column) -> Column:
    """Return the display unit for an age: seconds, minutes or hours."""
    return (
        when(seconds < 60, "seconds")
        .when(seconds < 3600, "minutes")
        .when(seconds >= 3600, "hours")
    )


def age_amount(seconds: Column) -> Column:
    """Convert an age to a whole number of its display unit, rounding half to even."""
    unit_seconds = when(seconds < 60, 1).when(seconds < 3600, 60).otherwise(3600)
    return bround(seconds / unit_seconds).cast("bigint")


def format_age(seconds: Column) -> Column:
    """Format an age compactly, e.g. '45s', '12m' or '17h'."""
    return concat(age_amount(seconds), substring(age_unit(seconds), 1, 1))
