"""Exact rounding and locale-aware number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    nullifzero,
    when,
)

# Thousands and decimal separators for languages that do not use the 1,234.5 format.
NUMBER_SEPARATORS = {
    "de": ".,",
    "es": ".,",
    "it": ".,",
    "pt": ".,",
    "ru": "\N{NO-BREAK SPACE},",
}
PERCENT_PLACEHOLDER = "\N{EM DASH}"


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null for a zero denominator.

    Rounding uses integer arithmetic because a double cannot represent ties such as 4.35 exactly.
    """
    scale = 10**decimals
    abs_denominator = nullifzero(F.abs(denominator))
    scaled_ratio = call_function(
        "div", F.abs(numerator) * (2 * scale) + abs_denominator, abs_denominator * 2
    )
    return (
        when((numerator < 0) == (denominator < 0), scaled_ratio).otherwise(
            -scaled_ratio
        )
        / scale
    )


def local_number(number: Column | str, lang: str = "lang") -> Column:
    """Format a number with thousands separators and up to two decimals, localized by the `lang` column."""
    when_clauses = " ".join(
        f"WHEN '{lang_code}' THEN '{separators}'"
        for lang_code, separators in NUMBER_SEPARATORS.items()
    )
    formatted = call_function("format_number", number, lit("#,##0.##"))
    return call_function(
        "translate",
        formatted,
        lit(",."),
        expr(f"CASE {lang} {when_clauses} ELSE ',.' END"),
    )


def format_signed_number(number: Column, lang: str = "lang") -> Column:
    return concat(
        when(number < 0, "-").otherwise("+"), local_number(F.abs(number), lang)
    )


def format_signed_percent(percent: Column, lang: str = "lang") -> Column:
    """Format a percentage like '+12.5%', or return a dash if it is null (no baseline to compare with)."""
    return coalesce(
        concat(format_signed_number(percent, lang), lit("%")), lit(PERCENT_PLACEHOLDER)
    )
