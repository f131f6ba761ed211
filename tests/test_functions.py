"""Column functions, tested against hand-computed values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyhall.functions import clock, codes, numbers, text, updates
from tests.support import make_df

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    def assert_cases(schema, expression, cases):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        results = (
            make_df(spark, schema, rows)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_weeks_start_on_monday(check):
    monday = datetime(2024, 1, 29)
    cases = {
        monday: monday,
        datetime(2024, 2, 4, 23, 59, 59): monday,
        datetime(2024, 1, 28): datetime(2024, 1, 22),
    }
    check("at timestamp_ntz", clock.week_start("at"), cases)
    assert {timestamp: clock.start_of_week(timestamp) for timestamp in cases} == cases


def test_epoch_seconds_round_down_even_before_1970(check):
    cases = {
        datetime(1970, 1, 1, 0, 0, 1, 999999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 500000): -1,
        None: None,
    }
    check("at timestamp_ntz", clock.epoch_seconds("at"), cases)


def test_digest_periods_have_no_gap_or_overlap(check):
    cases = {
        datetime(2024, 3, 1): "new",
        datetime(2024, 1, 24, 0, 0, 0, 1): "new",
        datetime(2024, 1, 24): "old",
        datetime(2024, 1, 17): "old",
        datetime(2024, 1, 16, 23, 59, 59, 999999): None,
    }
    check("at timestamp_ntz", clock.digest_period("at", datetime(2024, 1, 31)), cases)


def test_days_before_is_zero_at_origin_and_negative_after(check):
    origin = datetime(2024, 1, 24)
    cases = {
        origin: 0,
        datetime(2024, 1, 24, 0, 0, 0, 1): -1,
        datetime(2024, 1, 17): 7,
        datetime(2024, 1, 31): -7,
    }
    check("at timestamp_ntz", clock.days_before(origin, "at"), cases)


def test_subtract_months_clamps_to_month_end():
    assert clock.subtract_months(datetime(2024, 3, 31, 6), 1) == datetime(
        2024, 2, 29, 6
    )
    assert clock.subtract_months(datetime(2024, 1, 31), 14) == datetime(2022, 11, 30)


def test_rounded_ratio_rounds_half_away_from_zero(check):
    cases = {
        (87, 20): 4.4,
        (41, 20): 2.1,
        (-41, 20): -2.1,
        (41, -20): -2.1,
        (-1, 100): 0.0,
        (1, 0): None,
    }
    check("a bigint, b bigint", numbers.rounded_ratio(col("a"), col("b"), 1), cases)


def test_local_number_uses_locale_separators(check):
    cases = {
        (1234.5, "en"): "1,234.5",
        (1234.5, "it"): "1.234,5",
        (1234567.0, "ru"): f"1{NBSP}234{NBSP}567",
        (1234.5, None): "1,234.5",
        (None, "it"): None,
    }
    check("n double, lang string", numbers.local_number("n"), cases)


def test_format_signed_percent_always_includes_sign(check):
    cases = {(0.0, "en"): "+0%", (-12.5, "de"): "-12,5%", (None, "en"): "\N{EM DASH}"}
    check("n double, lang string", numbers.format_signed_percent(col("n")), cases)


def test_truncate_text_counts_code_points(check):
    check(
        "name string",
        text.truncate_text(col("name")),
        {"🌱" * 30: "🌱" * 30, "🌱" * 31: "🌱" * 27 + "...", None: None},
    )


def test_sanitizes_markdown_and_escapes_html(check):
    check(
        "name string", text.sanitize_markdown(col("name")), {"*a_[b](c)`": "+a-|b||c|'"}
    )
    check(
        "name string",
        text.escape_html(col("name")),
        {"<&lt;>\"'": "&lt;&amp;lt;&gt;&quot;&#x27;"},
    )


def test_format_age_rounds_half_to_even(check):
    cases = {
        -5: "-5s",
        59: "59s",
        90: "2m",
        150: "2m",
        3599: "60m",
        3600: "1h",
        12600: "4h",
        None: None,
    }
    check("seconds bigint", text.format_age(col("seconds")), cases)


def test_language_guess_is_case_sensitive(check):
    check(
        "tag string",
        codes.guessed_lang("tag"),
        {"pt-br": "pt", "pt_BR": "en", "IT": "en", "de": "en", None: "en"},
    )


def test_categories_are_numbered_in_name_order(check):
    check(
        "n bigint",
        codes.category_by_number(col("n")),
        {1: "g", 8: "a", 13: "l", 14: None, None: None},
    )


def test_parse_canonical_id_rejects_non_canonical_input(check):
    cases = {
        "-12": -12,
        "-012": None,
        " -12": None,
        "-12\n": None,
        "+12": None,
        "9" * 20: None,
    }
    check("id string", updates.parse_canonical_id(col("id")), cases)


def test_normalize_handle_removes_at_signs_only_if_prefixed_with_one(check):
    check(
        "handle string",
        updates.normalize_handle(col("handle")),
        {"@Te@a": "tea", "Tea@": "tea@"},
    )
