"""Tests for column expressions, using synthetic and deliberately malformed input."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, LongType, StringType

from tablewright.functions import arrays, dates, numbers, recode, social, words
from tablewright.functions.custom import apply_function
from tablewright.functions.names import column, string_array_literal
from tests.support import collect_rows

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def check(table):
    """Assert that an expression on column `x` maps each input to its expected value."""

    def assert_expression(expression, cases, data_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        actual = collect_rows(
            table(f"x {data_type}", [value for value, _ in cases]).select(expression)
        )
        assert [value for (value,) in actual] == [expected for _, expected in cases]

    return assert_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_is_strict(check, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid = {
        " 12 ": 12,
        "+7": 7,
        "-0.9": 0,
        "012": 12,
        "12.75": 12,
        "9" * 18: 10**18 - 1,
    }
    bad_inputs = [
        "",
        None,
        "n/a",
        "$12",
        "1,234",
        "12+",
        "12.",
        ".5",
        "1e3",
        "12\n",
        "\t12",
        "١٢",
        "9" * 19,
    ]
    invalid = dict.fromkeys(bad_inputs)
    check(numbers.whole_number("x"), valid | invalid)
    check(expr(numbers.whole_number_sql("x")), valid | invalid)


def test_decimal_parsing_preserves_fractional_part(check):
    check(
        numbers.decimal_number("x"),
        {"0.21": 0.21, " -3 ": -3.0, "NaN": None, "1d": None},
    )


def test_is_finite_rejects_nan_and_infinity(check):
    check(
        numbers.is_finite("x"),
        [(1.7e308, True), (NAN, False), (INF, False), (-INF, False), (None, None)],
        "double",
    )


def test_rounded_percent_rounds_half_away_from_zero(check):
    cases = {201: 1.01, -201: -1.01, 200: 1.0, 0: 0.0, None: None}
    check(expr(numbers.rounded_percent_sql("x", "20000")), cases, "bigint")
    check(
        expr(numbers.rounded_percent_sql(str(2**62), "x")),
        {0: None, 2**62: 100.0, -(2**63): -50.0},
        "bigint",
    )


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = dict.fromkeys(
        ["29.02.15", "4.1.10", "04.01.2010", "04/01/10", "04.01.10\n", "", None]
    )
    check(
        dates.parse_date("x", "dd.MM.yy"),
        {"29.02.16": date(2016, 2, 29), "31.12.99": date(2099, 12, 31)} | invalid,
    )
    check(
        dates.parse_date("x", "M/d/yyyy"),
        {"3/8/2019": date(2019, 3, 8), "12/25/2019": date(2019, 12, 25)},
    )


def test_parse_date_rejects_minute_pattern(spark):
    with pytest.raises(ValueError, match="'mm'"):
        dates.parse_date("x", "yy.dd.mm")


def test_utc_timestamps_ignore_session_timezone(check, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    late_timestamp = "2015-03-04T23:06:07.250Z"
    invalid = dict.fromkeys(
        [
            "2015-03-04T24:00:00.000Z",
            "2015-03-04T05:06:07Z",
            "2015-03-04T05:06:07.000+01",
            "soon",
        ]
    )
    check(
        dates.parse_utc_time("x"),
        {late_timestamp: datetime(2015, 3, 4, 23, 6, 7, 250_000)} | invalid,
    )
    date_cases = {
        late_timestamp: date(2015, 3, 4),
        "1969-12-31T23:59:59.500Z": date(1969, 12, 31),
    }
    check(dates.to_utc_date(dates.parse_utc_time("x")), date_cases)


def test_strip_urls_preserves_trailing_punctuation(check):
    many_dots = "http://a" + ".b" * 20_000 + " end"
    cases = {
        "see https://a.example/x?y=1#top.": "see .",
        "http://nodot": "http://nodot",
        many_dots: " end",
        None: None,
    }
    check(social.strip_urls("x"), cases)


def test_mentions_and_hashtags_match_at_string_boundaries(check):
    check(
        social.first_mention("x"),
        {"@first and @last": "@first", "me@mail.example\n@last": "@last", "none": ""},
    )
    check(social.hashtags("x"), {"#a,b#C #a": ["#a", "#C", "#a"], "# #é": []})


def test_text_is_tokenized_before_lowercasing(check):
    check(
        words.words("x"),
        {"The 5\u212a Café-Bar's": ["caf", "bar"], " 42 ": [], None: None},
    )
    check(words.words("x", words.UNICODE_LETTERS), {"The CAFÉ-Bar": ["café", "bar"]})
    check(
        words.words("x", words.ASCII_LETTERS_AND_DIGITS, stop_words=[]),
        {"a 2kg": ["a", "2kg"]},
    )
    check(words.normalize("x"), {"  One,two\n THREE! ": "one two three", "?": ""})


def test_has_word_matches_whole_words_only(check):
    cases = {
        "EPIC!": True,
        "so (Epic) fun": True,
        "epically": False,
        "epic-new": False,
        "a\tepic": False,
        None: None,
    }
    check(words.has_word(words.strip_punctuation("x"), "epic"), cases)


def test_argmax_skips_null_and_nan(check):
    cases = [
        ([1.0, 3.0, 3.0], 1),
        ([NAN, None, -2.0], 2),
        ([NAN, None], None),
        ([], None),
        (None, None),
    ]
    check(arrays.argmax("x"), cases, "array<double>")


def test_parses_delimited_text(check):
    check(arrays.pieces("x", "|"), {"|a||b c|": ["a", "b c"], "": []})
    check(
        arrays.get_delimited_field("x", ",", 1),
        {"a, b ,c": "b", "a, ,c": None, "a": None},
    )


def test_recoding(check):
    bands = [recode.Band("young", high=29), recode.Band("mid", 30, 55)]
    check(
        recode.assign_band("x", bands, "other"),
        {29: "young", 30: "mid", 55: "mid", 56: "other", None: "other"},
        "int",
    )
    check(
        recode.replace_disallowed("x", ["a"], "Other"),
        {"a": "a", "A": "Other", None: "Other"},
    )
    with pytest.raises(ValueError, match="overlap"):
        recode.assign_band("x", [*bands, recode.Band("old", low=50)])


def test_apply_function_handles_nulls_and_overflow(check):
    def square(number):
        return number * number

    cases = {3_037_000_499: 3_037_000_499**2, 3_037_000_500: None, None: None}
    check(apply_function("x", square, LongType()), cases, "bigint")
    check(
        apply_function("x", square, IntegerType()),
        {46_340: 46_340**2, 46_341: None},
        "int",
    )
    check(apply_function("x", str.title, StringType()), {"ab cd": "Ab Cd", None: None})


def test_escapes_special_characters_in_column_names_and_literals(table):
    name = "cost (for two).`x` "
    values = ["it's", 'a "b" \\', "${x}", "😀\n"]
    assert collect_rows(
        table("x int", [1])
        .toDF(name)
        .select(column(name), string_array_literal(values))
    ) == [(1, values)]
