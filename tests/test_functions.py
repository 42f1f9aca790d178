import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.geo import great_circle_km, geo_point
from quayside.functions.keys import NULL_KEY_PART, fingerprint, surrogate_key
from quayside.functions.parsing import to_double, to_instant, to_int, to_money
from quayside.functions.text import spelling_key, words
from quayside.functions.times import utc_day, utc_midnight
from quayside.operators.calendar import Calendar
from quayside.plans.dimensions import CALENDAR
from quayside.session import clone_session, create_small_df
from tests.support import assert_rows_equal, collect_rows

INVALID_NUMBERS = [
    None,
    "",
    "  ",
    "1,5",
    "3x",
    "1d",
    "1f",
    "NaN",
    "Infinity",
    "0x10",
    "1 2",
    "\t1",
    "1\n",
    ".",
    "-",
    "e3",
    "\u0661",
]


def assert_conversion(spark, convert, expected):
    input_df = create_small_df(spark, [(text,) for text in expected], "text string")
    assert_rows_equal(input_df.select("text", convert("text")), expected.items())


def test_to_money_is_exact_and_rounds_half_away_from_zero(spark):
    amounts = {
        "58.90": "58.90",
        "0.85": "0.85",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004": "0",
        " +7. ": "7",
        ".5": "0.5",
        "12.345e1": "123.45",
        "5E-3": "0.01",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999.99": "9999999999.99",
    }
    out_of_range = ["9999999999.995", "10000000000", "1e999999999"]
    assert_conversion(
        spark,
        to_money,
        {text: Decimal(value) for text, value in amounts.items()}
        | dict.fromkeys(INVALID_NUMBERS + out_of_range),
    )


def test_to_int_truncates_toward_zero(spark):
    values = {
        "40.0": 40,
        "2.9": 2,
        "-2.9": -2,
        " 007 ": 7,
        "-.5": 0,
        "1.5e2": 150,
        "2147483647.9": 2**31 - 1,
        "0." + "9" * 24: 0,
    }
    assert_conversion(
        spark,
        to_int,
        values
        | dict.fromkeys([*INVALID_NUMBERS, "2147483648", "-2147483649", "1e400"]),
    )


def test_to_double_accepts_only_finite_values(spark):
    assert_conversion(
        spark,
        to_double,
        {"-999": -999.0, " 1.5 ": 1.5, "1e308": 1e308}
        | dict.fromkeys([*INVALID_NUMBERS, "1e309", "-1e309"]),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_to_instant_parses_as_utc_and_accepts_only_known_formats(spark, zone):
    valid = {
        "2018-03-04 05:06:07": datetime(2018, 3, 4, 5, 6, 7),
        " 2018-03-04T05:06:07 ": datetime(2018, 3, 4, 5, 6, 7),
        "2018-11-04": datetime(2018, 11, 4),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "now",
        "2018",
        "04/03/2018",
        "2018-02-29",
        "0000-00-00 00:00:00",
        "2018-03-04 24:00:00",
        "2018-03-04 1:2",
    ]
    invalid += [
        "2018-03-04 05:06:7Z",
        "2018-3-4 5:6:7+1:00",
        "2018-03-04_05:06:07",
        "0000-01-01 00:00:00",
    ]
    assert_conversion(
        clone_session(spark, {"spark.sql.session.timeZone": zone}),
        to_instant,
        valid | dict.fromkeys(invalid),
    )


def test_days_start_at_utc_midnight_before_and_after_epoch(spark):
    expected = {
        "2018-01-01 00:30:00": datetime(2018, 1, 1),
        "1969-12-31 23:59:59": datetime(1969, 12, 31),
    }
    assert_conversion(
        spark, lambda text: utc_midnight(utc_day(to_instant(text))), expected
    )


def test_surrogate_key_hashes_all_columns_with_null_placeholder(spark):
    df = create_small_df(spark, [("é", 1), (None, 2)], "a string, b int")
    expected = [
        (hashlib.md5(text.encode()).hexdigest(),)
        for text in ("é-1", f"{NULL_KEY_PART}-2")
    ]
    assert_rows_equal(df.select(surrogate_key("a", "b")), expected)


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    assert len(
        set(
            collect_rows(
                create_small_df(spark, pairs, "a string, b string").select(
                    fingerprint("a", "b")
                )
            )
        )
    ) == len(pairs)


def test_great_circle_km_handles_antipodal_identical_and_null_coordinates(spark):
    routes_df = create_small_df(
        spark,
        [(0, 0, 0, 180), (10, 20, 10, 20), (None, 1, 2, 3)],
        "a double, b double, c double, d double",
    )
    distances_df = routes_df.select(
        F.round(great_circle_km(geo_point("a", "b"), geo_point("c", "d")), 3)
    )
    assert_rows_equal(distances_df, [(20015.087,), (0.0,), (None,)])


def test_spelling_key_normalizes_case_accents_unicode_form_and_whitespace(spark):
    keys = {
        "São Paulo": "sao paulo",
        " SA\u0303O \t PAULO\n": "sao paulo",
        "a\u00a0b": "a\u00a0b",
        "": "",
        None: None,
    }
    assert_conversion(spark, spelling_key, keys)


def test_tokenization_preserves_accents_and_emoji(spark):
    assert_conversion(
        spark,
        words,
        {"NÃO veio,\n2x \U0001f620!": ["não", "veio", "2x", "\U0001f620"], "...": []},
    )


def test_calendar_covers_four_full_years(spark):
    days = {day[0]: day for day in collect_rows(CALENDAR.days(spark))}
    assert (len(days), max(days)) == (1461, date(2019, 12, 31))
    assert days[date(2016, 1, 1)][1:] == (
        2016,
        1,
        1,
        "January",
        1,
        6,
        "Friday",
        53,
        False,
    )
    with pytest.raises(ValueError):
        Calendar(date(2020, 1, 1), date(2020, 1, 1))
