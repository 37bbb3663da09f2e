"""Tests for column expressions."""

import math
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from daybook import ConfigError
from daybook.functions import parsing
from daybook.functions.dates import WeeklySchedule, resolve_day, week_start
from daybook.functions.equality import is_close
from daybook.functions.masking import mask_setting
from daybook.functions.metrics import mean_or_fallback, array_median
from daybook.functions.quoting import identifier, literal
from daybook.retail.sales import PRODUCTION_SCHEDULE
from daybook.sources.local import create_literal_df
from tests.support import assert_rows_equal


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_amount_requires_strict_decimal_format(spark):
    valid = ["17.92", "36", "-0.5", "007", "999999999.99"]
    invalid = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "12,50",
        "１２",
        "1234567890",
    ]
    parsed = evaluate(spark, parsing.parse_amount(F.col("v")), valid + invalid)
    assert parsed == [*map(Decimal, valid), *[None] * len(invalid)]


def test_parse_compact_date_accepts_only_valid_calendar_dates(spark):
    def to_date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = list(product((0, 1, 1582, 2023, 2024, 9999), range(14), range(33)))
    date_parts += [(year, 2, 29) for year in range(10_000)]
    inputs = [f"{y:04}{m:02}{d:02}" for y, m, d in date_parts]
    assert evaluate(spark, parsing.parse_compact_date("v"), inputs) == [
        to_date_or_none(*ymd) for ymd in date_parts
    ]


def test_date_parsers_return_null_for_malformed_input(spark):
    invalid = [
        "2023-03-07 ",
        "2023-03-07\n",
        "2023-03",
        "23-03-07",
        "2023-02-30",
        "0000-01-01",
        None,
    ]
    inputs = ["2023-03-07", "2023-3-7", *invalid]
    day = date(2023, 3, 7)
    assert evaluate(spark, parsing.parse_iso_date(F.col("v")), inputs) == [
        day,
        None,
        *[None] * len(invalid),
    ]
    assert evaluate(spark, parsing.parse_lenient_date(F.col("v")), inputs) == [
        day,
        day,
        *[None] * len(invalid),
    ]


def test_resolve_day_accepts_string_date_or_none():
    day = date(2023, 9, 1)
    for value in ("2023-09-01", "2023-9-1", day, datetime(2023, 9, 1, 23)):
        assert resolve_day(value) == day
    assert resolve_day(None, today=day) == day
    assert date.today() - resolve_day(None) <= timedelta(1)


@pytest.mark.parametrize(
    "value", ["2023-02-30", "20230901", "", "2023-09- 1", "２０２３-9-1", 20230901]
)
def test_resolve_day_rejects_invalid_values(value):
    with pytest.raises(ConfigError):
        resolve_day(value)


def test_weeks_start_on_monday_across_years(spark):
    days = [date(2023, 1, 1), date(2023, 1, 2), date(1, 1, 3)]
    mondays = [date(2022, 12, 26), date(2023, 1, 2), date(1, 1, 1)]
    assert evaluate(spark, week_start("v"), days, "date") == mondays


@pytest.mark.parametrize(
    "schedule",
    [
        PRODUCTION_SCHEDULE,
        WeeklySchedule("Sunday", time(23, 30), "Pacific/Pago_Pago"),
        WeeklySchedule("Monday", time(0, 30), "Pacific/Kiritimati"),
    ],
    ids=lambda schedule: schedule.zone,
)
def test_firing_day_uses_first_trigger_at_or_after_timestamp(spark, schedule):
    days = filter(
        schedule.fires_on, (date(2023, 1, 1) + timedelta(n) for n in range(380))
    )
    day_by_trigger = {
        datetime.combine(day, schedule.at, ZoneInfo(schedule.zone)).astimezone(UTC): day
        for day in days
    }
    offsets = [timedelta(microseconds=n) for n in (-1, 0, 1)]
    offsets += [timedelta(hours=n) for n in (13, 99)]
    timestamps = [
        trigger + offset for trigger in list(day_by_trigger)[:-1] for offset in offsets
    ]
    naive_timestamps = [ts.replace(tzinfo=None) for ts in timestamps]
    expected = [
        day_by_trigger[min(trigger for trigger in day_by_trigger if trigger >= ts)]
        for ts in timestamps
    ]
    assert (
        evaluate(
            spark, schedule.firing_day(F.col("v")), naive_timestamps, "timestamp_ntz"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.0, None, 4.0], 2.5),
        ([], 1.0),
        ([None], 1.0),
        ([0.0], 0.0),
        ([1.0, math.nan], math.nan),
    ],
)
def test_mean_falls_back_only_for_empty_or_all_null_input(spark, values, mean):
    assert_rows_equal(
        [evaluate(spark, mean_or_fallback("v"), values, "double")], [[mean]]
    )


def test_array_median(spark):
    arrays = [[], [3.0], [4.0, 1.0], [9.0, 1.0, 2.0], [1e308, 1e308]]
    medians = evaluate(spark, array_median(F.col("v")), arrays, "array<double>")
    assert medians == [None, 3.0, 2.5, 2.0, 1e308]


def test_is_close_is_symmetric_and_null_safe(spark):
    close = [
        (None, None),
        (math.nan, math.nan),
        (math.inf, math.inf),
        (0.0, -0.0),
        (100.0, 101.4),
    ]
    not_close = [
        (None, 0.0),
        (math.nan, 1.0),
        (math.inf, 1e308),
        (math.inf, -math.inf),
        (100.0, 101.6),
    ]
    pairs = [list(pair)[::step] for pair in close + not_close for step in (1, -1)]
    is_close_expr = is_close(F.get("v", 0), F.get("v", 1), rtol=0.01, atol=0.5)
    assert (
        evaluate(spark, is_close_expr, pairs, "array<double>")
        == [True] * 10 + [False] * 10
    )


def test_mask_setting_masks_only_secrets_and_is_idempotent(spark):
    # These are dummy credentials.
    cases = [
        ("DB_Password", "made-up", "***"),
        ("api.token", None, None),
        (
            "url",
            "a://me:made:up@host and b://you:x@host",
            "a://me:***@host and b://you:***@host",
        ),
        ("url", "a://host:8080/me@there", "a://host:8080/me@there"),
        ("to\u212aen", "kept", "kept"),
    ]
    masked_once = mask_setting(F.get("v", 0), F.get("v", 1))
    masked_twice = mask_setting(F.get("v", 0), masked_once)
    actual = evaluate(
        spark,
        F.array(masked_once, masked_twice),
        [list(case) for case in cases],
        "array<string>",
    )
    assert actual == [[expected, expected] for *_, expected in cases]


def test_quoted_literals_round_trip_through_spark_sql(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "%_",
        "line\nbreak",
        "'; --",
        "\\u0041",
    ]
    select_list = ", ".join(
        f"{literal(value)} AS {identifier('a.`b`')}" for value in values
    )
    assert list(spark.sql(f"SELECT {select_list}").first()) == values
