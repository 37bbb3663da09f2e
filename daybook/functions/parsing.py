"""Strict parsers for date and numeric strings.

Spark's casts trim whitespace and accept signs, exponents and partial dates. These functions each
accept a single format, in ASCII digits, and return null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.quoting import identifier

AMOUNT_TYPE = "decimal(18,2)"

# Accepted formats, anchored with \z because $ would also match before a trailing newline.
AMOUNT_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]{1,2})?\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LENIENT_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Validate yyyyMMdd calendar dates with a regex, which is cheaper than Spark's date parser.
_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"  # the 1st to 28th of any month
    "|(?:0[13-9]|1[0-2])(?:29|30)"  # the 29th and 30th, except in February
    "|(?:0[13578]|1[02])31"  # the 31st of 31-day months
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"
)
COMPACT_DATE_PATTERN = (
    rf"\A(?:(?!0000)[0-9]{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229)\z"
)


def parse_amount(text: Column) -> Column:
    """Parse an exact monetary amount with up to two decimal places, such as `17.92` or `-36`."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_compact_date(column: str) -> Column:
    """Parse a yyyyMMdd date, such as `20230307`."""
    return F.when(
        F.regexp_like(column, F.lit(COMPACT_DATE_PATTERN)),
        parse_validated_compact_date(column),
    )


def parse_validated_compact_date(column: str) -> Column:
    """Like `parse_compact_date`, but skip validation.

    The result is undefined unless the input matches `COMPACT_DATE_PATTERN`.
    """
    date_int = f"try_cast({identifier(column)} AS int)"
    epoch_months = f"({date_int} DIV 10000 - 1970) * 12 + {date_int} DIV 100 % 100 - 1"
    return F.expr(
        f"date_add(add_months(DATE '1970-01-01', int({epoch_months})), {date_int} % 100 - 1)"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, such as `2023-03-07`."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_lenient_date(text: Column) -> Column:
    """Parse a date with optional zero padding, such as `2023-03-07` or `2023-3-7`."""
    return F.when(text.rlike(_LENIENT_DATE_PATTERN), text.try_cast("date"))
