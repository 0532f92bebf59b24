"""Column expressions that give loosely typed log members a fixed type.

Every number in a log may arrive as a JSON number, as text ("8100"), with
thousands separators ("1,772,000"), as a decimal (1.9) or not at all.  The rule
is kept in this one module so it is easy to change:

* missing, JSON null, "", "null" and "NULL" read as 0;
* otherwise commas are removed, the text is read as a decimal and its integer
  part toward zero is taken (1.9 -> 1, -1.9 -> -1);
* anything else ("n/a", "abc", a boolean) is not a number.

All expressions are built-in Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" and read as the number 0.
ZERO_TEXTS = ("", "null", "NULL")


def _is_zero_case(text: Column) -> Column:
    return text.isNull() | text.isin(*ZERO_TEXTS)


def _parsed_long(text: Column) -> Column:
    cleaned = F.replace(text, F.lit(","), F.lit(""))
    return cleaned.try_cast("decimal(38,18)").try_cast("bigint")


def long_or_null(text: Column) -> Column:
    """Long value of a member read as text: 0 when absent, null when not a number."""
    return F.when(_is_zero_case(text), F.lit(0).cast("bigint")).otherwise(_parsed_long(text))


def long_or_zero(text: Column) -> Column:
    """Long value for a log already known to be valid; never null."""
    return F.coalesce(long_or_null(text), F.lit(0).cast("bigint"))


def is_bad_number(text: Column) -> Column:
    """True when a number member holds text that is not a number (never null)."""
    return F.coalesce(~_is_zero_case(text) & _parsed_long(text).isNull(), F.lit(False))


MS_PER_DAY = 86_400_000
MS_PER = {"day": MS_PER_DAY, "hour": 3_600_000, "minute": 60_000}


#: Epoch milliseconds of 0001-01-01 and of the last one of 9999-12-31.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _in_range(ts_ms: Column) -> Column:
    """Epoch milliseconds, or null where no timestamp can hold them (a clock in nanoseconds, say)."""
    return F.when(ts_ms.between(FIRST_MS, LAST_MS), ts_ms)


def utc_timestamp(ts_ms: Column) -> Column:
    """The time of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_millis(_in_range(ts_ms))


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_in_range(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_trunc(unit: str, ts_ms: Column) -> Column:
    """Epoch milliseconds truncated to a UTC `unit` ('hour', 'minute') as a timestamp; null outside the years 1 to 9999."""
    known = _in_range(ts_ms)
    return F.timestamp_millis(known - F.pmod(known, F.lit(MS_PER[unit])))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)


def ts_utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_day(F.unix_millis(ts))


def ts_utc_trunc(unit: str, ts: Column) -> Column:
    """A timestamp column truncated to a UTC `unit`."""
    return utc_trunc(unit, F.unix_millis(ts))


def floor_div(x: Column, step: int) -> Column:
    """Whole steps in a long, rounded down; exact for every long, unlike a division of doubles."""
    size = F.lit(step).cast("long")
    return F.call_function("div", x, size) - F.when((x < 0) & (F.pmod(x, size) != 0), 1).otherwise(0)
