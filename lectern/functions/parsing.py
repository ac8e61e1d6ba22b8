"""Typing of dirty text columns without exceptions: invalid text becomes null.

Every parser checks the whole text against a pattern first, then builds the value
with a built-in function, so results do not depend on the ANSI mode or the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class \s: space, tab, line feed, vertical tab, form feed, carriage return.
_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_EDGE_SPACE = r"^\s+|\s+\z"

MICROS_PER_DAY = 86_400_000_000

# English month names and abbreviations, and weekday abbreviations Sunday first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
                       "Nov", "Dec")
WEEKDAY_ABBREVIATIONS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space (the \\s class, not only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def integer_text(c: Column | str) -> Column:
    """An integer written in the text, surrounding white space ignored; else null.

    Decimals ('87.5', '2007.0'), letters ('9O'), empty text and out-of-range values are null.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER), strip_edges(c).try_cast("int"))


def decimal_text(c: Column | str) -> Column:
    """A decimal number written in the text (optionally with an exponent), as a double.

    Surrounding white space is ignored; thousands separators ('12,000'), words ('n/a')
    and empty text give null.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), strip_edges(c).try_cast("double"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def month_name(date_or_ts: Column | str) -> Column:
    """English full month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(_col(date_or_ts)))


# yyyy-M-d H:mm:ss: four-digit year, one- or two-digit month, day and hour.
_LOG_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"


def parse_log_datetime(c: Column | str, session_is_utc: bool = False) -> Column:
    """Parse 'yyyy-M-d H:mm:ss' text as a UTC time; anything else is null.

    The whole text must match (no surrounding spaces, no 'T', no AM/PM); the date must
    exist in the calendar and the hour must be 0-23. When the session time zone is UTC,
    Spark's datetime parser reads the checked text directly (about twice as fast);
    otherwise the fields are assembled with an explicit UTC zone.
    """
    c = _col(c)
    shape = c.rlike(_LOG_DATETIME)
    if session_is_utc:
        return F.when(shape, F.try_to_timestamp(c, F.lit("yyyy-M-d H:mm:ss")))

    def part(i: int) -> Column:
        return F.regexp_extract(c, _LOG_DATETIME, i).try_cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(shape & (part(4) < 24), ts)


def session_is_utc(spark) -> bool:
    """True when the session renders and parses times in UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return zone in ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu")


# Date text of live log lines, e.g. 'Mon Nov 02 08:15:30 UTC 2026'.
_LINE_DATE = (r"^(Sun|Mon|Tue|Wed|Thu|Fri|Sat) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              r"([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) UTC ([0-9]{4})$")


def parse_line_date(c: Column | str, session_is_utc: bool = False) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss UTC yyyy' text as a UTC time; anything else is null.

    The weekday must agree with the date. When the session time zone is UTC, Spark's
    datetime parser reads the text after the weekday and the weekday is checked by
    formatting the result; otherwise the fields are assembled with an explicit UTC zone.
    """
    c = _col(c)
    shape = c.rlike(_LINE_DATE)
    if session_is_utc:
        ts = F.try_to_timestamp(F.substr(c, F.lit(5)), F.lit("MMM dd HH:mm:ss 'UTC' yyyy"))
        return F.when(shape & (F.date_format(ts, "EEE") == F.substring(c, 1, 3)), ts)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _LINE_DATE, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), part(2)).cast("int")
    ts = F.try_make_timestamp(part(7).try_cast("int"), month, part(3).try_cast("int"),
                              part(4).try_cast("int"), part(5).try_cast("int"),
                              part(6).try_cast("int"), F.lit("UTC"))
    weekday = F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_ABBREVIATIONS]),
                           F.dayofweek(utc_date(ts)))
    return F.when(shape & (weekday == part(1)), ts)
