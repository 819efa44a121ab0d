"""Time expressions: epoch milliseconds, UTC calendar columns, timeframes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.numbers import as_column

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def timeframe_ms(timeframe) -> Column:
    """Milliseconds of a timeframe text such as '1m', '5m', '1h', '1d'.

    The whole text must be digits followed by m, h or d; anything else,
    including other cases or white space, gives null.
    """
    tf = as_column(timeframe)
    ok = tf.rlike(r"^[0-9]+[mhd]$")
    digits = F.regexp_extract(tf, r"^([0-9]+)[mhd]$", 1).try_cast("bigint")
    unit = F.regexp_extract(tf, r"^[0-9]+([mhd])$", 1)
    per_unit = (
        F.when(unit == "m", F.lit(MINUTE_MS))
        .when(unit == "h", F.lit(HOUR_MS))
        .when(unit == "d", F.lit(DAY_MS))
    )
    return F.when(ok, (digits * per_unit).cast("bigint"))


def timeframe_minutes(timeframe) -> Column:
    return (timeframe_ms(timeframe) / F.lit(MINUTE_MS)).cast("double")


def instant(ms) -> Column:
    """Epoch milliseconds to a UTC instant."""
    return F.timestamp_millis(as_column(ms))


def epoch_ms(ts) -> Column:
    """UTC instant to epoch milliseconds."""
    return F.unix_millis(as_column(ts))


def floor_to(ms, step_ms) -> Column:
    """Bucket start: ``floor(ms / step) * step``, correct for negative values too."""
    c = as_column(ms)
    step = as_column(step_ms) if not isinstance(step_ms, int) else F.lit(step_ms)
    return (c - F.pmod(c, step)).cast("bigint")


def utc_date(ms) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(as_column(ms) / DAY_MS).cast("int"))


def iso_week(ms) -> Column:
    """ISO week text ``YYYY-Www`` with the ISO week-numbering year."""
    day = utc_date(ms)
    year = F.extract(F.lit("YEAROFWEEK"), day)
    week = F.weekofyear(day)
    return F.format_string("%04d-W%02d", year, week)


def calendar_columns(ms) -> dict[str, Column]:
    """UTC hour, minute, weekday (Monday 0), date and ISO week of epoch ms."""
    c, day = as_column(ms), utc_date(ms)
    return {
        "hour_utc": F.pmod(F.floor(c / HOUR_MS), F.lit(24)).cast("int"),
        "minute_utc": F.pmod(F.floor(c / MINUTE_MS), F.lit(60)).cast("int"),
        "day_of_week_utc": F.weekday(day).cast("int"),
        "date_utc": day,
        "iso_week": iso_week(ms),
    }
