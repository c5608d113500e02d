"""Epoch conversion and calendar parts, computed in UTC whatever the session zone.

Calendar parts come from integer arithmetic on the epoch value and a ``DATE``,
so ``hour`` or ``day`` never shift with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_epoch_millis(ms) -> Column:
    """Timestamp ``ms`` milliseconds after the epoch, milliseconds kept."""
    return F.timestamp_millis(_c(ms))


def floor_to_second_millis(ms) -> Column:
    """Epoch milliseconds rounded down to a whole second (still in milliseconds)."""
    ms = _c(ms)
    return ms - F.pmod(ms, F.lit(1000))


def from_epoch_millis_truncated(ms) -> Column:
    """Timestamp of ``ms`` with milliseconds dropped (floor division by 1000)."""
    return F.timestamp_millis(floor_to_second_millis(ms))


def from_epoch_seconds(s) -> Column:
    """Timestamp ``s`` seconds after the epoch."""
    return F.timestamp_seconds(_c(s))


def utc_date_of_millis(ms) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    ms = _c(ms)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_millis(ms) -> Column:
    return (F.pmod(_c(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def calendar_parts(ms, weekday: str | None = "monday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and a weekday of UTC ``ms``.

    ``weekday`` picks the style: ``monday0`` (Monday = 0), ``sunday0`` (Sunday = 0),
    ``sunday0_text`` (the same as text), ``name`` (English name, column
    ``week_day``) or ``None``.
    """
    d = utc_date_of_millis(ms)
    parts = {
        "hour": utc_hour_of_millis(ms),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
    }
    if weekday == "monday0":
        parts["weekday"] = F.weekday(d)
    elif weekday == "sunday0":
        parts["weekday"] = F.dayofweek(d) - 1
    elif weekday == "sunday0_text":
        parts["weekday"] = (F.dayofweek(d) - 1).cast("string")
    elif weekday == "name":
        parts["week_day"] = F.date_format(d, "EEEE")
    return parts


def millis_of_timestamp(ts) -> Column:
    """Epoch milliseconds of a timestamp column (inverse of ``from_epoch_millis``)."""
    return F.unix_millis(_c(ts))


def utc_second_text(ms) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of UTC epoch milliseconds, milliseconds dropped."""
    ms = _c(ms)
    sec_of_day = (F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(1000)).cast("int")
    return F.when(ms.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        utc_date_of_millis(ms).cast("string"),
        (sec_of_day / 3600).cast("int"),
        F.pmod((sec_of_day / 60).cast("int"), F.lit(60)),
        F.pmod(sec_of_day, F.lit(60)),
    ))
