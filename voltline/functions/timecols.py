"""Civil-time columns.

Series keep ``ts`` as a UTC instant (TIMESTAMP).  Calendar attributes are taken from the wall
clock of a civil zone, returned as TIMESTAMP_NTZ so that the repeated autumn hour stays visible
(two instants, one wall time).  All helpers assume the session time zone is UTC
(see :func:`voltline.session.configure_session`).
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Berlin"


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall(ts, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time of instant ``ts`` in ``tz`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(ts).cast("timestamp_ntz"))


def local_date(ts, tz: str = DEFAULT_TZ) -> Column:
    return F.to_date(local_wall(ts, tz))


def local_hour(ts, tz: str = DEFAULT_TZ) -> Column:
    return F.hour(local_wall(ts, tz))


def local_weekday(ts, tz: str = DEFAULT_TZ) -> Column:
    """Weekday with Monday 0 .. Sunday 6."""
    return F.weekday(local_wall(ts, tz))


def local_month(ts, tz: str = DEFAULT_TZ) -> Column:
    return F.month(local_wall(ts, tz))


def utc_offset_minutes(ts, tz: str = DEFAULT_TZ) -> Column:
    wall_as_utc = local_wall(ts, tz).cast("timestamp")
    return ((F.unix_micros(wall_as_utc) - F.unix_micros(col(ts))) / F.lit(60_000_000)).cast("int")


def wall_to_instant(wall, tz: str = DEFAULT_TZ) -> Column:
    """Instant of a wall-clock time in ``tz``."""
    return F.to_utc_timestamp(col(wall).cast("timestamp_ntz").cast("timestamp"), tz)


def plus_hours(ts, hours) -> Column:
    """``ts + hours`` exactly (hours may be a column)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(col(ts)) + h.cast("long") * F.lit(3_600_000_000))


def hours_between(later, earlier) -> Column:
    """Exact number of hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


def ts_literal(value) -> Column:
    """A TIMESTAMP literal from an instant given as text (UTC unless it carries an offset) or datetime."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def python_instant(value) -> _dt.datetime:
    """Parse an instant given as text or datetime into an aware UTC datetime."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    text = str(value).strip().replace("T", " ")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def local_wall_to_utc(value, tz: str = DEFAULT_TZ) -> _dt.datetime:
    """Driver-side conversion of a scalar wall-clock parameter to a UTC instant."""
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value).strip().replace("T", " "))
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(tz))
    return value.astimezone(_dt.timezone.utc)


def utc_to_local_wall(value, tz: str = DEFAULT_TZ) -> _dt.datetime:
    return python_instant(value).astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def minus_calendar_years(value: _dt.datetime, years: int = 1) -> _dt.datetime:
    """Same wall time ``years`` calendar years earlier; 29 February maps to 28 February."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


def to_date_param(value) -> _dt.date | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip())
