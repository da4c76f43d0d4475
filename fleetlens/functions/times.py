"""UTC time arithmetic. Everything counts from the epoch, so the session's zone plays no part."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    to_timestamp,
    trunc,
    unix_micros,
    unix_seconds,
)

from fleetlens.policy import SCORING_MINUTES, TRAINING_DAYS, TRAINING_WEEKDAYS

MINUTE, HOUR, DAY = 60, 3_600, 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_UNIT_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A time without a zone is taken to be UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def to_micros(moment: datetime) -> int:
    """Microseconds since the epoch."""
    return (as_utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """The inverse of `to_micros`."""
    return EPOCH + timedelta(microseconds=micros)


def midnight(day: date) -> datetime:
    """The instant at which a UTC day begins."""
    return datetime.combine(day, time(), timezone.utc)


def lookback_start(now: datetime, amount: int, unit: str) -> datetime:
    """Go back `amount` minutes, hours or days from `now`, and round down to that unit."""
    step = timedelta(seconds=_UNIT_SECONDS[unit])
    return EPOCH + ((as_utc(now) - EPOCH) // step - amount) * step


def training_start(now: datetime) -> datetime:
    """The oldest time that a training run at `now` reads."""
    return lookback_start(now, TRAINING_DAYS, "day")


def scoring_start(now: datetime) -> datetime:
    """The oldest time that a scoring run at `now` reads."""
    return lookback_start(now, SCORING_MINUTES, "minute")


def training_days(first: date, last: date) -> list[date]:
    """The days from `first` to `last` on which a training run is scheduled, at midnight."""
    days = (first + timedelta(days=n) for n in range((last - first).days + 1))
    return [day for day in days if _WEEKDAYS[day.weekday()] in TRAINING_WEEKDAYS]


def previous_training_run(now: datetime) -> datetime:
    """The start of the last training run scheduled before the day of `now`."""
    today = as_utc(now).date()
    return midnight(
        training_days(today - timedelta(days=7), today - timedelta(days=1))[-1]
    )


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return lit(as_utc(moment))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    elapsed = unix_seconds(ts)
    return timestamp_seconds(elapsed - pmod(elapsed, lit(seconds)))


def minute_of(ts: Column | str) -> Column:
    """The start of the minute that holds a timestamp."""
    return floor_time(ts, MINUTE)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """A timestamp moved by a number of seconds."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * 1_000_000)


def utc_date(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def week_of(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")


def minute_key(ts: Column | str) -> Column:
    """A timestamp's minute as text, like 2025-03-11-23:58."""
    minutes = floor(pmod(unix_seconds(ts), lit(DAY)) / MINUTE)
    hour, minute = (
        lpad(n.cast("string"), 2, "0") for n in (floor(minutes / 60), minutes % 60)
    )
    return concat(utc_date(ts).cast("string"), lit("-"), hour, lit(":"), minute)


def minute_timestamp(key: Column | str) -> Column:
    """The inverse of `minute_key`."""
    return to_timestamp(concat(key, lit("Z")), "yyyy-MM-dd-HH:mmX")


def daily_partition(prefix: str, day: Column | str) -> Column:
    """The name of a day's index, like metrics-2025.03.11."""
    text = (col(day) if isinstance(day, str) else day).cast("string")
    return concat(lit(prefix), replace(text, lit("-"), lit(".")))


def is_on_time() -> Column:
    """Whether a document still lies within the scoring lookback at the moment it arrives."""
    return col("ts") >= add_seconds(minute_of("received_at"), -SCORING_MINUTES * MINUTE)
