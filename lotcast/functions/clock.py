"""Wall-clock fields of instants in a fixed-offset zone, and snapshot file names.

Every expression here is independent of ``spark.sql.session.timeZone``: local fields
are derived from the instant's epoch microseconds plus the zone's fixed offset, so a
job gives the same dates and times whatever session it runs in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.schemas import LOCAL_OFFSET, SNAPSHOT_NAME_PATTERN, SNAPSHOT_PREFIX, SNAPSHOT_TIME_FORMAT

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def offset_micros(offset: str) -> int:
    """Microseconds east of UTC for an offset written as ``+HH:MM`` or ``-HH:MM``."""
    match = re.fullmatch(r"([+-])(\d{2}):(\d{2})", offset)
    if not match:
        raise ValueError(f"expected a fixed offset like +08:00, got {offset!r}")
    sign = 1 if match.group(1) == "+" else -1
    return sign * (int(match.group(2)) * MICROS_PER_HOUR + int(match.group(3)) * MICROS_PER_MINUTE)


@dataclass(frozen=True)
class LocalClock:
    """Local calendar and clock fields of one instant column."""

    date: Column  # DateType
    hour: Column  # 0-23
    minute: Column  # 0-59
    second: Column  # 0-59

    @property
    def date_text(self) -> Column:
        """ISO date ``yyyy-MM-dd``."""
        return self.date.cast("string")

    @property
    def weekday(self) -> Column:
        """Monday = 0 to Sunday = 6."""
        return F.weekday(self.date).cast("long")

    @property
    def time_text(self) -> Column:
        """24-hour ``HH:mm``, cut to the minute."""
        return F.format_string("%02d:%02d", self.hour, self.minute)

    @property
    def minute_text(self) -> Column:
        """``yyyy-MM-dd HH:mm``."""
        return F.concat(self.date_text, F.lit(" "), self.time_text)


def local_clock(ts: Column | str, offset: str = LOCAL_OFFSET) -> LocalClock:
    """Split an instant into local wall-clock fields for a fixed UTC offset."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    local_us = F.unix_micros(ts) + F.lit(offset_micros(offset))
    day = F.floor(local_us / F.lit(MICROS_PER_DAY))
    of_day = local_us - day * F.lit(MICROS_PER_DAY)
    return LocalClock(
        date=F.date_from_unix_date(day.cast("int")),
        hour=F.floor(of_day / F.lit(MICROS_PER_HOUR)).cast("int"),
        minute=F.floor((of_day % F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int"),
        second=F.floor((of_day % F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int"),
    )


def snapshot_name(ts: Column | str, offset: str = LOCAL_OFFSET, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """File name a capture at ``ts`` is landed under: local ``dd:MM:yyyy_HH:mm:ss``."""
    clock = local_clock(ts, offset)
    return F.concat(
        F.lit(prefix),
        F.date_format(clock.date, "dd:MM:yyyy"),
        F.format_string("_%02d:%02d:%02d", clock.hour, clock.minute, clock.second),
        F.lit(".csv"),
    )


def captured_at_from_name(name: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Capture instant written in a snapshot file name; null when the name does not parse.

    File names carry day-first local time, so they never sort by time; this instant does.
    """
    name = F.col(name) if isinstance(name, str) else name
    text = F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(SNAPSHOT_TIME_FORMAT + "XXX")))


def snapshot_id(ts: Column | str) -> Column:
    """Sortable snapshot key: the capture instant in UTC as ``yyyyMMdd'T'HHmmss'Z'``."""
    clock = local_clock(ts, "+00:00")
    return F.concat(
        F.date_format(clock.date, "yyyyMMdd"),
        F.format_string("T%02d%02d%02dZ", clock.hour, clock.minute, clock.second),
    )


def as_micros(value) -> int:
    """Epoch microseconds of an instant given as int micros, ISO text or datetime.

    A naive datetime or zone-less text is read as UTC.
    """
    import datetime as dt

    if isinstance(value, bool):
        raise TypeError("an instant cannot be a boolean")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    raise TypeError(f"cannot read an instant from {value!r}")


def local_fields(micros: int, offset: str = LOCAL_OFFSET) -> tuple[str, int, int]:
    """Local ISO date, clock hour and minute of an instant, computed on the driver."""
    import datetime as dt

    local_us = micros + offset_micros(offset)
    day, of_day = divmod(local_us, MICROS_PER_DAY)
    date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
    return date.isoformat(), of_day // MICROS_PER_HOUR, (of_day % MICROS_PER_HOUR) // MICROS_PER_MINUTE
