"""Local time of a poll, and the hour and day-part vocabularies.

The stored local time follows a fixed rule: the poll's whole epoch seconds
minus the city's *standard* (winter) offset, all year round.  The shifted
value is not a real instant; it is formatted as if it were a UTC clock.
All formatting here is integer arithmetic on epoch seconds, so results do
not depend on the session time zone or locale, even on daylight-saving
days.  A daylight-aware variant is offered beside the standard rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# English day names, Sunday first, as numbered by dayofweek() (1 = Sunday).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# 12-hour clock labels for hours 0..23: 12am, 1am ... 11am, 12pm, 1pm ... 11pm.
HOUR_LABELS = tuple(
    f"{(h % 12) or 12}{'am' if h < 12 else 'pm'}" for h in range(24)
)
HOUR_OF_LABEL = {label: hour for hour, label in enumerate(HOUR_LABELS)}

# Parts of the day offered by the hotspot form, with inclusive local hours.
DAY_PARTS = {
    "all day": (0, 23),
    "night (12am-6am)": (0, 5),
    "morning (6am-12pm)": (6, 11),
    "afternoon (12pm-6pm)": (12, 17),
    "evening (6pm-12am)": (18, 23),
}
# The four parts that split 'all day' without overlap.
PARTS_OF_DAY = ("night (12am-6am)", "morning (6am-12pm)", "afternoon (12pm-6pm)", "evening (6pm-12am)")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_epoch(time_stamp, utc_offset_s) -> Column:
    """Whole seconds of the poll time (fraction truncated) minus the offset."""
    return _col(time_stamp).try_cast("long") - _col(utc_offset_s).cast("long")


def _day_number(epoch: Column) -> Column:
    return F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int")


def clock_date(epoch) -> Column:
    """The calendar date of epoch seconds read as a UTC clock."""
    return F.date_from_unix_date(_day_number(_col(epoch)))


def clock_text(epoch) -> Column:
    """Epoch seconds read as a UTC clock, written 'YYYY-MM-DD HH:MM'.

    Seconds are dropped, not rounded.
    """
    e = _col(epoch)
    secs = F.pmod(e, F.lit(SECONDS_PER_DAY))
    hours = F.floor(secs / 3600).cast("int")
    minutes = F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int")
    return F.concat(
        clock_date(e).cast("string"),
        F.lit(" "),
        F.lpad(hours.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"),
    )


def weekday_of_date(date) -> Column:
    """Full English day name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, F.dayofweek(_col(date)))


def clock_weekday(epoch) -> Column:
    """Full English day name of epoch seconds read as a UTC clock."""
    return weekday_of_date(clock_date(epoch))


def utc_wall_clock(epoch) -> Column:
    """Epoch seconds as a time-zone-free timestamp of the UTC wall clock."""
    return F.timestamp_add(
        "SECOND", _col(epoch), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def zone_wall_clock(time_stamp, tz_name) -> Column:
    """Daylight-aware wall clock of the poll instant in an IANA zone."""
    utc = utc_wall_clock(_col(time_stamp).try_cast("long"))
    return F.convert_timezone(F.lit("UTC"), _col(tz_name), utc)


def wall_clock_text(ntz) -> Column:
    """A time-zone-free timestamp written 'YYYY-MM-DD HH:MM'."""
    return F.substring(_col(ntz).cast("string"), 1, 16)


def date_of(datetime_text) -> Column:
    """The date part of a 'YYYY-MM-DD HH:MM' stamp."""
    return F.substring(_col(datetime_text), 1, 10).cast("date")


def hour_of(datetime_text) -> Column:
    """The hour (0-23) of a 'YYYY-MM-DD HH:MM' stamp."""
    return F.substring(_col(datetime_text), 12, 2).cast("int")


def hour_label(hour) -> Column:
    """Hour 0-23 as a 12-hour clock label such as '12am' or '5pm'."""
    labels = F.array(*[F.lit(label) for label in HOUR_LABELS])
    return F.element_at(labels, _col(hour) + 1)


def label_hour(label) -> Column:
    """Inverse of ``hour_label``; null for an unknown label."""
    pairs = []
    for name, hour in HOUR_OF_LABEL.items():
        pairs += [F.lit(name), F.lit(hour)]
    return F.try_element_at(F.create_map(*pairs), _col(label))


def hour_of_label(label: str) -> int:
    """The hour a clock label names; an unknown label is an error."""
    try:
        return HOUR_OF_LABEL[label]
    except KeyError:
        raise ValueError(f"unknown hour label {label!r}") from None


def day_part_hours(label: str) -> tuple[int, int]:
    """Inclusive hour range of a day-part label; an unknown label is an error."""
    try:
        return DAY_PARTS[label]
    except KeyError:
        raise ValueError(f"unknown part of day {label!r}") from None


def time_of_day_hours(label: str) -> tuple[int, int]:
    """Hours kept by a time-of-day choice: a day part or one clock hour."""
    if label in DAY_PARTS:
        return DAY_PARTS[label]
    if label in HOUR_OF_LABEL:
        hour = HOUR_OF_LABEL[label]
        return hour, hour
    raise ValueError(f"unknown time of day {label!r}")
