"""Wall-clock timestamps, the hour key and calendar attributes.

Times are zone-less wall-clock values (``timestamp_ntz``).  Every attribute is computed
from the wall clock with arithmetic and lookups, so no session time zone or locale can
change a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: yyyy-MM-dd, optionally followed by ' ' or 'T', HH:mm:ss and
# optional fractional seconds.  The cast then rejects dates and times that do not exist.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Full English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c) -> Column:
    """ISO-like date or date-time text to ``timestamp_ntz``; anything else gives null."""
    text = _col(c)
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def hour_key(ts) -> Column:
    """Integer ``YYYYMMDDHH`` of the wall clock; null for a null timestamp."""
    t = _col(ts)
    return (
        F.year(t).cast("long") * 1000000
        + F.month(t).cast("long") * 10000
        + F.dayofmonth(t).cast("long") * 100
        + F.hour(t).cast("long")
    )


def hour_bucket(h) -> Column:
    """Day part of an hour: 6-12 morning, 13-19 afternoon, otherwise night."""
    h = _col(h)
    return F.when(h.isNull(), F.lit(None).cast("string")).when(h.between(6, 12), "morning").when(
        h.between(13, 19), "afternoon"
    ).otherwise("night")


def month_name(month) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month).cast("int"))


def weekday_name(weekday) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(weekday).cast("int") + 1)


def calendar_columns(ts) -> dict[str, Column]:
    """Hour key and calendar attributes of a wall-clock timestamp, in the hour dimension's order."""
    t = _col(ts)
    day = t.cast("date")
    weekday = F.weekday(day).cast("long")
    hour = F.hour(t).cast("long")
    return {
        "time_id": hour_key(t),
        "order_date": day,
        "order_year": F.year(t).cast("long"),
        "order_month": F.month(t).cast("long"),
        "order_month_name": month_name(F.month(t)),
        "order_day": F.dayofmonth(t).cast("long"),
        "order_hour": hour,
        "order_hour_bucket": hour_bucket(hour),
        "order_weekday": weekday,
        "order_weekday_name": weekday_name(weekday),
        "is_weekend": weekday >= 5,
    }


def week_start(d) -> Column:
    """The Monday of a date's week."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def month_start(d) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(d), "month")
