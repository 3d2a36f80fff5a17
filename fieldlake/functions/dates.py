"""Date and time parsing for the feeds' loosely formatted text.

All parsers return NULL for text they cannot read instead of failing the
job, so one bad row never stops a load; callers decide whether NULL means
"drop the row" or "count it as missing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as written in the trial files ('5-Sep-14').
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A date from integer parts; NULL when the parts are not a calendar day."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def leading_date(c) -> Column:
    """Read text that starts with YYYY, YYYY-MM or YYYY-MM-DD.

    The date may be followed by 'T' or a space and anything else (a time).
    A missing month or day takes its first value. Anything else, such as a
    range 'a/b', gives NULL.
    """
    c = _col(c)
    tail = r"(?:[T ].*)?$"
    return (F.when(c.rlike(r"(?s)^(?!0000)\d{4}-\d{2}-\d{2}" + tail),
                   F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
            .when(c.rlike(r"(?s)^(?!0000)\d{4}-\d{2}" + tail), F.try_to_date(F.substring(c, 1, 7), "yyyy-MM"))
            .when(c.rlike(r"(?s)^(?!0000)\d{4}" + tail), F.try_to_date(F.substring(c, 1, 4), "yyyy")))


def day_prefix(c) -> Column:
    """The date in the first ten characters 'YYYY-MM-DD'; NULL if not valid."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def day_month_year(c) -> Column:
    """Read 'd-MMM-yy' (for example '5-Sep-14'); the year is 2000 + yy."""
    c = _col(c)
    pattern = r"^(\d{1,2})-(" + "|".join(MONTH_ABBREVIATIONS) + r")-(\d{2})$"
    full = F.concat(F.regexp_extract(c, pattern, 1), F.lit("-"), F.regexp_extract(c, pattern, 2),
                    F.lit("-20"), F.regexp_extract(c, pattern, 3))
    return F.when(c.rlike(pattern), F.try_to_date(full, "d-MMM-yyyy"))


# Accepted event-time shapes and their parse formats.
_TIME_SHAPE = r"^(?!0000)\d{4}(-\d{2}(-\d{2}( \d{2}:\d{2}|T\d{2}:\d{2}:\d{2})?)?)?$"


def mixed_timestamp(c) -> Column:
    """Read one of YYYY, YYYY-MM, YYYY-MM-DD, 'YYYY-MM-DD HH:MM' or
    'YYYY-MM-DDTHH:MM:SS' as a timestamp without time zone.

    Missing parts take their first value. Any other shape, a range or an
    impossible date or time gives NULL. The session's time zone has no effect.
    """
    c = _col(c)
    return F.when(c.rlike(_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def month_start(year, month) -> Column:
    """First day of a month; NULL when year or month is NULL or out of range."""
    return _ymd(_col(year), _col(month), F.lit(1))


def month_name(date) -> Column:
    """English month name, 'March'."""
    return F.date_format(_col(date), "MMMM")


def month_label(date) -> Column:
    """Abbreviated month and year, 'Mar 2025'."""
    return F.date_format(_col(date), "MMM yyyy")
