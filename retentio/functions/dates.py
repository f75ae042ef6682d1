"""Date and time expressions.

The export carries no time zone, so every timestamp is ``TIMESTAMP_NTZ`` and
no result depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions._util import col

# A date text is valid only in one of these two layouts:
# yyyy-MM-dd, or yyyy-MM-dd HH:mm:ss.
TEXT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

SECONDS_PER_DAY = 86400


def _digits(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def text_timestamp(c) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text into a timestamp.

    Anything else, and any impossible calendar time (30 February, hour 24,
    second 60, year 0), gives null. Other layouts such as ``DD/MM/YYYY`` are not
    guessed: they are treated as broken dates.
    """
    s = col(c)
    with_time = F.length(s) == 19
    hours = F.when(with_time, _digits(s, 12, 2)).otherwise(F.lit(0))
    minutes = F.when(with_time, _digits(s, 15, 2)).otherwise(F.lit(0))
    seconds = F.when(with_time, _digits(s, 18, 2)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(
        years=_digits(s, 1, 4),
        months=_digits(s, 6, 2),
        days=_digits(s, 9, 2),
        hours=hours,
        mins=minutes,
        secs=seconds,
    )
    return F.when(s.rlike(TEXT_DATE_PATTERN) & (seconds < 60) & (_digits(s, 1, 4) >= 1), ts)


def part_timestamp(year, month, day) -> Column:
    """Midnight of year-month-day; null when a part is missing or the date is impossible."""
    y = col(year)
    return F.when(y.between(1, 9999), F.try_make_timestamp_ntz(
        years=y, months=col(month), days=col(day),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    ))


def month_floor(c) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    return F.trunc(col(c).cast("date"), "month")


def month_index(c, origin) -> Column:
    """Whole calendar months from ``origin`` to ``c``: 12 x year difference + month difference."""
    a, o = col(c), col(origin)
    return ((F.year(a) - F.year(o)) * 12 + (F.month(a) - F.month(o))).cast("int")


def days_between(start, end) -> Column:
    """Elapsed days from ``start`` to ``end``, rounded down (34.5 gives 34, -0.5 gives -1)."""
    secs = F.timestamp_diff("SECOND", col(start), col(end))
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("long")


def shift_days(c, days: int) -> Column:
    """Add (or, when negative, subtract) whole days, keeping the time of day."""
    return F.timestamp_add("DAY", F.lit(days), col(c))


# Display layout of a month, as the console and workbook reports show it.
MONTH_LABEL_FORMAT = "MM/yyyy"


def month_label(c) -> Column:
    """Month as ``MM/yyyy`` text, for display only (sort on the date, never on this text)."""
    return F.date_format(col(c), MONTH_LABEL_FORMAT)


def parse_month_label(c) -> Column:
    """First day of the month written as ``MM/yyyy``; null when the text does not fit."""
    s = col(c)
    return F.when(
        s.rlike(r"^[0-9]{2}/[0-9]{4}\z"),
        F.try_make_timestamp_ntz(
            years=F.substring(s, 4, 4).try_cast("int"), months=F.substring(s, 1, 2).try_cast("int"),
            days=F.lit(1), hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
        ).cast("date"),
    )


def date_parts(c, prefix: str) -> list:
    """Year, month and day of ``c`` as ``<prefix>_year``, ``<prefix>_month``, ``<prefix>_day``."""
    x = col(c)
    return [F.year(x).alias(f"{prefix}_year"), F.month(x).alias(f"{prefix}_month"),
            F.dayofmonth(x).alias(f"{prefix}_day")]
