"""Strict date and time parsing that does not depend on the session's time zone.

Each parser validates the format with a regex and relies on a cast to reject invalid values (30 February, hour 24).
"""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_TIME_THEN_DATE = rf"\A(\d\d?:\d\d?:\d\d?),(\d\d?)-(\d\d?)-({_YEAR})\z"
_OFFSET_TIMESTAMP = rf"(?s)\A.{{4}}(?:{'|'.join(MONTHS)}) \d\d \d\d:\d\d:\d\d [+-](?:[01]\d|2[0-3])[0-5]\d {_YEAR}\z"


def iso_date(text: ColumnLike) -> Column:
    """Parse a date in the exact format ``2022-01-31``."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def iso_time(text: ColumnLike) -> Column:
    """Parse a local timestamp in the exact format ``2016-01-07 12:43:45``."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def clock_first_time(text: ColumnLike) -> Column:
    """The local time of ``08:05:00,02-01-2023`` (day before month, leading zeros optional)."""
    text = as_column(text)
    reordered = F.regexp_replace(text, _TIME_THEN_DATE, "$4-$3-$2 $1")
    return F.when(text.rlike(_TIME_THEN_DATE), reordered.try_cast("timestamp_ntz"))


def offset_stamp_time(text: ColumnLike, utc_offset: timedelta) -> Column:
    """The wall-clock time at ``utc_offset`` of ``Wed Nov 30 08:42:17 -0800 2016``. The weekday is ignored."""
    text = as_column(text)
    month = F.find_in_set(text.substr(5, 3), F.lit(",".join(MONTHS)))
    source_ts = F.concat_ws(
        "-", text.substr(27, 4), month, text.substr(9, 11)
    ).try_cast("timestamp_ntz")
    offset = text.substr(21, 5).try_cast("int")
    minute = timedelta(minutes=1)
    offset_diff_minutes = (
        (offset / 100).cast("int") * 60 + offset % 100 - utc_offset // minute
    )
    return F.when(
        text.rlike(_OFFSET_TIMESTAMP), source_ts - F.lit(minute) * offset_diff_minutes
    )


def weekday_name(date_col: ColumnLike) -> Column:
    """Return the full weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(as_column(date_col).cast("date"), "EEEE")


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def in_period(date_col: ColumnLike, start: str, end: str) -> Column:
    """Check if a date is in an inclusive range. Bounds may be partial: ``2020-01`` to ``2022`` covers 36 months."""
    return as_column(date_col).between(
        pd.Period(start).start_time.date(), pd.Period(end).end_time.date()
    )


def period_label(date_col: ColumnLike, periods: dict[str, tuple[str, str]]) -> Column:
    """Return the name of the first period that contains the date, or null if none does."""
    return F.coalesce(
        *[
            F.when(in_period(date_col, *bounds), name)
            for name, bounds in periods.items()
        ]
    )
