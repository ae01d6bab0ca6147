"""Date and time arithmetic on wall-clock timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions avoid time zone conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    expr,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    weekday,
    year,
)

from hailgrid.functions.expressions import ColumnOrName, column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of_month(time: ColumnOrName) -> Column:
    """Return the day of the month, from 1 to 31."""
    return dayofmonth(time)


def day_of_year(time: ColumnOrName) -> Column:
    """Return the day of the year, from 1 to 366."""
    return dayofyear(time)


def hour_of_week(time: ColumnOrName) -> Column:
    """Return the number of whole hours since Monday 00:00, from 0 to 167."""
    return weekday(time) * 24 + hour(time)


def days_since(time: ColumnOrName, start: date) -> Column:
    """Return the number of whole days since 00:00 on ``start``."""
    return datediff(time, lit(start.isoformat()))


def hours_since(time: ColumnOrName, start: date) -> Column:
    """Return the number of whole hours since 00:00 on ``start``."""
    return days_since(time, start) * 24 + hour(time)


def month_label(time: ColumnOrName) -> Column:
    """Format the year and month as ``yyyy-MM``."""
    return format_string("%04d-%02d", year(time), month(time))


def week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return date_sub(column(time).cast("date"), weekday(time))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = column(time).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return (column(time) - expr(_EPOCH)).cast("decimal(20,6)")
