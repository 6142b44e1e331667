"""Date expressions. All business dates have day granularity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milemarker.functions.columns import ColumnOrName, as_column, null_as_false


def year_month(date: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def month_index(date: ColumnOrName) -> Column:
    """Return months since year 0; differences count calendar months and ignore the day."""
    return F.year(date) * 12 + F.month(date)


def within_days(
    date: ColumnOrName, anchor: ColumnOrName, min_days: int, max_days: int
) -> Column:
    """Check whether the date is ``min_days`` to ``max_days`` days after the anchor, inclusive."""
    return F.datediff(date, anchor).between(min_days, max_days)


def any_within_days(
    dates: ColumnOrName, anchor: ColumnOrName, min_days: int, max_days: int
) -> Column:
    """Check whether any date in the array is ``within_days`` of the anchor; false if null."""
    return null_as_false(
        F.exists(dates, lambda date: within_days(date, anchor, min_days, max_days))
    )


def first_on_or_after(dates: ColumnOrName, anchor: ColumnOrName) -> Column:
    """Return the earliest date in the array on or after the anchor, or null if there is none."""
    return F.array_min(F.filter(dates, lambda date: date >= as_column(anchor)))


def explode_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Explode an inclusive date or integer range into rows; yields none if ``start > end``."""
    return F.explode(F.when(as_column(start) <= as_column(end), F.sequence(start, end)))
