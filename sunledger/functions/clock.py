"""Calendar keys and 15-minute slot arithmetic in wall-clock time.

Timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided
because they convert through the session time zone and shift timestamps in the spring DST gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    element_at,
    expr,
    hour,
    lit,
    minute,
    substring,
    trunc,
    when,
    window,
)

from sunledger.conventions import SEASONS, SLOT_MINUTES, SLOTS_PER_HOUR, Seasons
from sunledger.functions import ColumnOrName, to_column
from sunledger.functions.numbers import integer_divide

# Slot 0 starts here, so real timestamps never have a negative slot number.
_GRID_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SLOT_INTERVAL = f"INTERVAL {SLOT_MINUTES} MINUTES"


def day_of(ts: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return to_column(ts).cast("date")


def month_of(ts: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(ts), "MM")


def month_label(ts: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring(day_of(ts).cast("string"), 1, 7)


def year_label(ts: ColumnOrName) -> Column:
    """Format the year as ``yyyy``."""
    return substring(day_of(ts).cast("string"), 1, 4)


def season_of(ts: ColumnOrName, seasons: Seasons = SEASONS) -> Column:
    """Return the season name for a timestamp or date."""
    season_by_month = {
        month: season for season, months in seasons.items() for month in months
    }
    return element_at(
        lit([season_by_month.get(month) for month in range(1, 13)]), F.month(ts)
    )


def slot_of_day(ts: ColumnOrName) -> Column:
    """Return the index of the timestamp's 15-minute slot within its day, from 0 to 95."""
    return (hour(ts) * SLOTS_PER_HOUR + integer_divide(minute(ts), SLOT_MINUTES)).cast(
        "int"
    )


def floor_timestamp(ts: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide a day evenly.

    Null maps to the grid origin. ``F.window`` uses integer arithmetic, which is cheaper than
    subtracting an interval from a timestamp.
    """
    return window(coalesce(ts, expr(_GRID_ORIGIN)), f"{minutes} minutes")["start"]


def slots(count: Column | int) -> Column:
    """Return the duration of ``count`` slots as an interval."""
    return expr(_SLOT_INTERVAL) * count


def count_slots_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 15-minute slots from ``start`` to ``end``, inclusive."""
    return integer_divide(to_column(end) - to_column(start), expr(_SLOT_INTERVAL)) + 1


def slot_number(ts: ColumnOrName) -> Column:
    """Return the index of the timestamp's 15-minute slot, counted from the grid origin."""
    return integer_divide(to_column(ts) - expr(_GRID_ORIGIN), expr(_SLOT_INTERVAL))


def slot_offset(ts: ColumnOrName) -> Column:
    """Return the interval between a timestamp and the start of its slot."""
    return to_column(ts) - expr(_GRID_ORIGIN) - slots(slot_number(ts))


def slot_start(slot_index: ColumnOrName) -> Column:
    """Return the start timestamp of a slot, given its index from :func:`slot_number`."""
    return expr(_GRID_ORIGIN) + slots(to_column(slot_index))


def try_build_timestamp(
    year: Column, month: Column, day: Column, time: Column
) -> Column:
    """Build a timestamp from date parts and an ``h:m`` or ``h:m:s`` time, or null if invalid."""
    ts_string = concat(year, lit("-"), month, lit("-"), day, lit(" "), time)
    return when(year != "0000", ts_string.try_cast("timestamp_ntz"))
