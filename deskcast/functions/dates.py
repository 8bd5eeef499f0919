"""Date and time helpers. The current time is always passed as ``as_of``, not read from a clock."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(day) >= 5


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour, regardless of the session time zone."""
    parts = (extract(timestamp_col) for extract in (F.year, F.month, F.day, F.hour))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def days_in_month(day: Column | str, leap_aware: bool = False) -> Column:
    """Return the days in the month. Planning counts February as 28 days unless ``leap_aware``."""
    num_days = F.dayofmonth(F.last_day(day))
    return num_days if leap_aware else F.when(F.month(day) == 2, 28).otherwise(num_days)


def week_start(day: Column | str) -> Column:
    """Return the Saturday on which the staffing week starts."""
    return F.date_sub(day, (F.weekday(day) + 2) % 7)


def week_number(day: Column | str) -> Column:
    """Return the staffing week number, defined as the ISO week of its Monday."""
    return F.weekofyear(F.date_add(day, 2))


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_in_lookback_window(timestamp: Column, as_of: datetime, days: int) -> Column:
    """Return true if ``timestamp`` is within the ``days`` full days before the ``as_of`` date."""
    midnight = datetime.combine(as_of.date(), time.min)
    return (timestamp >= timestamp_ntz_lit(midnight - timedelta(days=days))) & (
        timestamp < timestamp_ntz_lit(midnight)
    )


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    years, month = divmod(day.month - 1 + month_offset, 12)
    return date(day.year + years, month + 1, 1)


def lookback_start_date(as_of: datetime, days: int) -> date:
    """Return the earliest date that starts at most ``days * 24`` hours before ``as_of``."""
    cutoff = as_of - timedelta(days=days)
    return (
        cutoff.date()
        if cutoff.time() == time.min
        else cutoff.date() + timedelta(days=1)
    )


def hour_boundary_cutoff(as_of: datetime, more_than: int) -> datetime:
    """Return the exclusive cutoff for times over ``more_than`` hour boundaries before ``as_of``.

    10:59 to 12:00 crosses two boundaries, while 11:00 to 12:00 crosses one. Filtering on the cutoff
    is equivalent to counting boundaries per row, and allows predicate pushdown.
    """
    return as_of.replace(minute=0, second=0, microsecond=0) - timedelta(hours=more_than)


@dataclass(frozen=True)
class ForecastHorizon:
    """The calendar months covered by a forecast, starting ``lead_months`` after ``as_of``.

    ``leap_aware`` controls whether the models treat February as 29 days in leap years.
    """

    as_of: datetime
    lead_months: int = 2
    months: int = 3
    leap_aware: bool = False

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError("A horizon covers at least one month.")

    @property
    def month_starts(self) -> list[date]:
        """The first day of each month in the horizon."""
        return [self._month_start(offset) for offset in range(self.months)]

    def days(self) -> Column:
        """Return an array column of all dates in the horizon."""
        last_day = self._month_start(self.months) - timedelta(days=1)
        return F.sequence(F.lit(self._month_start(0)), F.lit(last_day))

    def _month_start(self, offset: int) -> date:
        return first_of_month(self.as_of, self.lead_months + offset)
