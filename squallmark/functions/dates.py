"""Date arithmetic that is independent of the session time zone."""

import calendar
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone that defines day boundaries for weather data and channel metrics.
BUSINESS_ZONE = "Asia/Kolkata"


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def business_today() -> date:
    """Return the current date in the business time zone."""
    return datetime.now(ZoneInfo(BUSINESS_ZONE)).date()


def days_before(day: date | None, days: int) -> date:
    """Subtract ``days`` from ``day``, or from the current UTC date if ``day`` is None."""
    return (day or today()) - timedelta(days)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def business_date(timestamp: Column | str, time_zone: str = BUSINESS_ZONE) -> Column:
    """Return the date of a timestamp in the business time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def week_start(day: Column | str, first_weekday: int = calendar.SUNDAY) -> Column:
    """Return the first day of the week containing ``day``. Weekdays start at Monday = 0."""
    return F.date_sub(day, F.pmod(F.weekday(day) - int(first_weekday), F.lit(7)))
