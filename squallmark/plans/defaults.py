"""Default reporting dates for plans. The dates are fixed so that results are reproducible."""

from datetime import UTC, date, datetime

REPORT_DAY = date(2025, 6, 25)
REPORT_MOMENT = datetime(2025, 6, 25, 12, tzinfo=UTC)
LAST_FEED_DAY = date(2025, 6, 24)

HISTORY_START = date(2025, 4, 9)
PACING_START = date(2025, 5, 1)
CUSTOM_RANGE_START = date(2025, 5, 24)
SECOND_LOAD_FROM = datetime(2025, 6, 1, tzinfo=UTC)
DISPUTED_MOMENT = datetime(2025, 6, 17, 3, 30, tzinfo=UTC)

RANGES_TRAINED_THROUGH = date(2025, 6, 2)
FORECAST_TRAINED_THROUGH = date(2025, 6, 10)
