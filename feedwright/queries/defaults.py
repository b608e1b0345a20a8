"""Default dates and report options for the predefined queries."""

from datetime import UTC, date, datetime, timedelta

from feedwright.operators.reports import ReportOptions

FIRST_DAY = date(2024, 1, 1)
RUN_DAY = date(2024, 3, 1)
LAST_FULL_DAY = RUN_DAY - timedelta(days=1)
RUN_TIME = datetime(2024, 3, 1, 2, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
RESTORE_POINT = datetime(2024, 2, 15, tzinfo=UTC)
PREDICTION_CUTOFF = datetime(2024, 2, 23, tzinfo=UTC)
PREDICTION_HORIZON = timedelta(days=7)

REPORT_OPTIONS = ReportOptions(series_id="ZQS00000417")
SHAPE_YEARS = (2015, 2022)
