"""UTC date and week expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    day = utc_day(timestamp_col)
    return date_sub(day, weekday(day))
