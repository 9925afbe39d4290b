"""UTC date and hour bucketing that is independent of the session time zone."""

from geomerge.functions.sql import Sql


def utc_day(timestamp: Sql) -> Sql:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: Sql) -> Sql:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"
