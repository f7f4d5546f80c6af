"""Date and timestamp expressions that are independent of the session time zone."""

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def is_later_by_hours(timestamp: str, reference: str, hours: int) -> str:
    """Return SQL that checks whether `timestamp` is more than `hours` elapsed hours after `reference`."""
    return f"unix_micros({timestamp}) - unix_micros({reference}) > {hours * _SECONDS_PER_HOUR * 10**6}"
