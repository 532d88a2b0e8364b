"""UTC date and time expressions that are independent of the session time zone."""

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def floor_to_multiple(number: str, step: int) -> str:
    """Round ``number`` down to a multiple of ``step``."""
    return f"({number} - pmod({number}, {step}))"


def utc_day_number(timestamp: str) -> str:
    """Convert the timestamp to UTC days since 1970-01-01."""
    return f"({floor_to_multiple(f'unix_micros({timestamp})', DAY_MICROS)} DIV {DAY_MICROS})"


def utc_date(timestamp: str) -> str:
    """Convert the timestamp to a UTC date."""
    return f"date_from_unix_date(int({utc_day_number(timestamp)}))"


def utc_hour(timestamp: str) -> str:
    """Truncate the timestamp to the UTC hour."""
    return f"timestamp_micros({floor_to_multiple(f'unix_micros({timestamp})', HOUR_MICROS)})"


# A chain record is late-arriving if it was loaded more than an hour after its block timestamp.
IS_LATE = f"(unix_micros(loaded_at) - unix_micros(block_timestamp) > {HOUR_MICROS})"
