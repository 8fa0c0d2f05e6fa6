"""Date and time arithmetic on timezone-naive timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session
time zone, which shifts values near DST transitions. These expressions avoid that conversion. They
take column names or SQL expressions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr


def midnight(day: date, days_back: int = 0) -> datetime:
    """Return the start of the day ``days_back`` days before ``day``."""
    return datetime.combine(day - timedelta(days=days_back), time.min)


def first_of_month(day: date, months_back: int = 0) -> datetime:
    """Return the start of the calendar month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return datetime(year, month + 1, 1)


def to_year_month(day: date) -> int:
    """Return the year and month of ``day`` as a yyyymm integer."""
    return day.year * 100 + day.month


def timestamp_literal(timestamp: datetime) -> str:
    """Return a TIMESTAMP_NTZ SQL literal. ``lit`` would interpret the value in the system time zone."""
    return f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'"


def settlement_month(timestamp: str) -> dict[str, Column]:
    """Return the settlement year and month columns for an order placed at ``timestamp``."""
    return {
        "settlement_year": F.year(timestamp),
        "settlement_month": F.month(timestamp),
    }


def month_start(timestamp: str, months_back: int = 0) -> Column:
    """Return the first day of the month ``months_back`` months before ``timestamp``."""
    return expr(f"add_months(trunc(date({timestamp}), 'MM'), {-months_back})")


def day_start(timestamp: str, days_back: int = 0) -> Column:
    """Return the start of the day ``days_back`` days before ``timestamp``."""
    return expr(f"CAST(date_sub(date({timestamp}), {days_back}) AS timestamp_ntz)")


def hour_start(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return expr(
        f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def format_year_month(timestamp: str) -> Column:
    """Format ``timestamp`` as 'YYYY-MM'."""
    return expr(f"substring_index(string(date({timestamp})), '-', 2)")


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return expr(f"bigint(CAST({end} - {start} AS decimal(19,6)) * 1000000)")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return expr(f"bigint({end} - {start})")


def format_seconds(timestamp: str) -> Column:
    """Format as 'yyyy-MM-dd HH:mm:ss' for the feed's range bounds, truncating fractional seconds."""
    return expr(f"split_part(string({timestamp}), '.', 1)")


def format_micros(timestamp: str) -> Column:
    """Format as 'yyyy-MM-dd HH:mm:ss.SSSSSS', the storage format for cursors."""
    fraction = expr(
        f"concat('.', rpad(split_part(string({timestamp}), '.', 2), 6, '0'))"
    )
    return concat(format_seconds(timestamp), fraction)
