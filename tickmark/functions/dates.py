"""Column expressions for dates and years, which the ledger stores as unvalidated strings."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_HOUR = 3_600_000_000
_MICROSECONDS_PER_DAY = 24 * _MICROSECONDS_PER_HOUR


def parse_date(col_name: str) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if it is malformed or not a valid date."""
    column = F.col(col_name)
    return F.when(column.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), column).try_cast(
        "date"
    )


def parse_month(col_name: str) -> Column:
    """Return the YYYY-MM prefix of a date string, or null if the date is invalid."""
    return F.when(parse_date(col_name).isNotNull(), F.substring(col_name, 1, 7))


def parse_year(col_name: str) -> Column:
    """Parse exactly four ASCII digits as an integer year, returning null for anything else."""
    column = F.col(col_name)
    return F.when(column.rlike(r"\A[0-9]{4}\z"), column).cast("int")


def year_text(number: Column) -> Column:
    """Format a number as a fiscal year, zero-padded to four digits and never truncated."""
    digits = number.cast("string")
    return F.when(number < 1000, F.lpad(digits, 4, "0")).otherwise(digits)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = (
        _start_of_period(timestamp_col, _MICROSECONDS_PER_DAY) / _MICROSECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_micros(_start_of_period(timestamp_col, _MICROSECONDS_PER_HOUR))


def is_within(start_col: str, end_col: str, duration: timedelta) -> Column:
    """Return whether at most `duration` elapses from start to end, unaffected by daylight saving."""
    return F.unix_micros(end_col) - F.unix_micros(start_col) <= duration // timedelta(
        microseconds=1
    )


def _start_of_period(timestamp_col: str, period_micros: int) -> Column:
    return F.unix_micros(timestamp_col) - F.pmod(
        F.unix_micros(timestamp_col), period_micros
    )
