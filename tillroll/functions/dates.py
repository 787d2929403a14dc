"""Date arithmetic on timezone-naive timestamps.

These helpers avoid ``date_format``, ``date_trunc`` and ``timestampdiff``, which convert through
the session time zone and shift timestamps that fall into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, lpad


def invoice_day() -> Column:
    """Return the invoice date of a cleaned line."""
    return col("invoice_ts").cast("date")


def month_index(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return _format_year_month(floor(index / 12), index % 12 + 1)


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return _format_year_month(F.year(timestamp), F.month(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(24,6)")).cast("bigint")


def _format_year_month(year: Column, month: Column) -> Column:
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )
