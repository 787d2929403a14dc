"""Aggregate expressions over cleaned lines, with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, struct, when


def is_sale() -> Column:
    """Check whether a line is a sale (positive quantity), regardless of invoice number format."""
    return col("quantity") > 0


def is_return() -> Column:
    """Check whether a line is a return (negative quantity)."""
    return col("quantity") < 0


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def invoice_count(where: Column | None = None) -> Column:
    """Count distinct invoices. All lines with a null invoice number count as one invoice."""
    invoice_key = struct("invoice_no")
    return count_distinct(invoice_key if where is None else when(where, invoice_key))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [expr(f"sum({name}) as {name}") for name in columns]
