"""Exact money arithmetic.

An amount is a double that represents a whole number of cents. Amounts are summed as decimal cents
rather than doubles, so sums don't depend on partition order and ties in rankings are exact.
Amounts too large for a decimal are tracked in a separate floating-point *overflow* measure, so
none are dropped.
"""

import sys

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, try_mod, when

# Below this limit, the floating-point error from scaling by 100 is well under half a cent.
_SAFE_SCALING_LIMIT = 1e11
# Spark adds ten digits of precision to a decimal sum, leaving 28 digits for an amount in cents.
_DECIMAL_LIMIT = 1e26


def round_to_cents(value: Column) -> Column:
    """Round a double's shortest decimal representation to cents, with ties away from zero."""
    # Spark rounds via a string conversion, which is slow and only needed near half a cent.
    nearest_cents = rint(value * 100)
    use_fast_path = (F.abs(value) < _SAFE_SCALING_LIMIT) & (
        F.abs(value * 100 - nearest_cents) < 0.49
    )
    return when(use_fast_path, nearest_cents / 100 + 0.0).otherwise(F.round(value, 2))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price and apply :func:`round_to_cents`."""
    return round_to_cents(quantity * unit_price)


def to_cents(amount_col: str) -> Column:
    """Convert amounts to exact decimal cents, or 0 for those handled by :func:`overflow_amount`."""
    return expr(
        f"""case when abs({amount_col}) < {_SAFE_SCALING_LIMIT}D then bigint(rint({amount_col} * 100))
            when abs({amount_col}) < {_DECIMAL_LIMIT}D
                then cast(cast({amount_col} as decimal(28, 2)) * 100 as decimal(28))
            when {amount_col} is not null then 0 end"""
    )


def overflow_amount(amount_col: str) -> Column:
    """Return the amount if it is too large for :func:`to_cents`, otherwise null."""
    return expr(f"if(abs({amount_col}) < {_DECIMAL_LIMIT}D, null, {amount_col})")


def combine_amount_parts(total_cents: Column, total_overflow: Column) -> Column:
    """Combine the sums of :func:`to_cents` and :func:`overflow_amount` into one amount."""
    return (total_cents * expr("0.01BD")).cast("double") + coalesce(
        total_overflow, lit(0.0)
    )


def amount_sum(
    amount_col: str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum amounts exactly, per group or ``over`` a window; null if there are none."""
    parts = to_cents(amount_col), overflow_amount(amount_col)
    sums = (F.sum(part if where is None else when(where, part)) for part in parts)
    return combine_amount_parts(
        *(part if over is None else part.over(over) for part in sums)
    )


def amount_sum_or_zero(amount_col: str, where: Column | None = None) -> Column:
    """Return :func:`amount_sum`, or 0 if there are no amounts to sum."""
    return coalesce(amount_sum(amount_col, where), lit(0.0))


def amount_sums(*amount_cols: str) -> list[Column]:
    """Return one :func:`amount_sum` per column, aliased to the column's name."""
    return [amount_sum(name).alias(name) for name in amount_cols]


def clamp_to_finite(amount: Column) -> Column:
    """Cap an amount at the largest finite double, for use as a model input."""
    return when(amount > sys.float_info.max, sys.float_info.max).otherwise(amount)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null when the denominator is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to two decimals, with ties away from zero; null when the count is 0.

    Subtracting the remainder first makes the division exact and avoids double rounding.
    """
    numerator = F.abs(total).cast("decimal(38,2)") * 200 + count
    magnitude = try_divide(numerator - try_mod(numerator, count * 2), count * 200)
    return when(total < 0, -magnitude).otherwise(magnitude).cast("decimal(38,2)")


def format_doubles(df: DataFrame) -> DataFrame:
    """Format double columns as human-readable strings, such as ``12500000.00``."""
    return df.selectExpr(
        *(
            (
                f"coalesce(string(try_cast({name} as decimal(38, 2))), string({name})) as {name}"
                if dtype == "double"
                else name
            )
            for name, dtype in df.dtypes
        )
    )
