"""Parse raw invoice lines into typed columns and provide common row filters."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from tillroll.errors import NoUsableLinesError
from tillroll.functions.aggregates import is_return, is_sale
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.money import line_amount
from tillroll.functions.parsing import is_number, parse_bigint, parse_int, to_year_first
from tillroll.schema import CLEAN_COLUMNS, RAW_COLUMNS
from tillroll.sources.tables import require_columns

_COSTLY_TO_PARSE = ("invoice_ts", "customer_id")


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the eight raw string columns and derive the amount, month and return flag.

    A line is dropped only if its price cannot be parsed; any other unparseable field becomes
    null. Text values are unchanged and duplicates are retained. Extra columns are dropped unless
    listed in ``keep``. ``amount`` is in whole cents; aggregate it with ``functions.money``.
    """
    require_columns(raw, [*keep, *RAW_COLUMNS])
    return _cast_columns(raw.filter(is_number(col("unit_price"))), keep)


def clean_or_nullify(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like :func:`clean`, but null out lines with an invalid price so they can still be counted."""
    flagged = raw.withColumn("_priced", evaluate_once(is_number(col("unit_price"))))
    nullify_exprs = (f"if(_priced, {name}, null) as {name}" for name in RAW_COLUMNS)
    return _cast_columns(flagged.selectExpr(*keep, *nullify_exprs), keep)


def filter_unpriced(raw: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`clean` drops for a missing or unparseable price."""
    return raw.filter(~coalesce(is_number(col("unit_price")), lit(False)))


def require_lines(lines: DataFrame) -> None:
    """Raise ``NoUsableLinesError`` if no lines remain after cleaning."""
    if lines.isEmpty():
        raise NoUsableLinesError("No line with a readable price is left after cleaning")


def filter_not_null(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the lines where all ``columns`` are non-null."""
    for name in columns:
        if name in _COSTLY_TO_PARSE:
            lines = lines.withColumn(name, evaluate_once(col(name)))
        lines = lines.filter(col(name).isNotNull())
    return lines


def filter_sales(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Return the lines with a positive quantity and no nulls in ``required_cols``."""
    return filter_not_null(lines.filter(is_sale()), *required_cols)


def _cast_columns(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    for step in _cast_steps():
        raw = raw.withColumns(step)
    return raw.selectExpr(*keep, *CLEAN_COLUMNS)


@cache
def _cast_steps() -> tuple[dict[str, Column], ...]:
    """Return the column expressions for :func:`clean`; each step depends on the previous one."""
    month = when(col("invoice_ts").isNotNull(), substring("invoice_date", 1, 7))
    return (
        {
            "quantity": parse_int(col("quantity")),
            "invoice_date": to_year_first(col("invoice_date")),
            "unit_price": col("unit_price").try_cast("double"),
            "customer_id": parse_bigint(col("customer_id")),
        },
        {
            "invoice_ts": col("invoice_date").try_cast("timestamp_ntz"),
            "amount": line_amount(col("quantity"), col("unit_price")),
            "is_return": coalesce(is_return(), lit(False)),
        },
        {"year_month": month},
    )
