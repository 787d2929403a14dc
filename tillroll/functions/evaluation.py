"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, even if downstream steps filter on it.

    Predicate pushdown moves a filter below a projection by inlining the column's expression.
    Spark doesn't do this for generator output, but still pushes down filters on other columns.
    Use this as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(expr))
