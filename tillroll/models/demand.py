"""Forecast weekly demand per product.

Weekly unit sales are too noisy to extrapolate, because one wholesale line can exceed a month of
sales. The forecast multiplies three more stable factors instead: the total line count across all
products, the product's recent share of those lines, and its average units per line.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    datediff,
    floor,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
)

from tillroll.functions.aggregates import sum_columns, total
from tillroll.functions.dates import invoice_day
from tillroll.operators.cleaning import filter_sales
from tillroll.storage.workspace import checkpoint

_YEAR_WEEKS = 52
_LEVEL_WEEKS = 4
_HALF_LIFE_WEEKS = 2
# Pseudo-counts that shrink the seasonal index toward 1 and units per line toward the global mean.
_SEASON_PRIOR_LINES = 100
_SIZE_PRIOR_LINES = 50
# Stronger damping would reduce the error slightly, but bias totals too low for inventory planning.
_DAMPING_CHOICES = (1.0, 0.9, 0.8, 0.7)


def forecast(lines: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual units per known product for ``weeks`` weeks from ``cutoff``.

    ``cutoff`` must be a Monday. Median weekly demand is below the mean, especially for slow-moving
    products, so the forecast is damped. The factor for each sales velocity bucket is fitted on a
    backtest over the last weeks before the cutoff.
    """
    if cutoff.weekday() != 0:
        raise ValueError(f"The cutoff must be a Monday, and {cutoff} is not")
    week = floor(datediff(invoice_day(), lit(cutoff)) / 7).cast("int")
    weekly_sales = checkpoint(
        filter_sales(lines, "stock_code", "invoice_ts")
        .groupBy("stock_code", week.alias("week"))
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    past_weeks = (
        weekly_sales.filter("week < 0")
        .groupBy("week")
        .agg(*sum_columns("lines", "units"))
        .collect()
    )
    lines_by_week = {row.week: row.lines for row in sorted(past_weeks)}
    units_per_line = sum(row.units for row in past_weeks) / max(
        1, sum(lines_by_week.values())
    )

    backtest = _allocate_forecast(
        weekly_sales,
        lines_by_week,
        units_per_line,
        {w: lines_by_week.get(w, 0) for w in range(-weeks, 0)},
    )
    forecasts = _allocate_forecast(
        weekly_sales,
        lines_by_week,
        units_per_line,
        {w: _forecast_total_lines(lines_by_week, w) for w in range(weeks)},
    )
    return forecasts.select(
        "stock_code",
        date_add(lit(cutoff), col("week") * 7).alias("week_start"),
        "actual_units",
        (col("mean_units") * _fit_damping(backtest)).alias("forecast_units"),
        "last_week_units",
    )


def quality(forecasts: DataFrame) -> dict:
    """Compute absolute error against a naive last-week baseline, and forecast and actual totals."""
    metrics = forecasts.selectExpr(
        "sum(abs(forecast_units - actual_units)) as absolute_error",
        "sum(abs(last_week_units - actual_units)) as baseline_absolute_error",
        "sum(forecast_units) as forecast_total",
        "sum(actual_units) as actual_total",
    )
    return metrics.first().asDict()


def _forecast_total_lines(lines_by_week: dict[int, int], week: int) -> float:
    """Forecast a week's total line count as the recent average times last year's seasonal index."""

    def moving_average(end: int) -> float:
        return (
            sum(lines_by_week.get(w, 0) for w in range(end - _LEVEL_WEEKS, end))
            / _LEVEL_WEEKS
        )

    if min(lines_by_week, default=0) > -_YEAR_WEEKS - _LEVEL_WEEKS:
        return moving_average(0)
    last_year_lines = lines_by_week.get(week % _YEAR_WEEKS - _YEAR_WEEKS, 0)
    return (
        moving_average(0)
        * (last_year_lines + _SEASON_PRIOR_LINES)
        / (moving_average(-_YEAR_WEEKS) + _SEASON_PRIOR_LINES)
    )


def _allocate_forecast(
    weekly_sales: DataFrame,
    lines_by_week: dict[int, int],
    units_per_line: float,
    target_lines: dict[int, float],
) -> DataFrame:
    """Allocate each target week's lines to products, using only data before the first target."""
    origin, week = min(target_lines), col("week")
    in_history = week < origin
    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    weighted_total = (
        sum(n * decay ** (origin - w) for w, n in lines_by_week.items() if w < origin)
        or 1.0
    )
    weighted_lines = total(col("lines") * F.pow(decay, origin - week), in_history)
    smoothed_units = total("units", in_history) + _SIZE_PRIOR_LINES * units_per_line
    outcomes = (
        struct(
            lit(target_week).alias("week"),
            lit(float(line_count)).alias("all_lines"),
            total("units", week == target_week).alias("actual_units"),
        )
        for target_week, line_count in target_lines.items()
    )
    mean_lines = col("share") * col("all_lines")
    return (
        weekly_sales.groupBy("stock_code")
        .agg(
            bool_or(in_history).alias("sold_before"),
            (weighted_lines / weighted_total).alias("share"),
            (smoothed_units / (total("lines", in_history) + _SIZE_PRIOR_LINES)).alias(
                "line_size"
            ),
            total("units", week == origin - 1).alias("last_week_units"),
            array(*outcomes).alias("outcomes"),
        )
        .filter("sold_before")
        .select("*", inline("outcomes"))
        .withColumns(
            {
                "mean_units": mean_lines * col("line_size"),
                "speed": least(floor(log2(mean_lines + 1)), lit(5)),
            }
        )
    )


def _fit_damping(backtest: DataFrame) -> Column:
    """Return the damping factor that minimises absolute error in each ``speed`` bucket."""
    predicted = col("mean_units")
    actual = col("actual_units")
    error_exprs = (
        F.sum(F.abs(predicted * factor - actual)) for factor in _DAMPING_CHOICES
    )
    damping = lit(1.0)
    for speed, *errors in backtest.groupBy("speed").agg(*error_exprs).collect():
        rounded_errors = [round(error, 6) for error in errors]
        best_factor = _DAMPING_CHOICES[rounded_errors.index(min(rounded_errors))]
        damping = when(col("speed") == speed, best_factor).otherwise(damping)
    return damping
