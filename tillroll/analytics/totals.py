"""Additive measures over cleaned invoice lines, from which all standard reports are derived."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, grouping, when

from tillroll.functions.aggregates import sum_columns
from tillroll.functions.money import to_cents, overflow_amount, combine_amount_parts
from tillroll.storage.files import TemporaryFolder, child
from tillroll.storage.sinks import store
from tillroll.storage.workspace import checkpoint, shared_folder

Grain = tuple[str, ...]

INVOICE_GRAIN = ("invoice_no",)
CUSTOMER_GRAIN = ("country", "customer_id")
PRODUCT_GRAIN = ("stock_code", "description")
MONTH_GRAIN = ("year_month",)
# For lines tagged with their source file, so per-file totals are computed in the same pass.
FILE_GRAIN = ("file", "is_record")

# Ordered by ascending cardinality, so a query uses the smallest aggregate that covers its keys.
ALL_GRAINS = (MONTH_GRAIN, CUSTOMER_GRAIN, PRODUCT_GRAIN, INVOICE_GRAIN)
# Per-line contribution to each count. Units and amounts stay null for groups with no sales.
_COUNT_EXPRS = {
    "row_count": "1",
    "line_count": "int(unit_price is not null)",
    "coded_lines": "int(stock_code is not null)",
    "sale_count": "if(quantity > 0, 1, 0)",
    "return_count": "int(is_return)",
    "units_sold": "if(quantity > 0, quantity, null)",
}
_MEASURES = (*_COUNT_EXPRS, "sales_cents", "sales_excess")


class Totals:
    """Aggregates cleaned lines on demand. Column pruning avoids reading or parsing unused data."""

    def __init__(self, lines: DataFrame):
        self.spark = lines.sparkSession
        count_exprs = (f"{expr} as {name}" for name, expr in _COUNT_EXPRS.items())
        with_counts = lines.selectExpr(
            "*", *count_exprs, "if(quantity > 0, amount, null) as sale"
        )
        amount_parts = {
            "sales_cents": to_cents("sale"),
            "sales_excess": overflow_amount("sale"),
        }
        self._facts = with_counts.withColumns(amount_parts)
        self._sums = sum_columns(*_MEASURES)
        self._sales_total = combine_amount_parts(*map(col, amount_parts))

    def by(self, *keys: str) -> DataFrame:
        """Aggregate the measures and ``sales_total`` by ``keys``, including null keys."""
        return self._measures(keys).withColumn("sales_total", self._sales_total)

    def over_invoices(self) -> DataFrame:
        """Return a single row with the invoice statistics used by the reports."""
        return self.by(*INVOICE_GRAIN).selectExpr(
            "count(*) as invoices",
            "count_if(sale_count > 0) as sale_invoices",
            "count_if(return_count > 0) as return_invoices",
            "min(coded_lines) as min_lines",
            "max(coded_lines) as max_lines",
            *(
                f"sum({name}) as {name}"
                for name in ("coded_lines", "sales_cents", "sales_excess")
            ),
        )

    def _measures(self, keys: Grain) -> DataFrame:
        return self._facts.groupBy(*keys).agg(*self._sums)


class _MaterializedTotals(Totals):
    """Reads precomputed aggregates, falling back to the lines when no grain covers the keys."""

    def __init__(self, lines: DataFrame, grains: Sequence[Grain], folder: str):
        super().__init__(lines)
        self._grains = grains
        grain_index = coalesce(
            *(when(grouping(g[0]) == 0, i) for i, g in enumerate(grains))
        )
        grouped = self._facts.groupingSets(grains, *chain(*grains))
        self._stored = store(
            grouped.agg(*self._sums, grain_index.alias("grain")), folder, "grain"
        )
        # Invoice-level totals are by far the largest, so four reports share a single scan.
        summary = super().over_invoices()
        self._over_invoices = (
            checkpoint(summary) if INVOICE_GRAIN in grains else summary
        )

    def over_invoices(self) -> DataFrame:
        return self._over_invoices

    def _measures(self, keys: Grain) -> DataFrame:
        # Placeholder rows for unpriced lines count only toward the per-file totals.
        row_filter = "true" if keys == FILE_GRAIN else "line_count > 0"
        for grain_index, grain in enumerate(self._grains):
            if set(keys) <= set(grain):
                grain_totals = self._stored.filter(
                    f"grain = {grain_index} and {row_filter}"
                )
                if len(keys) == len(grain):
                    return grain_totals.selectExpr(*keys, *_MEASURES)
                return grain_totals.groupBy(*keys).agg(*self._sums)
        return self._facts.filter(row_filter).groupBy(*keys).agg(*self._sums)


@contextmanager
def shared_totals(
    lines: DataFrame, grains: Sequence[Grain] = ALL_GRAINS
) -> Iterator[Totals]:
    """Yield materialized totals for reuse across reports and delete them when the context exits.

    To avoid caching every line, the input is scanned once, aggregated at all grains together and
    written to the shared folder. Results that must outlive the context have to be written or
    checkpointed inside it.
    """
    with TemporaryFolder(
        lines.sparkSession, shared_folder(lines.sparkSession)
    ) as temp_folder:
        yield _MaterializedTotals(lines, grains, child(temp_folder, "totals"))
