"""Live jobs that follow what single customers do over time.

Spark's session windows and stream-to-stream joins give one customer's rows to one task, and need
a watermark that would drop late lines. These jobs store condensed activity by day instead, and
read and work out again only the days that a batch can have changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    window,
)

from tillroll.analytics.returns import PURCHASE_KEYS
from tillroll.functions.aggregates import invoice_count, is_return, is_sale, sum_columns
from tillroll.functions.dates import invoice_day
from tillroll.functions.money import amount_sums, amount_sum_or_zero
from tillroll.operators.cleaning import clean, filter_not_null
from tillroll.operators.joins import Lookup, join_lookup, spread
from tillroll.operators.ordering import with_running_aggregates
from tillroll.storage.workspace import checkpoint
from tillroll.streaming.job import StreamingJob, deduplicate_messages


class CustomerSessions(StreamingJob):
    """A customer's lines grouped into sessions, which a pause of more than ``gap`` ends.

    A session is stored under every day that it covers, so any line near it finds it.
    """

    partition_by = "day"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.activity = self.side_table("activity", "day")

    def changes(self, stream: DataFrame) -> DataFrame:
        lines = filter_not_null(
            clean(stream, keep=["line_id"]), "customer_id", "invoice_ts"
        )
        return deduplicate_messages(
            lines, "customer_id", "invoice_no", "invoice_ts", "amount"
        )

    def apply(self, changes: DataFrame, batch: int | str) -> None:
        arrived = checkpoint(self._condense(changes))
        self.activity.append(_repartition_by_day(arrived), batch)
        if not self.table.exists():
            self.table.replace(_repartition_by_day(self._sessions(arrived)), batch)
            return

        scope = self._scope(arrived)
        days = self.table.partitions_of(scope.rows)
        within = (
            "exists(spans, span -> first_ts between span.first_ts and span.last_ts)"
        )
        in_scope = expr(f"(whole_day or {within}) is true")
        rebuilt = self._sessions(scope.join(self.activity.read(days)).filter(in_scope))
        kept = scope.join(self.table.read(days), "left").filter(~in_scope)
        self.table.replace(rebuilt.union(kept.select(*rebuilt.columns)), batch, days)

    def read(self) -> DataFrame:
        return self.table.read().filter("day = date(first_ts)").drop("day")

    def _scope(self, arrived: DataFrame) -> Lookup:
        """What to work out again, per customer and day.

        That is the ``whole_day`` within a gap of a new line, and on other days the ``spans`` of
        the sessions that reach into such a day.
        """
        key = ["customer_id", "day"]
        span = [col("first_ts"), col("last_ts")]
        near = arrived.select(
            "customer_id", _explode_days(span[0] - self.gap, span[1] + self.gap)
        )
        touched = Lookup(near.distinct(), key)
        met = touched.join(
            self.table.read(self.table.partitions_of(touched.rows)), "left_semi"
        )
        reopened = (
            met.select("customer_id", *span)
            .distinct()
            .select("*", _explode_days(*span))
        )
        days = touched.rows.unionByName(reopened, allowMissingColumns=True).groupBy(
            *key
        )
        whole_day = bool_or(isnull("first_ts")).alias("whole_day")
        return Lookup(
            days.agg(whole_day, collect_list(struct(*span)).alias("spans")), key
        )

    def _condense(self, lines: DataFrame) -> DataFrame:
        """One row per customer, invoice and slot. A slot is one gap long, so no session cuts it."""
        slot = window("invoice_ts", f"{int(self.gap.total_seconds())} seconds")["start"]
        return (
            lines.withColumn("slot", slot)
            .groupBy("customer_id", invoice_day().alias("day"), "slot", "invoice_no")
            .agg(
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
                count("*").alias("line_count"),
                amount_sum_or_zero("amount").alias("net_total"),
            )
        )

    def _sessions(self, activity: DataFrame) -> DataFrame:
        """Chain slots into sessions. The window sees one row per slot, however busy that was."""
        span = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
        in_order = Window.partitionBy("customer_id").orderBy("slot")
        pause = col("first_ts") - lag("last_ts").over(in_order)
        slots = (
            activity.groupBy("customer_id", "slot")
            .agg(*span)
            .withColumn("after_break", pause > self.gap)
            .select(
                "customer_id",
                "slot",
                count_if("after_break").over(in_order).alias("visit"),
            )
        )
        invoices = invoice_count().alias("invoices")
        return (
            activity.join(slots, ["customer_id", "slot"])
            .groupBy("customer_id", "visit")
            .agg(*span, *sum_columns("line_count"), invoices, *amount_sums("net_total"))
            .drop("visit")
            .select("*", _explode_days(col("first_ts"), col("last_ts")))
        )


class QuickReturns(StreamingJob):
    """The returns that come within ``within`` of the same customer buying the same product."""

    partition_by = "day"

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=168)
    ):
        super().__init__(spark, folder)
        self.within = within
        self.events = self.side_table("events", "day")

    def changes(self, stream: DataFrame) -> DataFrame:
        traded = clean(stream, keep=["line_id"]).filter(col("quantity") != 0)
        moment = [*PURCHASE_KEYS, "invoice_ts"]
        messages = deduplicate_messages(
            filter_not_null(traded, *moment), *moment, "quantity"
        )
        return messages.withColumn("day", invoice_day())

    def apply(self, changes: DataFrame, batch: int | str) -> None:
        self.events.append(changes, batch)
        returns = changes.filter(is_return())
        sold = changes.filter(is_sale())
        if self.table.exists():
            # A new sale matters to the returns of one span after it, and a return looks one back.
            time = col("invoice_ts")
            after = sold.select(
                *PURCHASE_KEYS, _explode_days(time, time + self.within)
            ).distinct()
            reached = Lookup(after, [*PURCHASE_KEYS, "day"])
            earlier = reached.join(
                self._events_on(reached.rows).filter(is_return()), "left_semi"
            )
            returns = checkpoint(returns.unionByName(earlier).distinct())
            sold = self._events_on(
                returns.select(_explode_days(time - self.within, time))
            ).filter(is_sale())
        self.table.upsert(self._flag(returns, sold), batch, ["line_id"])

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _events_on(self, days: DataFrame) -> DataFrame:
        return self.events.read(self.events.partitions_of(days))

    def _flag(self, returns: DataFrame, sold: DataFrame) -> DataFrame:
        """Count a return's sales as the rise of a running count over its span, pairing nothing."""
        returned = returns.select(*PURCHASE_KEYS).distinct()
        moments = (
            join_lookup(sold, returned, PURCHASE_KEYS, "left_semi")
            .groupBy(
                *PURCHASE_KEYS, col("invoice_ts").alias("at"), lit(0).alias("side")
            )
            .agg(count("*").alias("sales"), F.max("invoice_ts").alias("sale_ts"))
        )
        # Each return reads the count just before its span opens and just after it closes.
        readings = returns.withColumn(
            "opens", col("invoice_ts") - self.within
        ).selectExpr(
            *PURCHASE_KEYS,
            "line_id",
            "-cast(quantity as bigint) as returned_units",
            "stack(2, opens, -1, invoice_ts, 1) as (at, side)",
        )
        timeline = moments.unionByName(readings, allowMissingColumns=True)
        order = ["at", "side", "line_id"]
        return checkpoint(
            with_running_aggregates(
                timeline, PURCHASE_KEYS, order, sums=["sales"], maxima=["sale_ts"]
            )
            .filter(col("line_id").isNotNull())
            .groupBy("line_id", *PURCHASE_KEYS)
            .agg(
                F.max("at").alias("return_ts"),
                F.max("returned_units").alias("returned_units"),
                (F.max("sales_so_far") - F.min("sales_so_far")).alias("matching_sales"),
                F.max("sale_ts_so_far").alias("last_sale_ts"),
            )
            .filter(col("matching_sales") > 0)
            .withColumn("day", col("return_ts").cast("date"))
        )


def _repartition_by_day(rows: DataFrame) -> DataFrame:
    """Lay out a batch's activity or sessions so that a quiet day gets one file, a busy one several.

    A stateful stream runs without adaptive execution, so Spark ignores the table's own rebalance,
    and every task would write a file for every day.
    """
    return spread(rows, "day", "customer_id", "first_ts", in_ranges=True)


def _explode_days(first: Column, last: Column) -> Column:
    """One row for each ``day`` from one time to another."""
    return explode(sequence(first.cast("date"), last.cast("date"))).alias("day")
