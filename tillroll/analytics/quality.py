"""Data quality checks that detect issues in invoice lines and measure their impact on reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    percentile,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    translate,
    trim,
    weekday,
    when,
    xxhash64,
)

from tillroll.functions.aggregates import invoice_count, is_sale, total
from tillroll.functions.dates import invoice_day, seconds_between
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.money import amount_sum_or_zero, line_amount, round_to_cents
from tillroll.functions.parsing import (
    PARSERS,
    parse_int,
    parse_iso_time,
    parse_number,
    parse_time,
)
from tillroll.functions.text import ascii_upper
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.joins import Lookup, join_lookup, spread
from tillroll.operators.ordering import with_running_aggregates, fill_calendar
from tillroll.schema import RAW_COLUMNS
from tillroll.storage.workspace import checkpoint

# Error code for an unparseable value in each column, in reporting order.
_ERROR_CODES = {
    "unit_price": "bad_price",
    "quantity": "bad_quantity",
    "invoice_date": "bad_date",
    "customer_id": "bad_customer",
}
_HOUR, _DAY = 3_600, 86_400


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute row, null, unparseable and distinct counts and the maximum length per raw column.

    Values are grouped first so that each distinct value is parsed only once.
    """
    name, value = col("column_name"), col("value")
    counts = (
        raw.unpivot([], RAW_COLUMNS, "column_name", "value")
        .groupBy(name, value)
        .count()
    )
    # Add a zero-count row per column so all eight appear even when the input is empty.
    zero_counts = raw.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(RAW_COLUMNS)), lit(None), lit(0)
    )
    is_unparseable = coalesce(
        *(when(name == column, _is_unparseable(column, value)) for column in PARSERS)
    )
    return (
        counts.union(zero_counts)
        .groupBy(name)
        .agg(
            total("count").alias("row_count"),
            total("count", value.isNull()).alias("null_count"),
            total("count", is_unparseable).alias("unreadable_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_invalid_lines(raw: DataFrame) -> DataFrame:
    """Find raw lines that cleaning drops or partially nulls, listing error codes in ``faults``."""
    errors = concat_ws(
        ",",
        when(col("unit_price").isNull(), "no_price"),
        *(
            when(_is_unparseable(name, col(name)), code)
            for name, code in _ERROR_CODES.items()
        ),
    )
    invalid = raw.select(*RAW_COLUMNS, evaluate_once(errors).alias("faults")).filter(
        col("faults") != ""
    )
    return invalid.withColumn("dropped", col("faults").contains("_price"))


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Find duplicate raw lines and the excess amount added by their extra copies."""
    amount = line_amount(parse_int(col("quantity")), parse_number(col("unit_price")))
    # Shuffle full rows only when their hash repeats, then compare all columns to rule out collisions.
    hashed = raw.select(*RAW_COLUMNS, xxhash64(*RAW_COLUMNS).alias("digest"))
    duplicate_hashes = checkpoint(
        _count_duplicates(hashed.select("digest"), raw.count())
    )
    hash_lookup = Lookup(duplicate_hashes.select("digest"), ["digest"], stored=True)
    candidates = hash_lookup.join_sparse(hashed, "left_semi").select(*RAW_COLUMNS)
    duplicates = _count_duplicates(
        candidates, duplicate_hashes.agg(total("copies")).first()[0]
    )
    excess_amount = round_to_cents((col("copies") - 1) * col("amount"))
    return (
        duplicates.withColumn("amount", amount)
        .withColumn("excess_amount", excess_amount)
        .drop("amount")
    )


def _count_duplicates(df: DataFrame, row_count: int) -> DataFrame:
    """Count the ``copies`` of each duplicated row, using ``row_count`` to bound partition sizes.

    A plain ``groupBy`` would hold every distinct row of an input split in memory. Instead, rows are
    repartitioned and first counted per source split, which avoids skew from heavily duplicated rows.
    """
    keys = df.columns
    salted = spread(
        df.withColumn("split", spark_partition_id()), *keys, "split", size=row_count
    )
    partial_counts = salted.groupBy(*keys, "split").count().drop("split")
    counts = (
        spread(partial_counts, *keys, size=row_count)
        .groupBy(*keys)
        .agg(total("count").alias("copies"))
    )
    return counts.filter("copies > 1")


def find_inconsistent_invoices(lines: DataFrame) -> DataFrame:
    """Find invoices with more than one distinct customer, country or timestamp."""
    variants = filter_not_null(lines, "invoice_no").groupBy(
        "invoice_no", "customer_id", "country", "invoice_ts"
    )
    return (
        variants.count()
        .groupBy("invoice_no")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("country").alias("country_count"),
            count_distinct("invoice_ts").alias("time_count"),
        )
        .filter(greatest("customer_count", "country_count", "time_count") > 1)
    )


def profile_date_formats(raw: DataFrame) -> DataFrame:
    """Count lines by date format, with the range of successfully parsed timestamps.

    A day-first date fails to parse only when its day exceeds 12; otherwise day and month are
    silently swapped. A ``day_first`` count therefore indicates that a source uses this format.
    Cleaning cannot parse ``date_only`` or ``t_separator`` values either, but unlike ``unreadable``
    ones they are valid dates whose format could be fixed at the source.
    """
    date_str = col("invoice_date")
    timestamp = col("invoice_ts")
    swapped = regexp_replace(date_str, r"\A(\d+)/(\d+)/", "$2/$1/")
    midnight_suffix = when(date_str.contains("/"), " 0:00").otherwise(" 00:00:00")
    date_format = (
        when(date_str.isNull(), "missing")
        .when(
            timestamp.isNotNull(),
            when(date_str.contains("/"), "month_first").otherwise("iso"),
        )
        .when(parse_time(swapped).isNotNull(), "day_first")
        .when(parse_time(concat(date_str, midnight_suffix)).isNotNull(), "date_only")
        .when(parse_iso_time(translate(date_str, "T", " ")).isNotNull(), "t_separator")
        .otherwise("unreadable")
    )
    return (
        raw.groupBy(date_str)
        .count()
        .withColumn("invoice_ts", parse_time(date_str))
        .groupBy(date_format.alias("date_format"))
        .agg(
            F.sum("count").alias("line_count"),
            F.min(timestamp).alias("first_ts"),
            F.max(timestamp).alias("last_ts"),
            F.min(date_str).alias("example"),
        )
    )


def find_key_variants(lines: DataFrame) -> DataFrame:
    """Find stock codes and countries that differ from the most common spelling only in case or padding.

    Reports match keys exactly, so each variant splits revenue off from the canonical key.
    """
    unpivoted = lines.select("stock_code", "country", "quantity", "amount").unpivot(
        ["quantity", "amount"], ["stock_code", "country"], "column_name", "spelling"
    )
    spellings = checkpoint(
        filter_not_null(unpivoted, "spelling")
        .groupBy("column_name", "spelling")
        .agg(
            count("*").alias("line_count"),
            amount_sum_or_zero("amount", is_sale()).alias("revenue"),
        )
        .withColumn("meaning", trim(ascii_upper(col("spelling"))))
    )
    keys = ["column_name", "meaning"]
    most_common = F.min(struct(-col("line_count"), "spelling"))["spelling"]
    canonical = spellings.groupBy(*keys).agg(
        most_common.alias("usual_spelling"), count("*").alias("n")
    )
    return (
        join_lookup(spellings, canonical.filter("n > 1"), keys)
        .filter(col("spelling") != col("usual_spelling"))
        .select("column_name", "spelling", "usual_spelling", "line_count", "revenue")
    )


def find_invoice_number_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps in the invoice number sequence, which may indicate missing exports.

    Invoices and credit notes (prefixed with ``C``) share one sequence. Invoice numbers in any
    other format are ignored.
    """
    digits = regexp_extract("invoice_no", r"\A *C?([0-9]{1,18}) *\z", 1)
    invoice_digits = (
        raw.select("invoice_no")
        .distinct()
        .select(evaluate_once(digits).alias("digits"))
    )
    # A gap ends at an unused number just below a used one and starts after the previous used number.
    boundaries = (
        invoice_digits.filter("digits != ''")
        .selectExpr("bigint(digits) as number")
        .selectExpr("stack(2, number, number, number - 1, null) as (at, used)")
        .groupBy("at")
        .agg(F.max("used").alias("used"))
    )
    ordered = with_running_aggregates(boundaries, [], ["at"], maxima=["used"])
    return ordered.filter("used is null and used_so_far is not null").selectExpr(
        "used_so_far + 1 as first_missing",
        "at as last_missing",
        "at - used_so_far as missing",
    )


def check_daily_volumes(
    lines: DataFrame, weeks: int = 3, factor: float = 2.0
) -> DataFrame:
    """Compare daily invoice counts with the same-weekday median over ``weeks`` weeks either side.

    ``alert`` is ``low`` or ``high`` when the count deviates by more than ``factor``, which may
    indicate a missing or misdated export. The window holds only one row per calendar day.
    """
    by_day = filter_not_null(lines, "invoice_ts").groupBy(
        invoice_day().alias("invoice_day")
    )
    daily_counts = fill_calendar(
        by_day.agg(invoice_count().alias("invoices")), "invoice_day"
    )
    weekday_window = Window.partitionBy(weekday("invoice_day")).orderBy("invoice_day")
    median = percentile("invoices", 0.5).over(weekday_window.rowsBetween(-weeks, weeks))
    invoices = col("invoices")
    baseline = col("usual_invoices")
    alert = when(invoices * factor < baseline, "low").when(
        invoices > baseline * factor, "high"
    )
    return daily_counts.withColumn("usual_invoices", median).withColumn("alert", alert)


def measure_feed_lateness(feed: DataFrame) -> DataFrame:
    """Summarize duplicate deliveries and late-arriving messages in the raw feed by posting date."""
    delay = col("delay")
    messages = feed.groupBy("line_id", "posted_at", "invoice_date").count()
    return (
        messages.withColumn(
            "delay", seconds_between(parse_time(col("invoice_date")), col("posted_at"))
        )
        .groupBy(col("posted_at").cast("date").alias("posted_date"))
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("messages"),
            count_if(delay.isNull()).alias("undated"),
            count_if(delay < 0).alias("early"),
            count_if(delay > _HOUR).alias("over_hour"),
            count_if(delay > _DAY).alias("over_day"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def _is_unparseable(column_name: str, value: Column) -> Column:
    return value.isNotNull() & PARSERS[column_name](value).isNull()
