"""Column names and declared schemas of the invoice data."""

# Maps the eight required columns to their header names in CSV exports and workbooks.
HEADER_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
RAW_COLUMNS = list(HEADER_NAMES)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

FEED_SCHEMA = f"line_id bigint, posted_at timestamp_ntz, {RAW_SCHEMA}"
FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, text_encoding string, "
    "file_bytes binary"
)

CLEAN_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string, "
    "amount double, year_month string, is_return boolean"
)
CLEAN_COLUMNS = [field.split()[0] for field in CLEAN_SCHEMA.split(", ")]
