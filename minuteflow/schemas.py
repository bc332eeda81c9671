"""Schemas of the raw inputs and of the stored bar tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A line of a vendor bar CSV file, in file column order (bound by position).
RAW_CSV_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField("Timestamp", T.DoubleType()),
    T.StructField("Gmtoffset", T.FloatType()),
    T.StructField("Datetime", T.StringType()),
    T.StructField("Open", T.FloatType()),
    T.StructField("High", T.FloatType()),
    T.StructField("Low", T.FloatType()),
    T.StructField("Close", T.FloatType()),
    T.StructField("Volume", T.FloatType()),
])

# A vendor line as stored in the line table, with the file it came from.
VENDOR_LINE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType())]
    + list(RAW_CSV_SCHEMA.fields)
)

VENDOR_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("fetch_kind", T.StringType()),
])

TICKER_LIST_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TICKER_META_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("etf", T.IntegerType()),
    T.StructField("bear", T.IntegerType()),
])

HOLIDAY_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("label", T.StringType()),
])

PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
ORIGINAL_PRICE_COLUMNS = [f"{c}_o" for c in PRICE_COLUMNS]

# The clean bar table: one row per (ticker, Timestamp).
CLEAN_BAR_COLUMNS = (["ticker", "Timestamp", "Datetime", "Date"] + PRICE_COLUMNS
                     + ORIGINAL_PRICE_COLUMNS + ["Volume", "interpolate"])

CLEAN_BAR_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()),
     T.StructField("Timestamp", T.LongType()),
     T.StructField("Datetime", T.TimestampType()),
     T.StructField("Date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS + ORIGINAL_PRICE_COLUMNS]
    + [T.StructField("Volume", T.LongType()), T.StructField("interpolate", T.BooleanType())]
)

# A day's first Open, which its percent prices are relative to.  Stored tables hold it in their place.
BASE_COLUMN = "base"
BASED_BAR_SCHEMA = T.StructType([*CLEAN_BAR_SCHEMA.fields, T.StructField(BASE_COLUMN, T.DoubleType())])

# Typed raw bars, before cleaning or deduplication.
TYPED_BAR_COLUMNS = ["ticker", "file_name", "Index", "Timestamp", "Datetime", "Date",
                     "Open_o", "High_o", "Low_o", "Close_o", "Volume"]

BAR_KEY = ["ticker", "Timestamp"]
DAY_KEY = ["ticker", "Date"]

# The bar key with the bar's UTC Date added.  Date is a function of Timestamp,
# so this key matches exactly the same rows as BAR_KEY; joining and grouping on
# it lets Spark reuse the (ticker, Date) partitioning of the clean table
# instead of shuffling both sides again on (ticker, Timestamp).
DAY_BAR_KEY = ["ticker", "Date", "Timestamp"]

# Bars on their way to a stored table lie by ticker and year, and have the year beside them.  With it in the key,
# joins find them in place.
YEAR_COLUMN = "_year"
YEAR_BAR_KEY = [*DAY_BAR_KEY, YEAR_COLUMN]
