"""Readers for vendor bar data and the hand-kept side tables.

Vendor bars arrive either as CSV files named `TICKER-start-end.csv` or as a
parquet table of their lines with `file_id` and `file_name`.  Both readers
use explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.schemas import (HOLIDAY_SCHEMA, RAW_CSV_SCHEMA, TICKER_LIST_SCHEMA,
                                TICKER_META_SCHEMA, VENDOR_FILE_SCHEMA, VENDOR_LINE_SCHEMA)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_vendor_lines(spark: SparkSession, path: str) -> DataFrame:
    """The vendor line table (one row per line of a vendor bar file)."""
    return spark.read.schema(VENDOR_LINE_SCHEMA).parquet(path)


def read_vendor_files(spark: SparkSession, path: str) -> DataFrame:
    """The listing of fetched vendor files."""
    return spark.read.schema(VENDOR_FILE_SCHEMA).parquet(path)


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TICKER_LIST_SCHEMA).parquet(path)


def read_ticker_meta(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TICKER_META_SCHEMA).parquet(path)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOLIDAY_SCHEMA).parquet(path)


def read_bars_csv(spark: SparkSession, paths) -> DataFrame:
    """Vendor bar CSV files as line rows, with file name and a stable file id.

    The header row is skipped and columns are bound to the raw schema by
    position (`enforceSchema`), whatever the header says.  `file_id` is a
    hash of the full path, so the same file always gets the same id.
    """
    raw = (spark.read.schema(RAW_CSV_SCHEMA)
           .option("header", True).option("enforceSchema", True).option("mode", "PERMISSIVE")
           .csv(paths))
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        *[F.col(f.name) for f in RAW_CSV_SCHEMA.fields],
    )


def read_fetched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all vendor CSV files of a folder `<file id>/<file name>`, as in the vendor line table.

    Files of one name, fetched more than once, stay apart by their file id, which is also their id in the file listing.
    Columns bind by position, whatever the header says; an empty field is null.  A file may hold only its header.
    """
    raw = (spark.read.schema(RAW_CSV_SCHEMA).option("header", True).option("enforceSchema", True)
           .option("mode", "PERMISSIVE").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").csv(folder))
    return raw.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).cast("long").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"), *RAW_CSV_SCHEMA.names)


def read_ticker_list_text(spark: SparkSession, path: str) -> DataFrame:
    """A ticker list text file, one name per line, with line positions."""
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_ticker_meta_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept ticker metadata CSV (ticker, etf, bear) with a header."""
    return spark.read.schema(TICKER_META_SCHEMA).option("header", True).csv(path)


class Tables:
    """The raw input tables of one data set folder, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def lines(self) -> DataFrame:
        return read_vendor_lines(self.spark, table_path(self.base_dir, "vendor_bars"))

    def files(self) -> DataFrame:
        return read_vendor_files(self.spark, table_path(self.base_dir, "vendor_files"))

    def ticker_list(self) -> DataFrame:
        return read_ticker_list(self.spark, table_path(self.base_dir, "ticker_list"))

    def ticker_meta(self) -> DataFrame:
        return read_ticker_meta(self.spark, table_path(self.base_dir, "ticker_meta"))

    def holidays(self) -> DataFrame:
        return read_holidays(self.spark, table_path(self.base_dir, "market_holidays"))
