"""Data-derived default parameters, as scalar subqueries (no collect to the driver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minuteflow.functions.timefmt import utc_date_str
from minuteflow.operators.calendar import business_days_only
from minuteflow.operators.clean import kept_lines
from minuteflow.operators.raw import skip_nameless_files, ticker_of_file


def busiest_ticker(lines: DataFrame) -> Column:
    """The ticker with the most vendor lines (ties: smallest name)."""
    counts = skip_nameless_files(lines).groupBy(ticker_of_file().alias("ticker")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "ticker").limit(1).select("ticker").scalar()


def last_date_of(bars: DataFrame, ticker: Column) -> Column:
    return bars.where(F.col("ticker") == ticker).agg(F.max("Date").alias("d")).select("d").scalar()


def last_trading_date(lines: DataFrame, holidays: DataFrame) -> Column:
    """The last Date of the clean bars of these lines, found without cleaning them."""
    days = kept_lines(lines).select(utc_date_str(F.col("Timestamp")).alias("Date"))
    return business_days_only(days, holidays).agg(F.max("Date").alias("d")).select("d").scalar()


def refetch_cutoff(files: DataFrame) -> Column:
    """First arrival of a re-fetch file: older files form the table, later ones the batch."""
    first_refetch = files.where(F.col("fetch_kind") == "refetch").agg(F.min("fetched_at").alias("c"))
    latest = files.agg(F.max("fetched_at").alias("c"))
    return F.coalesce(first_refetch.select("c").scalar(), latest.select("c").scalar())


def run_time(files: DataFrame) -> Column:
    """The latest requested window end: the data set's 'now'."""
    return files.agg(F.max("window_end").alias("r")).select("r").scalar()
