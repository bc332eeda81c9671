"""Incremental loads: new vendor lines change only the ticker-days they touch.

A stored table keeps, beside each real bar, which file and line it came from.  So the newest version of a bar wins
whatever order files are taken in, and taking in a file twice changes nothing.  A touched day is built anew
from its stored real bars and the new ones, with one base price, fills and features as if all had come at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minuteflow.config import BROADCAST_MAX_ROWS, new_location
from minuteflow.functions.timefmt import utc_date_str
from minuteflow.operators import clean
from minuteflow.operators.snapshots import BarTable
from minuteflow.schemas import BASE_COLUMN, BASED_BAR_SCHEMA

VERSIONED_BAR_SCHEMA = T.StructType([*BASED_BAR_SCHEMA.fields[:-1], T.StructField("fetched_at", T.TimestampType()),
                                     T.StructField("file_id", T.LongType()), T.StructField("Index", T.LongType()),
                                     BASED_BAR_SCHEMA[BASE_COLUMN]])


def versioned_bars(lines: DataFrame, files: DataFrame, holidays: DataFrame) -> DataFrame:
    """Clean bars with the origin of each real bar (null for filled ones), each ticker's bars in one task or a few."""
    return clean.normalise_and_fill(clean.newest_versions(lines, files, holidays).repartitionByRange("ticker", "Date"),
                                    keep=clean.ORIGIN_COLUMNS, based=True)


def days_of_lines(lines: DataFrame) -> DataFrame:
    """The ticker-days (ticker, Date) that these lines may change."""
    return clean.kept_lines(lines).select("ticker", utc_date_str(F.col("Timestamp")).alias("Date")).distinct()


def add_lines(table: BarTable, lines: DataFrame, files: DataFrame, holidays: DataFrame,
              features: Callable[[DataFrame], DataFrame] = lambda bars: bars, load: str | None = None) -> int:
    """New snapshot of `table` that also holds the bars of `lines`; returns its number.

    Only files with touched ticker-days are read, and of these only the touched days are computed anew; `features`
    adds the table's further columns to them.  `load` names the change, so that a caller can tell that it was made.
    """
    spark = table.spark
    path = new_location(spark, "new-bars")
    clean.newest_versions(lines, files, holidays).write.parquet(path)
    fresh = spark.read.parquet(path)
    days = fresh.select("ticker", "Date").distinct()
    few = days.count() <= BROADCAST_MAX_ROWS
    days = F.broadcast(days) if few else days
    touched = table.files_of_days(days)
    held = table.read_files(touched)
    known = held.where(~held.interpolate).join(days, ["ticker", "Date"], "left_semi").select(*fresh.columns)
    # Both sides hold a bar once, so no day is large, and ranges of days are of one size however long a ticker is held.
    versions = known.unionByName(fresh).repartitionByRange("ticker", "Date")
    bars = clean.normalise_and_fill(clean.newest_of(versions), keep=clean.ORIGIN_COLUMNS, based=True)
    others = held.join(days, ["ticker", "Date"], "left_anti")
    if not few:  # else they stay where they were read, by ticker
        others = others.repartitionByRange("ticker", "Date")
    return table.replace(touched, others.unionByName(features(bars)), load, together=True)
