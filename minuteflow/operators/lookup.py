"""Scans, point lookups and seeded samples of a bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_range_scan(bars: DataFrame, lower=None, upper=None) -> DataFrame:
    """Bars with lower <= Datetime <= upper; an absent bound is not applied.

    The bound's UTC day is a second filter, on Date, so that the scan of a stored table can
    skip row groups by that column too.
    """
    def day(moment):
        return F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), "yyyy-MM-dd")

    out = bars
    if lower is not None:
        lo = F.to_timestamp(F.lit(str(lower)))
        out = out.where((F.col("Datetime") >= lo) & (F.col("Date") >= day(lo)))
    if upper is not None:
        hi = F.to_timestamp(F.lit(str(upper)))
        out = out.where((F.col("Datetime") <= hi) & (F.col("Date") <= day(hi)))
    return out


def day_ticker_lookup(bars: DataFrame, date, ticker) -> DataFrame:
    """All bars of one ticker on one day, in time order.

    `date` and `ticker` are literals or Columns (for example scalar
    subqueries chosen from the data).
    """
    d = date if isinstance(date, F.Column) else F.lit(date)
    t = ticker if isinstance(ticker, F.Column) else F.lit(ticker)
    return bars.where((F.col("Date") == d) & (F.col("ticker") == t)).orderBy("Datetime")


def random_date(bars: DataFrame, seed: int) -> DataFrame:
    """One Date drawn from the distinct Dates of the whole table, fixed by seed."""
    dates = bars.select("Date").distinct()
    return dates.orderBy(F.xxhash64(F.col("Date"), F.lit(seed)), "Date").limit(1)


def random_day(bars: DataFrame, ticker, seed: int = 0) -> DataFrame:
    """The bars of one ticker on a seeded random Date (may be empty)."""
    chosen = random_date(bars, seed).select("Date").scalar()
    return day_ticker_lookup(bars, chosen, ticker)


def sample_bars(bars: DataFrame, fraction: float = 0.04, seed: int = 0) -> DataFrame:
    """Each bar kept independently with probability `fraction`, reproducibly.

    The draw is a hash of the bar key and the seed, so the same rows come
    back whatever the partitioning or the number of tasks.
    """
    u = (F.xxhash64(F.col("ticker"), F.col("Timestamp"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    return bars.where(u < fraction)
