"""Exchange trading calendar: business days and regular-session bounds.

Business days are weekdays not listed as closed.  The session opens at
09:30 New York time (daylight time by the US rule) and lasts 23,400 s, also
on early-close days, which are only flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minuteflow.config import broadcast_if_small
from minuteflow.functions.timefmt import SESSION_SECONDS, open_epoch_sql, session_open_epoch

CALENDAR_COLUMNS = ["Date", "open_ts", "close_ts", "early_close"]


def is_weekday(day: Column) -> Column:
    return F.dayofweek(day).between(2, 6)


def closed_days(holidays: DataFrame, date_col: str = "Date") -> DataFrame:
    """Dates ('YYYY-MM-DD') the exchange is closed, from the holiday list."""
    # holiday_date is the holiday list's key: one row per date, so no distinct is needed.
    return holidays.where(F.col("kind") == "closed").select(F.col("holiday_date").cast("string").alias(date_col))


def early_close_days(holidays: DataFrame, date_col: str = "Date") -> DataFrame:
    return holidays.where(F.col("kind") == "early_close").select(F.col("holiday_date").cast("string").alias(date_col))


def business_days_only(df: DataFrame, holidays: DataFrame, date_col: str = "Date") -> DataFrame:
    """Rows whose date column ('YYYY-MM-DD') is an exchange business day.

    The holiday list is a few rows per year, so it is broadcast (behind a row
    count check) and the filter is a map-side anti join, never a shuffle.
    """
    closed = broadcast_if_small(closed_days(holidays, date_col))
    return df.where(is_weekday(F.to_date(F.col(date_col)))).join(closed, on=date_col, how="left_anti")


def with_session_bounds(df: DataFrame, date_col: str = "Date",
                        session_seconds: int = SESSION_SECONDS) -> DataFrame:
    """Add open_ts and close_ts (epoch seconds) computed from the date column."""
    open_ts = session_open_epoch(F.col(date_col))
    return df.withColumn("open_ts", open_ts).withColumn("close_ts", F.col("open_ts") + F.lit(session_seconds))


def calendar_from_bounds(bounds: DataFrame, holidays: DataFrame, start_col: str = "start",
                         end_col: str = "end", keep: tuple[str, ...] = (),
                         session_seconds: int = SESSION_SECONDS) -> DataFrame:
    """Business days between per-row date bounds (inclusive), with session bounds.

    `bounds` holds DateType columns `start_col` and `end_col` and any key
    columns in `keep`; each row is expanded to its days (a range expansion,
    so the output grows with days x keys, never with bar rows).
    """
    start, end = F.col(start_col), F.col(end_col)
    days = (bounds.where(start <= end)
            .select(*keep, F.explode(F.sequence(start, end)).alias("_day"))
            .where(is_weekday(F.col("_day")))
            .withColumn("Date", F.col("_day").cast("string")))
    days = days.join(broadcast_if_small(closed_days(holidays)), on="Date", how="left_anti")
    early = early_close_days(holidays).withColumn("early_close", F.lit(True))
    days = days.join(broadcast_if_small(early), on="Date", how="left")
    days = with_session_bounds(days, "Date", session_seconds)
    return days.select(*keep, "Date", "open_ts", "close_ts",
                       F.coalesce(F.col("early_close"), F.lit(False)).alias("early_close"))


def trading_calendar(holidays: DataFrame, start, end, session_seconds: int = SESSION_SECONDS) -> DataFrame:
    """Business days in [start, end] (dates or 'YYYY-MM-DD'), one row per day."""
    spark = holidays.sparkSession
    bounds = spark.range(1).select(F.to_date(F.lit(str(start))).alias("start"),
                                   F.to_date(F.lit(str(end))).alias("end"))
    return calendar_from_bounds(bounds, holidays, session_seconds=session_seconds)


def holiday_years_bounds(holidays: DataFrame) -> DataFrame:
    """One row: January 1 of the first and December 31 of the last listed year."""
    return holidays.agg(
        F.make_date(F.min(F.year("holiday_date")), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.max(F.year("holiday_date")), F.lit(12), F.lit(31)).alias("end"),
    )


def business_day_sql(date_expr: str) -> str:
    """DuckDB predicate: a DATE expression is an exchange business day."""
    return (f"(isodow({date_expr}) <= 5 AND {date_expr} NOT IN "
            f"(SELECT holiday_date FROM market_holidays WHERE kind = 'closed'))")


# Reference SQL: business days from January 1 of the first listed holiday
# year to December 31 of the last, with session bounds.
TRADING_CALENDAR_SQL = f"""
WITH span AS (SELECT make_date(min(year(holiday_date)), 1, 1) AS s, make_date(max(year(holiday_date)), 12, 31) AS e
              FROM market_holidays),
days AS (SELECT CAST(g.d AS DATE) AS d FROM span, generate_series(span.s, span.e, INTERVAL 1 DAY) AS g(d))
SELECT strftime(d, '%Y-%m-%d') AS "Date", {open_epoch_sql('d')} AS open_ts, {open_epoch_sql('d')} + 23400 AS close_ts,
       d IN (SELECT holiday_date FROM market_holidays WHERE kind = 'early_close') AS early_close
FROM days WHERE {business_day_sql('d')}
"""
