"""The ingest clean: vendor lines to gap-filled, normalised minute bars.

Plan, with one shuffle of the raw lines and one of the deduplicated bars:

1. map side: drop nameless files, null Timestamps, unparsable Datetime text
   and weekends; Timestamp = floor of the epoch;
2. hash-partition what is left of the lines by ticker and stretch of a few
   hours, so the many copies of a re-fetched ticker spread over all tasks,
   while neighbouring lines stay together and compress well; text that
   follows from the Timestamp is made after the shuffle;
3. drop exchange holidays (anti join against the broadcast holiday list),
   attach file arrival times (broadcast), and keep per bar the version from
   the newest file with a struct max (latest fetched_at, file_id, Index)
   that also types the values;
4. one exchange of the deduplicated bars on (ticker, Date), then one window
   pass per ticker-day: base = first Open of the day, next bar's time and
   values.  Bars to be stored lie by ticker and year instead (`by_ticker`), as the
   stored table's files do, so the filled bars need no exchange of their own;
5. every bar becomes itself plus the linear fills toward the next bar when
   both lie inside the regular session: one `explode`, which keeps the
   (ticker, Date) partitioning for later per-day windows.

A ticker-day holds at most one bar per second of data delivered, so no
window partition grows with the table; a hot ticker spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minuteflow.functions.timefmt import (SESSION_SECONDS, open_epoch_sql, parse_utc_datetime, session_open_epoch,
                                          utc_date, utc_date_str)
from minuteflow.operators.calendar import business_day_sql, business_days_only, is_weekday
from minuteflow.operators.derived import percent_of_base
from minuteflow.operators.raw import (TYPED_LINES_CTE, skip_nameless_files, ticker_of_file, typed_values,
                                     with_fetch_time)
from minuteflow.schemas import BASE_COLUMN, CLEAN_BAR_COLUMNS, ORIGINAL_PRICE_COLUMNS, PRICE_COLUMNS, YEAR_COLUMN

FILL_STEP_SECONDS = 60

# Lines of a ticker within so many seconds are shuffled together.
STRETCH_SECONDS = 4 * 3600

# Where a bar comes from, in the order that decides which version is the newest.
ORIGIN_COLUMNS = ["fetched_at", "file_id", "Index"]


def kept_lines(lines: DataFrame, apart=()) -> DataFrame:
    """Untyped lines with a Timestamp and a valid Datetime, on weekdays, keyed by ticker and Timestamp.

    Nothing else is derived here, as the rows are about to be shuffled.
    """
    ts = F.floor(F.col("Timestamp")).cast("long")
    valid = F.col("Timestamp").isNotNull() & parse_utc_datetime(F.col("Datetime")).isNotNull()
    keyed = skip_nameless_files(lines).where(valid).select(
        ticker_of_file().alias("ticker"), "file_id", "Index", ts.alias("Timestamp"),
        "Open", "High", "Low", "Close", "Volume", *apart)
    return keyed.where(is_weekday(utc_date(F.col("Timestamp"))))


def newest_versions(lines: DataFrame, files: DataFrame, holidays: DataFrame, apart=()) -> DataFrame:
    """One typed bar per (ticker, Timestamp) on business days, with its origin.

    Lines that differ in a column named in `apart` are versions of different
    bars.  Raw lines are shuffled on the ticker and a stretch of four hours, not
    on the day: a ticker fetched in full many times over can hold a large
    share of all lines, and keyed by day all copies of its busy days would
    meet in one task each.  Keyed by bar they would spread further, but lines
    torn from their neighbours take half as much room again.  After the exchange, non-trading days are dropped (broadcast anti
    join), the file arrival time is attached (broadcast join) and the newest
    version is chosen with a struct `max` that also types the values, so that
    work runs spread over the reduce tasks.  The deduplicated bars (one row per bar) are then
    small enough to shuffle again by day for the window passes.
    """
    stretch = F.floor(F.col("Timestamp") / STRETCH_SECONDS).cast("int")
    near = kept_lines(lines, apart).withColumn("_stretch", stretch).repartition("ticker", "_stretch")
    near = near.withColumn("Date", utc_date_str(F.col("Timestamp")))
    timed = with_fetch_time(business_days_only(near, holidays), files)
    typed = typed_values()
    # The stretch follows from the Timestamp; as a key it tells that a bar's versions lie in one task already.
    return newest_of(timed.select("ticker", "Date", "Timestamp", "_stretch", *apart, *ORIGIN_COLUMNS,
                                  *[typed[c].alias(c) for c in ORIGINAL_PRICE_COLUMNS + ["Volume"]]),
                     [*apart, "_stretch"]).drop("_stretch")


def newest_of(versions: DataFrame, apart=()) -> DataFrame:
    """Per bar the version of the latest fetched file, then larger file id, then larger line number."""
    best = F.max(F.struct(*ORIGIN_COLUMNS, *ORIGINAL_PRICE_COLUMNS, "Volume")).alias("_best")
    return (versions.groupBy("ticker", "Date", "Timestamp", *apart).agg(best)
            .select("ticker", "Date", "Timestamp", *apart, "_best.*"))


def newest_bars(lines: DataFrame, files: DataFrame, holidays: DataFrame) -> DataFrame:
    """One typed bar per (ticker, Timestamp) on business days, without its origin."""
    return newest_versions(lines, files, holidays).drop(*ORIGIN_COLUMNS)


def normalise_and_fill(bars: DataFrame, session_seconds: int = SESSION_SECONDS,
                       step_seconds: int = FILL_STEP_SECONDS, fill_divisor_offset: int = 0,
                       fill_volume: bool = True, strict_session: bool = False, keep=(), apart=(),
                       based: bool = False) -> DataFrame:
    """Percent-of-first-open prices and linear fills inside the regular session.

    `bars` has ticker, Date, Timestamp, the `_o` prices and Volume, one row
    per (ticker, Timestamp).  For consecutive bars t1 < t2 of a ticker-day
    that both lie in [open, open + session], n = floor((t2 - t1) / step);
    when n >= 2, rows k = 1..n-1 are added at floor(t1 + k (t2 - t1) / n)
    with every price and Volume linear between the two (Volume truncated).
    `fill_divisor_offset`, `fill_volume` and `strict_session` give the older
    variant (divisor n + 1, no Volume fill, open < t < close).  Columns named
    in `keep` stay with their bars and are null in fills.  Bars that differ in
    a column named in `apart` belong to different days.  `based` adds the day's
    first Open as the column `base`, which lets stored tables do without the percent prices.
    """
    w = Window.partitionBy("ticker", "Date", *apart).orderBy("Timestamp")
    open_ts = session_open_epoch(F.col("Date"))
    close_ts = open_ts + F.lit(session_seconds)

    def in_session(t):
        if strict_session:
            return (t > open_ts) & (t < close_ts)
        return t.between(open_ts, close_ts)

    carried = ORIGINAL_PRICE_COLUMNS + ["Volume"]
    staged = bars.select(
        "ticker", "Date", "Timestamp", *carried, *keep, *apart,
        F.first("Open_o").over(w).alias("_base"),
        F.lead("Timestamp").over(w).alias("_t2"),
        *[F.lead(c).over(w).alias(f"_{c}_2") for c in carried],
    )
    gap = F.col("_t2") - F.col("Timestamp")
    n = F.floor(gap / F.lit(step_seconds))
    fill = in_session(F.col("Timestamp")) & in_session(F.col("_t2")) & (n >= 2)
    staged = staged.withColumn("_n", F.when(fill, n).otherwise(F.lit(1)).cast("int"))
    staged = staged.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))

    k = F.col("_k")
    divisor = (F.col("_n") + F.lit(fill_divisor_offset)).cast("double")
    frac = k.cast("double") / divisor

    def linear(c):
        return F.when(k == 0, F.col(c)).otherwise(F.col(c) + (F.col(f"_{c}_2") - F.col(c)) * frac)

    ts = F.when(k == 0, F.col("Timestamp")).otherwise(
        F.col("Timestamp") + F.floor(k.cast("long") * gap / divisor).cast("long"))
    # Whole-number arithmetic: a rounded fraction could truncate to one less.
    whole = (F.col("_n") + F.lit(fill_divisor_offset)).cast("long")
    scaled = F.col("Volume").cast("long") * whole + k * (F.col("_Volume_2").cast("long") - F.col("Volume").cast("long"))
    volume = F.col("Volume") if not fill_volume else F.when(k == 0, F.col("Volume")).otherwise(
        ((scaled - scaled % whole) / whole).cast("long"))
    base = F.col("_base")
    out = staged.select(
        "ticker", ts.alias("Timestamp"), "Date",
        *[linear(c).alias(c) for c in ORIGINAL_PRICE_COLUMNS],
        F.when(k == 0, volume).otherwise(volume if fill_volume else F.lit(0)).cast("long").alias("Volume"),
        (k > 0).alias("interpolate"), base, *[F.when(k == 0, F.col(c)).alias(c) for c in keep],
        *apart,
    )
    out = out.select(
        "ticker", "Timestamp", F.timestamp_seconds("Timestamp").alias("Datetime"), "Date",
        *[percent_of_base(p, base).alias(p) for p in PRICE_COLUMNS],
        *ORIGINAL_PRICE_COLUMNS, "Volume", "interpolate", *keep, *apart, base.alias(BASE_COLUMN),
    )
    return out.select(*CLEAN_BAR_COLUMNS, *keep, *apart, *([BASE_COLUMN] if based else []))


def year_of_day():
    return F.substring("Date", 1, 4)


def clean_bars(lines: DataFrame, files: DataFrame, holidays: DataFrame,
               session_seconds: int = SESSION_SECONDS, step_seconds: int = FILL_STEP_SECONDS, by_ticker: bool = False,
               apart=(), based: bool = False) -> DataFrame:
    """Clean, gap-filled, normalised bars: one row per (ticker, Timestamp).

    `by_ticker` keeps each year of a ticker together, for `tables.write_partitioned`, and adds the column `_year`: files
    stay few, and no task has to sort all the years of a ticker.  With columns of the lines named in `apart`, lines are cleaned on their own for each of their values, and the bars keep these columns.  `based` adds
    the day's first Open (see `normalise_and_fill`).
    """
    bars = newest_versions(lines, files, holidays, apart).drop(*ORIGIN_COLUMNS)
    if by_ticker:
        bars = bars.withColumn(YEAR_COLUMN, year_of_day()).repartition("ticker", YEAR_COLUMN)
        apart = [*apart, YEAR_COLUMN]
    return normalise_and_fill(bars, session_seconds, step_seconds, apart=apart, based=based)


def _linear_sql(c: str) -> str:
    return f"CASE WHEN k = 0 THEN {c} ELSE {c} + ({c}_2 - {c}) * (CAST(k AS DOUBLE) / n) END"


def _pct_sql(p: str) -> str:
    return f"CASE WHEN base <> 0 THEN 100.0 * ({p}_o - base) / base END AS {p}"


# Reference SQL (DuckDB) of the clean bar table, as a CTE named clean_bars.
CLEAN_BARS_CTE = f"""{TYPED_LINES_CTE},
kept AS (
  SELECT t.*, CAST(floor(t.ts_raw) AS BIGINT) AS ts, f.fetched_at,
         strftime(make_timestamp(CAST(floor(t.ts_raw) AS BIGINT) * 1000000), '%Y-%m-%d') AS "Date"
  FROM typed_lines t LEFT JOIN vendor_files f ON t.file_id = f.file_id
  WHERE t.ts_raw IS NOT NULL AND t.dt IS NOT NULL),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC NULLS LAST, file_id DESC,
                                 "Index" DESC, Open_o DESC NULLS LAST, High_o DESC NULLS LAST,
                                 Low_o DESC NULLS LAST, Close_o DESC NULLS LAST, Volume DESC) AS rk
    FROM kept WHERE {business_day_sql('CAST("Date" AS DATE)')})
  WHERE rk = 1),
paired AS (
  SELECT ticker, "Date", ts, Open_o, High_o, Low_o, Close_o, Volume,
         first_value(Open_o) OVER day AS base, lead(ts) OVER day AS t2,
         lead(Open_o) OVER day AS Open_o_2, lead(High_o) OVER day AS High_o_2,
         lead(Low_o) OVER day AS Low_o_2, lead(Close_o) OVER day AS Close_o_2, lead(Volume) OVER day AS Volume_2,
         {open_epoch_sql('CAST("Date" AS DATE)')} AS open_ts
  FROM newest WINDOW day AS (PARTITION BY ticker, "Date" ORDER BY ts)),
sized AS (
  SELECT *, CASE WHEN ts BETWEEN open_ts AND open_ts + 23400 AND t2 BETWEEN open_ts AND open_ts + 23400
                      AND (t2 - ts) // 60 >= 2 THEN (t2 - ts) // 60 ELSE 1 END AS n
  FROM paired),
expanded AS (SELECT *, unnest(range(n)) AS k FROM sized),
filled AS (
  SELECT ticker, CASE WHEN k = 0 THEN ts ELSE ts + (k * (t2 - ts)) // n END AS "Timestamp", "Date",
         {_linear_sql('Open_o')} AS Open_o, {_linear_sql('High_o')} AS High_o,
         {_linear_sql('Low_o')} AS Low_o, {_linear_sql('Close_o')} AS Close_o,
         CASE WHEN k = 0 THEN Volume
              ELSE (CAST(Volume AS BIGINT) * n + k * (CAST(Volume_2 AS BIGINT) - CAST(Volume AS BIGINT))) // n END AS Volume,
         k > 0 AS interpolate, base
  FROM expanded),
clean_bars AS (
  SELECT ticker, "Timestamp", make_timestamp("Timestamp" * 1000000) AS Datetime, "Date",
         {_pct_sql('Open')}, {_pct_sql('High')}, {_pct_sql('Low')}, {_pct_sql('Close')},
         Open_o, High_o, Low_o, Close_o, Volume, interpolate
  FROM filled)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT * FROM clean_bars"


def clean_bars_over(lines_relation: str) -> str:
    """Reference SQL (a full query) of the clean bars over another relation of vendor lines."""
    return f"WITH {CLEAN_BARS_CTE.replace('FROM vendor_bars', f'FROM {lines_relation}')}\nSELECT * FROM clean_bars"
