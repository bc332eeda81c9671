"""Data-completeness analytics per ticker-day and per ticker.

All per-day measures are window passes or aggregations keyed by
(ticker, Date), which the clean table is already partitioned by, so they
add no shuffle of bar rows; per-ticker summaries aggregate the small
per-day result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minuteflow.config import broadcast_if_small, stored
from minuteflow.functions.timefmt import SESSION_SECONDS, open_epoch_sql
from minuteflow.operators.calendar import (business_day_sql, business_days_only, calendar_from_bounds, closed_days,
                                           is_weekday, with_session_bounds)
from minuteflow.operators.clean import CLEAN_BARS_CTE
from minuteflow.operators.raw import DEDUPE_BARS_CTE

DAY_QUALITY_COLUMNS = ["ticker", "Date", "quality", "pass_max_gap", "pass_missing_count",
                       "pass_item_count", "max_gap", "missing_count", "item_count"]


def day_quality(bars: DataFrame, max_gap_below: int = 13, missing_below: int = 14,
                items_above: int = 390) -> DataFrame:
    """Per (ticker, Date): longest run of filled bars, filled count, bar count, pass flags.

    The run length at a filled row is its row number minus the row number of
    the last real bar before it (a running max in the same window pass).
    """
    w = Window.partitionBy("ticker", "Date").orderBy("Timestamp")
    rn = F.row_number().over(w)
    last_real = F.max(F.when(~F.col("interpolate"), rn)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    runs = bars.select("ticker", "Date", "interpolate", rn.alias("_rn"), last_real.alias("_last_real"))
    run_len = F.when(F.col("interpolate"), F.col("_rn") - F.coalesce(F.col("_last_real"), F.lit(0)))
    day = runs.groupBy("ticker", "Date").agg(
        F.coalesce(F.max(run_len), F.lit(0)).cast("int").alias("max_gap"),
        F.sum(F.col("interpolate").cast("int")).cast("int").alias("missing_count"),
        F.count(F.lit(1)).cast("int").alias("item_count"),
    )
    day = (day.withColumn("pass_max_gap", F.col("max_gap") < max_gap_below)
           .withColumn("pass_missing_count", F.col("missing_count") < missing_below)
           .withColumn("pass_item_count", F.col("item_count") > items_above))
    day = day.withColumn("quality", F.col("pass_max_gap") & F.col("pass_missing_count") & F.col("pass_item_count"))
    return day.select(*DAY_QUALITY_COLUMNS)


def load_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a load changed, per ticker-day with added or revised real bars.

    `before` and `after` hold the bars of all days that may differ.  A bar counts as added if no real bar stood at its time,
    and as revised if a price or the volume differs; a bar fetched again unchanged does not count.
    """
    values = ["Open_o", "High_o", "Low_o", "Close_o", "Volume"]

    def real(bars):
        return bars.where(~F.col("interpolate")).select("ticker", "Date", "Timestamp", F.struct(*values).alias("values"))

    new, old = real(after).withColumnRenamed("values", "now"), real(before)
    pairs = new.join(old, ["ticker", "Date", "Timestamp"], "left")
    added = F.col("values").isNull()
    days = pairs.groupBy("ticker", "Date").agg(F.count_if(added).alias("n_added"),
                                               F.count_if(~added & ~F.col("now").eqNullSafe(F.col("values"))).alias("n_revised"))

    def measured(bars, name):
        return day_quality(bars).select("ticker", "Date", F.col("item_count").cast("long").alias(f"n_{name}"),
                                        F.col("quality").alias(f"quality_{name}"))

    key = ["ticker", "Date"]
    out = (days.where("n_added + n_revised > 0").join(measured(before, "before"), key, "left").join(measured(after, "after"), key, "left"))
    return out.select(*key, F.coalesce("n_before", F.lit(0).cast("long")).alias("n_before"),
                      F.coalesce("n_after", F.lit(0).cast("long")).alias("n_after"), "n_added", "n_revised",
                      "quality_before", "quality_after")


def daily_bars(bars: DataFrame) -> DataFrame:
    """One price bar per ticker-day from the real bars of its regular session, and the change since the last day held.

    Prices that are null or 0 are left out.  A ticker has one row a day here, so its days fit one window.
    """
    def price(column):
        return F.when(F.col(column) != 0, F.col(column))

    session = with_session_bounds(bars).where(F.col("Timestamp").between(F.col("open_ts"), F.col("close_ts")))
    # A struct's minimum and maximum skip null ones, so the first and last price are those of bars that have one.
    first = F.min(F.when(price("Open_o").isNotNull(), F.struct("Timestamp", "Open_o")))
    last = F.max(F.when(price("Close_o").isNotNull(), F.struct("Timestamp", "Close_o")))
    days = session.groupBy("ticker", "Date").agg(
        first["Open_o"].alias("Open"), F.max(price("High_o")).alias("High"), F.min(price("Low_o")).alias("Low"),
        last["Close_o"].alias("Close"), F.sum("Volume").alias("Volume"), F.count(F.lit(1)).alias("n_bars"))
    days = days.withColumn("prev_close", F.lag("Close").over(Window.partitionBy("ticker").orderBy("Date")))
    return days.withColumn("change_pct", 100 * (F.col("Close") - F.col("prev_close")) / F.col("prev_close"))


def ticker_metadata(meta: DataFrame) -> DataFrame:
    """Distinct (ticker, etf, bear) rows; a ticker with disagreeing rows keeps both."""
    return meta.select("ticker", "etf", "bear").distinct()


def _share(flag: str):
    return F.avg(F.col(flag).cast("double"))


def ticker_summaries(quality: DataFrame, holidays: DataFrame, meta: DataFrame) -> DataFrame:
    """Per-ticker quality summary joined with ticker metadata (one ticker column)."""
    per_ticker = quality.groupBy("ticker").agg(
        F.count_distinct("Date").alias("n_dates"),
        F.min("Date").alias("min_date"), F.max("Date").alias("max_date"),
        _share("quality").alias("prop_quality"),
        _share("pass_max_gap").alias("prop_pass_max_gap"),
        _share("pass_missing_count").alias("prop_pass_missing_count"),
        _share("pass_item_count").alias("prop_pass_item_count"),
        _share("quality").alias("mean_quality"),
        F.avg("max_gap").alias("mean_max_gap"),
        F.avg("missing_count").alias("mean_missing_count"),
        F.avg("item_count").alias("mean_item_count"),
    )
    # Bars stand on business days only, so the days without bars are those of the span beyond the days held.
    closed = closed_days(holidays).agg(F.collect_set("Date").alias("closed")).select("closed").scalar()
    span = F.sequence(F.to_date("min_date"), F.to_date("max_date"))
    business = F.size(F.filter(span, lambda d: is_weekday(d) & ~F.array_contains("_closed", d.cast("string"))))
    summary = (per_ticker.withColumn("_closed", closed).withColumn("_n_business", business)
               .withColumn("n_date_gaps", (F.col("_n_business") - F.col("n_dates")).cast("long"))
               .withColumn("prop_date_gap", F.col("n_date_gaps") / F.col("_n_business")))
    summary = summary.join(broadcast_if_small(ticker_metadata(meta)), on="ticker", how="left")
    return summary.select(
        "ticker", "n_dates", "min_date", "max_date", "n_date_gaps", "prop_date_gap", "prop_quality",
        "prop_pass_max_gap", "prop_pass_missing_count", "prop_pass_item_count", "mean_quality",
        "mean_max_gap", "mean_missing_count", "mean_item_count", "etf", "bear")


def filtered_ticker_summaries(summaries: DataFrame, max_gap_share: float = 0.1) -> DataFrame:
    """Summaries of tickers whose share of missing trading days is below a bound."""
    return (summaries.where(F.col("prop_date_gap") < max_gap_share)
            .select("ticker", "n_dates", "prop_date_gap", "prop_quality", "mean_quality", "etf", "bear"))


def missing_dates(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Business days inside each ticker's [first, last] Date that hold no bars.

    A ticker's trading days are gathered in one aggregation, some thousands at most.
    """
    held = bars.groupBy("ticker").agg(F.collect_set("Date").alias("held"))
    span = F.sequence(F.to_date(F.array_min("held")), F.to_date(F.array_max("held")))
    absent = F.array_except(F.transform(span, lambda d: d.cast("string")), "held")
    return business_days_only(held.select("ticker", F.explode(absent).alias("Date")), holidays).select("ticker", "Date")


def count_by_ticker_date(bars: DataFrame) -> DataFrame:
    """Bars per (ticker, Date), and how many of them are real (not filled)."""
    return bars.groupBy("ticker", "Date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((~F.col("interpolate")).cast("long")).alias("n_real"))


def distinct_dates_tickers(bars: DataFrame) -> DataFrame:
    """Per Date: how many tickers hold bars, and the first and last bar time."""
    return bars.groupBy("Date").agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("Timestamp").alias("first_ts"), F.max("Timestamp").alias("last_ts"))


def coverage_mode(bars: DataFrame, holidays: DataFrame, full_share: float = 0.9) -> DataFrame:
    """Per ticker, share of the table's business days held and the reload decision."""
    bounds = bars.agg(F.to_date(F.min("Date")).alias("start"), F.to_date(F.max("Date")).alias("end"))
    n_business = calendar_from_bounds(bounds, holidays).agg(F.count(F.lit(1)).alias("n"))
    per_ticker = bars.groupBy("ticker").agg(F.count_distinct("Date").alias("n_days"))
    out = per_ticker.withColumn("n_business_days", n_business.select("n").scalar())
    out = out.withColumn("coverage", F.col("n_days") / F.col("n_business_days"))
    return out.select("ticker", "n_days", "n_business_days", "coverage",
                      F.when(F.col("coverage") > full_share, "missing_days").otherwise("full_reload").alias("mode"))


def raw_day_gaps(raw: DataFrame, holidays: DataFrame, session_seconds: int = SESSION_SECONDS) -> DataFrame:
    """Missing minutes per ticker-day inside [open, close) on raw (unfilled) bars."""
    rows = with_session_bounds(business_days_only(raw, holidays), "Date", session_seconds)
    rows = rows.where((F.col("Timestamp") >= F.col("open_ts")) & (F.col("Timestamp") < F.col("close_ts")))
    w = Window.partitionBy("ticker", "Date").orderBy("Timestamp")
    gap = (F.col("Timestamp") - F.lag("Timestamp").over(w)) / 60.0
    missing = rows.select("ticker", "Date", (gap - 1).alias("_missing"))
    return missing.groupBy("ticker", "Date").agg(
        F.max("_missing").alias("max_missing"), F.sum("_missing").alias("sum_missing"))


def hour_gap_profile(raw: DataFrame, holidays: DataFrame) -> DataFrame:
    """Histogram of gaps between consecutive raw bars by UTC hour, per ticker-day."""
    rows = business_days_only(raw, holidays)
    w = Window.partitionBy("ticker", "Date").orderBy("Timestamp")
    gaps = rows.select(
        "ticker", "Date",
        ((F.col("Timestamp") % 86400) / 3600).cast("int").alias("hour"),
        ((F.col("Timestamp") - F.lag("Timestamp").over(w)) / 60.0).alias("gap_minutes"))
    return (gaps.where(F.col("gap_minutes").isNotNull())
            .groupBy("ticker", "Date", "hour", "gap_minutes").agg(F.count(F.lit(1)).alias("n")))


def day_pass_legacy(raw: DataFrame, holidays: DataFrame, max_gap_minutes: float = 15,
                    min_rows: int = 368, session_seconds: int = SESSION_SECONDS) -> DataFrame:
    """Older day check on bars strictly inside the session: no long gap, enough bars."""
    rows = with_session_bounds(business_days_only(raw, holidays), "Date", session_seconds)
    rows = rows.where((F.col("Timestamp") > F.col("open_ts")) & (F.col("Timestamp") < F.col("close_ts")))
    w = Window.partitionBy("ticker", "Date").orderBy("Timestamp")
    gaps = rows.select("ticker", "Date", ((F.col("Timestamp") - F.lag("Timestamp").over(w)) / 60.0).alias("_gap"))
    day = gaps.groupBy("ticker", "Date").agg(
        F.count("_gap").alias("n_session"), F.max("_gap").alias("max_gap_min"))
    ok_gap = F.coalesce(F.col("max_gap_min") <= max_gap_minutes, F.lit(True))
    return day.withColumn("quality_pass", ok_gap & (F.col("n_session") >= min_rows))


def incomplete_days(raw: DataFrame, holidays: DataFrame, min_rows: int = 140) -> DataFrame:
    """(ticker, business day) pairs with fewer raw bars than `min_rows`, zero included.

    Days run from the first to the last business Date of the whole table and
    tickers are those holding bars; the expansion is tickers x days, built
    with a range expansion rather than a join of all rows.
    """
    # The table's days and tickers, from counts of a row per ticker-day that are stored and read again.
    counts = stored(raw.groupBy("ticker", "Date").agg(F.count(F.lit(1)).alias("n_rows")), "day-counts")
    span = business_days_only(counts, holidays).agg(F.to_date(F.min("Date")).alias("start"), F.to_date(F.max("Date")).alias("end"))
    bounds = counts.select("ticker").distinct().select(
        "ticker", span.select("start").scalar().alias("start"), span.select("end").scalar().alias("end"))
    days = calendar_from_bounds(bounds, holidays, keep=("ticker",)).select("ticker", "Date")
    out = days.join(counts, on=["ticker", "Date"], how="left").withColumn(
        "n_rows", F.coalesce(F.col("n_rows"), F.lit(0).cast("long")))
    return out.where(F.col("n_rows") < min_rows)


def opening_data_check(raw: DataFrame, holidays: DataFrame, window_seconds: int = 1800,
                       min_bars: int = 30) -> DataFrame:
    """Whether each ticker-day has bars for the first half hour of the session.

    The input holds one row per (ticker, Timestamp), so counting rows in the
    window counts distinct Timestamps.
    """
    rows = with_session_bounds(business_days_only(raw, holidays), "Date")
    in_open = (F.col("Timestamp") >= F.col("open_ts")) & (F.col("Timestamp") < F.col("open_ts") + window_seconds)
    day = rows.groupBy("ticker", "Date").agg(F.count_distinct(F.when(in_open, F.col("Timestamp"))).alias("n_open"))
    return day.withColumn("has_opening_data", F.col("n_open") >= min_bars)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAY_QUALITY_SQL = f"""
WITH {CLEAN_BARS_CTE},
islands AS (
  SELECT ticker, "Date", interpolate,
         sum(CASE WHEN interpolate THEN 0 ELSE 1 END) OVER (PARTITION BY ticker, "Date" ORDER BY "Timestamp"
                                                        ROWS UNBOUNDED PRECEDING) AS island
  FROM clean_bars),
runs AS (SELECT ticker, "Date", island, count(*) FILTER (WHERE interpolate) AS run, count(*) AS n
         FROM islands GROUP BY ALL),
days AS (SELECT ticker, "Date", CAST(max(run) AS INTEGER) AS max_gap, CAST(sum(run) AS INTEGER) AS missing_count,
                CAST(sum(n) AS INTEGER) AS item_count FROM runs GROUP BY ALL)
SELECT ticker, "Date", max_gap < 13 AND missing_count < 14 AND item_count > 390 AS quality,
       max_gap < 13 AS pass_max_gap, missing_count < 14 AS pass_missing_count, item_count > 390 AS pass_item_count,
       max_gap, missing_count, item_count
FROM days
"""

COUNT_BY_TICKER_DATE_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT ticker, "Date", count(*) AS n, count(*) FILTER (WHERE NOT interpolate) AS n_real FROM clean_bars GROUP BY ALL
"""

DISTINCT_DATES_TICKERS_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT "Date", count(DISTINCT ticker) AS n_tickers, min("Timestamp") AS first_ts, max("Timestamp") AS last_ts
FROM clean_bars GROUP BY ALL
"""

MISSING_DATES_SQL = f"""
WITH {CLEAN_BARS_CTE},
span AS (SELECT ticker, CAST(min("Date") AS DATE) AS s, CAST(max("Date") AS DATE) AS e FROM clean_bars GROUP BY ALL),
days AS (SELECT ticker, CAST(g.d AS DATE) AS d FROM span, generate_series(span.s, span.e, INTERVAL 1 DAY) AS g(d))
SELECT ticker, strftime(d, '%Y-%m-%d') AS "Date" FROM days
WHERE {business_day_sql('d')}
  AND NOT EXISTS (SELECT 1 FROM clean_bars c WHERE c.ticker = days.ticker AND c."Date" = strftime(d, '%Y-%m-%d'))
"""

COVERAGE_MODE_SQL = f"""
WITH {CLEAN_BARS_CTE},
span AS (SELECT CAST(min("Date") AS DATE) AS s, CAST(max("Date") AS DATE) AS e FROM clean_bars),
nb AS (SELECT count(*) AS n FROM span, generate_series(span.s, span.e, INTERVAL 1 DAY) AS g(d)
       WHERE {business_day_sql('CAST(g.d AS DATE)')}),
per AS (SELECT ticker, count(DISTINCT "Date") AS n_days FROM clean_bars GROUP BY ALL)
SELECT ticker, n_days, nb.n AS n_business_days, n_days / nb.n AS coverage,
       CASE WHEN n_days / nb.n > 0.9 THEN 'missing_days' ELSE 'full_reload' END AS mode
FROM per, nb
"""

_TICKER_SUMMARY_BODY = f"""
per AS (
  SELECT ticker, count(DISTINCT "Date") AS n_dates, min("Date") AS min_date, max("Date") AS max_date,
         avg(CAST(quality AS DOUBLE)) AS prop_quality, avg(CAST(pass_max_gap AS DOUBLE)) AS prop_pass_max_gap,
         avg(CAST(pass_missing_count AS DOUBLE)) AS prop_pass_missing_count,
         avg(CAST(pass_item_count AS DOUBLE)) AS prop_pass_item_count,
         avg(CAST(quality AS DOUBLE)) AS mean_quality, avg(max_gap) AS mean_max_gap,
         avg(missing_count) AS mean_missing_count, avg(item_count) AS mean_item_count
  FROM day_quality GROUP BY ALL),
expected AS (
  SELECT per.ticker, strftime(CAST(g.d AS DATE), '%Y-%m-%d') AS "Date"
  FROM per, generate_series(CAST(per.min_date AS DATE), CAST(per.max_date AS DATE), INTERVAL 1 DAY) AS g(d)
  WHERE {business_day_sql('CAST(g.d AS DATE)')}),
gaps AS (
  SELECT e.ticker, count(*) AS n_business,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM day_quality q WHERE q.ticker = e.ticker AND q."Date" = e."Date"))
           AS n_date_gaps
  FROM expected e GROUP BY ALL),
meta AS (SELECT DISTINCT ticker, etf, bear FROM ticker_meta)
SELECT per.ticker, n_dates, min_date, max_date, COALESCE(n_date_gaps, 0) AS n_date_gaps,
       COALESCE(n_date_gaps, 0) / n_business AS prop_date_gap, prop_quality, prop_pass_max_gap,
       prop_pass_missing_count, prop_pass_item_count, mean_quality, mean_max_gap, mean_missing_count,
       mean_item_count, meta.etf, meta.bear
FROM per LEFT JOIN gaps ON per.ticker = gaps.ticker LEFT JOIN meta ON per.ticker = meta.ticker
"""

TICKER_SUMMARIES_SQL = (DAY_QUALITY_SQL.replace("\nSELECT ticker, \"Date\", max_gap < 13", ",\nday_quality AS (\nSELECT ticker, \"Date\", max_gap < 13", 1).rstrip()
                        + "\n),\n" + _TICKER_SUMMARY_BODY)

FILTERED_TICKER_SUMMARIES_SQL = f"""
SELECT ticker, n_dates, prop_date_gap, prop_quality, mean_quality, etf, bear
FROM ({TICKER_SUMMARIES_SQL}) WHERE prop_date_gap < 0.1
"""

TICKER_METADATA_SQL = "SELECT DISTINCT ticker, etf, bear FROM ticker_meta"

_RAW_BUSINESS = f"""WITH {DEDUPE_BARS_CTE},
biz AS (SELECT *, {open_epoch_sql('CAST("Date" AS DATE)')} AS open_ts FROM dedupe_bars
        WHERE {business_day_sql('CAST("Date" AS DATE)')})"""

RAW_DAY_GAPS_SQL = f"""
{_RAW_BUSINESS},
s AS (SELECT ticker, "Date", ("Timestamp" - lag("Timestamp") OVER (PARTITION BY ticker, "Date" ORDER BY "Timestamp")) / 60.0 - 1
        AS missing
      FROM biz WHERE "Timestamp" >= open_ts AND "Timestamp" < open_ts + 23400)
SELECT ticker, "Date", max(missing) AS max_missing, sum(missing) AS sum_missing FROM s GROUP BY ALL
"""

HOUR_GAP_PROFILE_SQL = f"""
{_RAW_BUSINESS},
g AS (SELECT ticker, "Date", CAST(("Timestamp" % 86400) // 3600 AS INTEGER) AS hour,
             ("Timestamp" - lag("Timestamp") OVER (PARTITION BY ticker, "Date" ORDER BY "Timestamp")) / 60.0 AS gap_minutes
      FROM biz)
SELECT ticker, "Date", hour, gap_minutes, count(*) AS n FROM g WHERE gap_minutes IS NOT NULL GROUP BY ALL
"""

DAY_PASS_LEGACY_SQL = f"""
{_RAW_BUSINESS},
g AS (SELECT ticker, "Date",
             ("Timestamp" - lag("Timestamp") OVER (PARTITION BY ticker, "Date" ORDER BY "Timestamp")) / 60.0 AS gap
      FROM biz WHERE "Timestamp" > open_ts AND "Timestamp" < open_ts + 23400),
d AS (SELECT ticker, "Date", count(gap) AS n_session, max(gap) AS max_gap_min FROM g GROUP BY ALL)
SELECT ticker, "Date", n_session, max_gap_min,
       COALESCE(max_gap_min <= 15, TRUE) AND n_session >= 368 AS quality_pass
FROM d
"""

OPENING_DATA_CHECK_SQL = f"""
{_RAW_BUSINESS}
SELECT ticker, "Date", count(DISTINCT "Timestamp") FILTER (WHERE "Timestamp" >= open_ts AND "Timestamp" < open_ts + 1800)
         AS n_open,
       count(DISTINCT "Timestamp") FILTER (WHERE "Timestamp" >= open_ts AND "Timestamp" < open_ts + 1800) >= 30
         AS has_opening_data
FROM biz GROUP BY ALL
"""

INCOMPLETE_DAYS_SQL = f"""
{_RAW_BUSINESS},
span AS (SELECT CAST(min("Date") AS DATE) AS s, CAST(max("Date") AS DATE) AS e FROM biz),
tickers AS (SELECT DISTINCT ticker FROM dedupe_bars),
days AS (SELECT strftime(CAST(g.d AS DATE), '%Y-%m-%d') AS "Date" FROM span, generate_series(span.s, span.e, INTERVAL 1 DAY) AS g(d)
         WHERE {business_day_sql('CAST(g.d AS DATE)')}),
counts AS (SELECT ticker, "Date", count(*) AS n FROM biz GROUP BY ALL)
SELECT t.ticker, d."Date", COALESCE(c.n, 0) AS n_rows
FROM tickers t CROSS JOIN days d LEFT JOIN counts c ON c.ticker = t.ticker AND c."Date" = d."Date"
WHERE COALESCE(c.n, 0) < 140
"""
