"""Typed raw vendor bars, their validation, and version-aware deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minuteflow.config import broadcast_if_small
from minuteflow.functions.timefmt import parse_utc_datetime

# Date given to lines whose Datetime text is missing or unparsable.
SENTINEL_DATE = "2000-12-31"

RAW_VALUE_COLUMNS = ["Timestamp", "Datetime", "Open", "High", "Low", "Close", "Volume"]


def ticker_of_file(file_name_col: str = "file_name"):
    """Ticker = the file name before its first '-' (case kept)."""
    return F.substring_index(F.col(file_name_col), "-", 1)


def skip_nameless_files(lines: DataFrame) -> DataFrame:
    """Drop lines of files fetched for the empty ticker (name starts with '-')."""
    return lines.where(~F.col("file_name").startswith("-"))


def typed_values() -> dict:
    """Typed line values, as expressions over the raw columns.

    Datetime is the strict UTC parse of the text; Date is the text's day, or
    the sentinel day when it does not parse; prices become doubles; Volume
    truncates to a long with null as 0.
    """
    parsed = parse_utc_datetime(F.col("Datetime"))
    return {
        "Datetime": parsed,
        "Date": F.coalesce(F.when(parsed.isNotNull(), F.substring("Datetime", 1, 10)), F.lit(SENTINEL_DATE)),
        **{f"{c}_o": F.col(c).cast("double") for c in ["Open", "High", "Low", "Close"]},
        "Volume": F.coalesce(F.col("Volume").try_cast("long"), F.lit(0).cast("long")),
    }


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed vendor lines with ticker and date, keeping `file_id` and `Timestamp_raw`.

    Timestamp truncates toward zero; the other values are `typed_values`.
    """
    return skip_nameless_files(lines).select(
        ticker_of_file().alias("ticker"),
        "file_id", "file_name", "Index",
        F.col("Timestamp").try_cast("long").alias("Timestamp"),
        F.col("Timestamp").alias("Timestamp_raw"),
        *[expr.alias(name) for name, expr in typed_values().items()],
    )


def read_vendor_bars(lines: DataFrame) -> DataFrame:
    """Typed raw bars before any cleaning or deduplication (repeated lines stay)."""
    return typed_lines(lines).select("ticker", "file_name", "Index", "Timestamp", "Datetime", "Date",
                                     "Open_o", "High_o", "Low_o", "Close_o", "Volume")


def bad_datetime_report(lines: DataFrame) -> DataFrame:
    """Every vendor line, of any file, whose Datetime text is missing or does not parse."""
    return (lines.where(parse_utc_datetime(F.col("Datetime")).isNull())
            .select("file_name", "Index", "Datetime"))


def validation_report(lines: DataFrame) -> DataFrame:
    """Per raw column: rows seen and rows whose value is missing or of the wrong type.

    One aggregation pass over the lines; the single result row is unpivoted
    into one row per column.
    """
    rows = skip_nameless_files(lines)
    problem = {c: F.col(c).isNull() for c in RAW_VALUE_COLUMNS}
    problem["Datetime"] = parse_utc_datetime(F.col("Datetime")).isNull()
    totals = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(c) for c, cond in problem.items()],
    )
    return totals.unpivot("n_rows", RAW_VALUE_COLUMNS, "column", "n_problem").select(
        "column", "n_rows", F.col("n_problem").cast("long"))


def with_fetch_time(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each line's file arrival time (`fetched_at`) for version ordering."""
    # file_id is the listing's key (one row per fetched file), so this join never multiplies lines.
    arrivals = broadcast_if_small(files.select("file_id", "fetched_at"))
    return typed.join(arrivals, on="file_id", how="left")


def dedupe_bars(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One raw bar per (ticker, Timestamp), from the newest delivering file.

    Order of preference: later `fetched_at`, then larger `file_id`, then
    larger `Index`; exact repeats collapse.  Lines are shuffled raw on the
    key; typing (the datetime parse and casts) happens inside the
    aggregation, so it runs spread over the reduce tasks.
    """
    keyed = skip_nameless_files(lines).where(F.col("Timestamp").isNotNull()).select(
        ticker_of_file().alias("ticker"), F.col("Timestamp").try_cast("long").alias("Timestamp"),
        "file_id", "Index", "Datetime", "Open", "High", "Low", "Close", "Volume")
    timed = with_fetch_time(keyed.repartition("ticker", "Timestamp"), files)
    typed = typed_values()
    values = ["Date", "Open_o", "High_o", "Low_o", "Close_o", "Volume"]
    best = F.max(F.struct(F.col("fetched_at"), F.col("file_id"), F.col("Index"),
                          *[typed[c].alias(c) for c in values])).alias("_best")
    out = timed.groupBy("ticker", "Timestamp").agg(best)
    return out.select("ticker", "Timestamp", *[F.col("_best")[c].alias(c) for c in ["Date", "file_id"] + values[1:]])


# Reference SQL (DuckDB, over the raw tables as views) for the typed lines
# every other statement builds on.
TYPED_LINES_CTE = r"""
typed_lines AS (
  SELECT split_part(file_name, '-', 1) AS ticker, file_id, file_name, "Index",
         "Timestamp" AS ts_raw, Datetime AS dt_text,
         CASE WHEN regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(Datetime, '%Y-%m-%d %H:%M:%S') END AS dt,
         CAST("Open" AS DOUBLE) AS Open_o, CAST("High" AS DOUBLE) AS High_o,
         CAST("Low" AS DOUBLE) AS Low_o, CAST("Close" AS DOUBLE) AS Close_o,
         COALESCE(TRY_CAST(trunc("Volume") AS BIGINT), 0) AS Volume
  FROM vendor_bars
  WHERE NOT starts_with(file_name, '-')
)"""

READ_VENDOR_BARS_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT ticker, file_name, "Index", CAST(trunc(ts_raw) AS BIGINT) AS "Timestamp", dt AS Datetime,
       COALESCE(strftime(dt, '%Y-%m-%d'), '2000-12-31') AS "Date",
       Open_o, High_o, Low_o, Close_o, Volume
FROM typed_lines
"""

BAD_DATETIME_REPORT_SQL = r"""
SELECT file_name, "Index", Datetime
FROM vendor_bars
WHERE NOT COALESCE(regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND try_strptime(Datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE)
"""

VALIDATION_REPORT_SQL = r"""
WITH v AS (SELECT * FROM vendor_bars WHERE NOT starts_with(file_name, '-')),
counts AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE "Timestamp" IS NULL) AS c_ts,
         count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(Datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                AND try_strptime(Datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE)) AS c_dt,
         count(*) FILTER (WHERE "Open" IS NULL) AS c_open, count(*) FILTER (WHERE "High" IS NULL) AS c_high,
         count(*) FILTER (WHERE "Low" IS NULL) AS c_low, count(*) FILTER (WHERE "Close" IS NULL) AS c_close,
         count(*) FILTER (WHERE "Volume" IS NULL) AS c_vol
  FROM v)
SELECT 'Timestamp' AS "column", n_rows, c_ts AS n_problem FROM counts UNION ALL
SELECT 'Datetime', n_rows, c_dt FROM counts UNION ALL
SELECT 'Open', n_rows, c_open FROM counts UNION ALL
SELECT 'High', n_rows, c_high FROM counts UNION ALL
SELECT 'Low', n_rows, c_low FROM counts UNION ALL
SELECT 'Close', n_rows, c_close FROM counts UNION ALL
SELECT 'Volume', n_rows, c_vol FROM counts
"""

DEDUPE_BARS_CTE = f"""{TYPED_LINES_CTE},
dedupe_bars AS (
  SELECT ticker, "Timestamp", "Date", file_id, Open_o, High_o, Low_o, Close_o, Volume FROM (
    SELECT t.ticker, CAST(trunc(t.ts_raw) AS BIGINT) AS "Timestamp",
           COALESCE(strftime(t.dt, '%Y-%m-%d'), '2000-12-31') AS "Date", t.file_id,
           t.Open_o, t.High_o, t.Low_o, t.Close_o, t.Volume,
           row_number() OVER (PARTITION BY t.ticker, CAST(trunc(t.ts_raw) AS BIGINT)
                              ORDER BY f.fetched_at DESC NULLS LAST, t.file_id DESC, t."Index" DESC,
                                       "Date" DESC, t.Open_o DESC NULLS LAST, t.High_o DESC NULLS LAST,
                                       t.Low_o DESC NULLS LAST, t.Close_o DESC NULLS LAST, t.Volume DESC) AS rk
    FROM typed_lines t LEFT JOIN vendor_files f ON t.file_id = f.file_id
    WHERE t.ts_raw IS NOT NULL)
  WHERE rk = 1
)"""

DEDUPE_BARS_SQL = f"WITH {DEDUPE_BARS_CTE}\nSELECT * FROM dedupe_bars"
