"""Per-bar window features within each ticker-day.

Every feature is a window over `partitionBy(ticker, Date).orderBy(Timestamp)`;
the clean table is already hash-partitioned that way, so these add a sort at
most.  Gaussian smoothing is a convolution with reflected edges, which has
no efficient columnar form (hundreds of weighted terms per row), so it runs
as numpy over one ticker-day per call, many days per Arrow batch (`daywise.map_days`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minuteflow.functions import kernels
from minuteflow.functions.timefmt import SESSION_SECONDS, open_epoch_sql
from minuteflow.operators.calendar import business_day_sql, business_days_only, with_session_bounds
from minuteflow.operators.clean import CLEAN_BARS_CTE
from minuteflow.operators.daywise import map_days
from minuteflow.operators.raw import DEDUPE_BARS_CTE

FORWARD_WINDOWS = [10, 20, 50, 75, 100, 150, 200]


def day_window(order: str = "Timestamp", apart=()):
    return Window.partitionBy("ticker", "Date", *apart).orderBy(order)


def gap_minutes(bars: DataFrame) -> DataFrame:
    w = day_window()
    return bars.select("ticker", "Timestamp", ((F.col("Timestamp") - F.lag("Timestamp").over(w)) / 60.0).alias("gap"))


def first_difference(bars: DataFrame, column: str = "Close") -> DataFrame:
    w = day_window()
    return bars.select("ticker", "Timestamp", (F.col(column) - F.lag(column).over(w)).alias("diff"))


def span_slope_expr(column: str = "Close", span: int = 9, first_row: int = 11):
    """1000 * (x[r] - x[r-span]) / minutes between, for 1-based rows r >= first_row."""
    w = day_window()
    delta = F.col(column) - F.lag(column, span).over(w)
    minutes = (F.col("Timestamp") - F.lag("Timestamp", span).over(w)) / 60.0
    return F.when(F.row_number().over(w) >= first_row, F.lit(1000.0) * delta / minutes)


def span_slope(bars: DataFrame, column: str = "Close", span: int = 9) -> DataFrame:
    return bars.select("ticker", "Timestamp", span_slope_expr(column, span).alias("slope"))


def with_forward_span_max(df: DataFrame, column: str, longest: int, prefix: str = "_span", apart=()) -> tuple[DataFrame, int]:
    """Add `{prefix}{k}` = max of rows i..i+2^k-1 of the day (nulls skipped), k up to log2(longest).

    A sparse table built by doubling: each level is the `greatest` of the
    level below and its `lead` by 2^k, so every row costs O(log w) instead
    of the O(w) a sliding max frame re-evaluates per row.  All levels use the
    same window, so the day's sort is done once.
    """
    w = day_window(apart=apart)
    top, below = 0, column
    while (1 << (top + 1)) <= longest:
        level = f"{prefix}{top + 1}"
        df = df.withColumn(level, F.greatest(F.col(below), F.lead(below, 1 << top).over(w)))
        top, below = top + 1, level
    # Last, so that the day's sort does not hold the values twice.
    return df.withColumn(f"{prefix}0", F.col(column)), top


def range_max_ahead(first: int, size: int, prefix: str = "_span", apart=()) -> Column:
    """max of rows i+first .. i+first+size-1 from the sparse table (two overlapping blocks)."""
    w = day_window(apart=apart)
    level = size.bit_length() - 1
    block = f"{prefix}{level}"

    def at(offset: int) -> Column:
        return F.col(block) if offset == 0 else F.lead(block, offset).over(w)
    if size == 1 << level:
        return at(first)
    return F.greatest(at(first), at(first + size - (1 << level)))


def forward_max_features(bars: DataFrame, windows=FORWARD_WINDOWS, column: str = "Close",
                         keep=("ticker", "Timestamp"), ahead: bool = False, apart=()) -> DataFrame:
    """max_w = max of the next w values (current excluded) minus the current one.

    Null unless all w next rows exist with non-null values and the current
    value is non-null: the running count of non-null values must grow by
    exactly w from row i to row i+w.  `ahead` adds the maxima themselves as
    ahead_w: they stay the same over many rows, so stored tables hold them in place of max_w.  Bars that differ in a
    column named in `apart` belong to different days.
    """
    staged, _ = with_forward_span_max(bars.select(*dict.fromkeys([*keep, "ticker", "Date", "Timestamp", *apart, column])),
                                      column, max(windows), apart=apart)
    w = day_window(apart=apart)
    staged = staged.withColumn("_seen", F.count(F.col(column)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    for size in windows:
        full = (F.lead("_seen", size).over(w) - F.col("_seen")) == size
        staged = staged.withColumn(f"ahead_{size}", F.when(full, range_max_ahead(1, size, apart=apart)))
    gains = [(F.col(f"ahead_{size}") - F.col(column)).alias(f"max_{size}") for size in windows]
    return staged.select(*keep, *gains, *([f"ahead_{size}" for size in windows] if ahead else []))


def forward_max_hold(bars: DataFrame, horizon: int = 65, column: str = "Close",
                     keep=("ticker", "Timestamp")) -> DataFrame:
    """max(values of rows i..i+horizon-1 that exist) - value i; shorter at day end."""
    staged, _ = with_forward_span_max(bars.select(*dict.fromkeys([*keep, "ticker", "Date", "Timestamp", column])),
                                      column, horizon)
    return staged.select(*keep, (range_max_ahead(0, horizon) - F.col(column)).alias("hold_max"))


def _smooth_day(sigmas, column):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Timestamp")
        x = pdf[column].to_numpy(dtype=np.float64, na_value=np.nan)
        out = pd.DataFrame({"ticker": pdf["ticker"].to_numpy(), "Timestamp": pdf["Timestamp"].to_numpy()})
        has_null = bool(np.isnan(x).any())
        for s in sigmas:
            out[f"gauss{s}"] = np.full(len(x), np.nan) if has_null else kernels.gaussian_smooth(x, s)
        return out
    return run


def _with_nulls(df: DataFrame, cols) -> DataFrame:
    """NaN (pandas 'missing') becomes null in the listed double columns."""
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def gaussian_smooth(bars: DataFrame, sigmas=kernels.SMOOTHING_SIGMAS, column: str = "Close") -> DataFrame:
    """gauss{s} per bar: the day's closes smoothed with reflected edges (null if any close is null)."""
    schema = "ticker string, Timestamp long, " + ", ".join(f"gauss{s} double" for s in sigmas)
    out = map_days(bars.select("ticker", "Date", "Timestamp", column), _smooth_day(sigmas, column), schema)
    return _with_nulls(out, [f"gauss{s}" for s in sigmas])


def _causal_day(sigma, column):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Timestamp")
        x = pdf[column].to_numpy(dtype=np.float64, na_value=np.nan)
        y = kernels.gaussian_causal(np.nan_to_num(x), sigma)
        seen_null = np.concatenate([[False], np.cumsum(np.isnan(x))[:-1] > 0]) if len(x) else np.array([], bool)
        y[seen_null] = np.nan
        return pd.DataFrame({"ticker": pdf["ticker"].to_numpy(), "Timestamp": pdf["Timestamp"].to_numpy(),
                             "gauss_causal": y})
    return run


def gaussian_causal(bars: DataFrame, sigma: float = 3, column: str = "Close") -> DataFrame:
    """Smoothed close from earlier bars only: filter of rows 0..i-1, last element."""
    out = map_days(bars.select("ticker", "Date", "Timestamp", column), _causal_day(sigma, column),
                   "ticker string, Timestamp long, gauss_causal double")
    return _with_nulls(out, ["gauss_causal"])


def _blend_day(base_sigma, column, n_tail):
    weights = kernels.tail_blend_weights(n_tail)
    blend_sigmas = list(range(2, 2 + weights.shape[1]))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Timestamp")
        x = pdf[column].to_numpy(dtype=np.float64, na_value=np.nan)
        n = len(x)
        if np.isnan(x).any():
            y = np.full(n, np.nan)
        else:
            y = kernels.gaussian_smooth(x, base_sigma)
            smooth = np.stack([kernels.gaussian_smooth(x, s) for s in blend_sigmas], axis=1)
            for r in range(min(n_tail, n)):
                y[n - 1 - r] = float(smooth[n - 1 - r] @ weights[r])
        return pd.DataFrame({"ticker": pdf["ticker"].to_numpy(), "Timestamp": pdf["Timestamp"].to_numpy(),
                             "blended": y})
    return run


def tail_blend(bars: DataFrame, base_sigma: float = 20, n_tail: int = 16, column: str = "Close") -> DataFrame:
    """Wide smoothing whose last `n_tail` values are blends of narrow smoothings.

    A wide Gaussian lags at the end of a day; the last rows are replaced by a
    weighted blend of sigma 2..9 smoothings, shifting weight to narrower
    kernels near the end (weights from `kernels.tail_blend_weights`).
    """
    out = map_days(bars.select("ticker", "Date", "Timestamp", column), _blend_day(base_sigma, column, n_tail),
                   "ticker string, Timestamp long, blended double")
    return _with_nulls(out, ["blended"])


def day_line_fit(bars: DataFrame, column: str = "Close") -> DataFrame:
    """Orthogonal-distance line of closes against row number, and mean |residual|."""
    w = day_window()
    rows = bars.where(F.col(column).isNotNull()).select(
        "ticker", "Date", (F.row_number().over(w) - 1).cast("double").alias("x"), F.col(column).alias("y"))
    whole = Window.partitionBy("ticker", "Date")
    sxx, syy, sxy = (F.var_pop("x").over(whole), F.var_pop("y").over(whole), F.covar_pop("x", "y").over(whole))
    rows = rows.select("*", sxx.alias("sxx"), syy.alias("syy"), sxy.alias("sxy"),
                       F.avg("x").over(whole).alias("mx"), F.avg("y").over(whole).alias("my"))
    slope = F.when(F.col("sxy") != 0,
                   (F.col("syy") - F.col("sxx") + F.sqrt((F.col("syy") - F.col("sxx")) ** 2 + 4 * F.col("sxy") ** 2))
                   / (2 * F.col("sxy"))).when(F.col("sxx") >= F.col("syy"), F.lit(0.0))
    rows = rows.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    resid = F.abs(F.col("y") - (F.col("slope") * F.col("x") + F.col("intercept")))
    return rows.groupBy("ticker", "Date").agg(
        F.count(F.lit(1)).alias("n"), F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.avg(resid).alias("residuals_mean"))


def day_shape_stats(bars: DataFrame, column: str = "Close") -> DataFrame:
    """Least-squares trend of closes on row number and excess kurtosis of close changes."""
    w = day_window()
    rows = bars.select("ticker", "Date", (F.row_number().over(w) - 1).cast("double").alias("x"),
                       F.col(column).alias("y"), (F.col(column) - F.lag(column).over(w)).alias("d"))
    return rows.groupBy("ticker", "Date").agg(
        F.regr_slope("y", "x").alias("ls_slope"), F.regr_intercept("y", "x").alias("ls_intercept"),
        F.when(F.var_pop("d") > 0, F.kurtosis("d")).alias("kurtosis"))


def session_segment(bars: DataFrame, holidays: DataFrame, session_seconds: int = SESSION_SECONDS) -> DataFrame:
    """'pre', 'regular' (both bounds inclusive) or 'post' per bar of a business day."""
    rows = with_session_bounds(business_days_only(bars, holidays), "Date", session_seconds)
    seg = (F.when(F.col("Timestamp") < F.col("open_ts"), "pre")
           .when(F.col("Timestamp") <= F.col("close_ts"), "regular").otherwise("post"))
    return rows.select("ticker", "Timestamp", seg.alias("segment"))


def first_n_rows_per_day(bars: DataFrame, n: int = 360) -> DataFrame:
    ranked = bars.withColumn("_rank", F.row_number().over(day_window()))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def good_hours_filter(raw: DataFrame, holidays: DataFrame, anchor_hour: int = 15, min_rows: int = 47,
                      max_gap_minutes: float = 4, opening_seconds: int = 1800) -> DataFrame:
    """Rows in the day's contiguous block of well-covered UTC hours around `anchor_hour`,
    plus the opening half hour.

    An hour is ok with at least `min_rows` bars and no gap above
    `max_gap_minutes` between its consecutive bars.  Good hours extend from
    the anchor hour outward in both directions while every hour is ok.
    """
    rows = with_session_bounds(business_days_only(raw, holidays), "Date")
    rows = rows.withColumn("hour", ((F.col("Timestamp") % 86400) / 3600).cast("int"))
    hour = Window.partitionBy("ticker", "Date", "hour")
    rows = rows.withColumn("_gap", (F.col("Timestamp") - F.lag("Timestamp").over(hour.orderBy("Timestamp"))) / 60.0)
    ok = (F.count(F.lit(1)).over(hour) >= min_rows) & (F.coalesce(F.max("_gap").over(hour), F.lit(0.0)) <= max_gap_minutes)
    rows = rows.withColumn("_ok", F.when(ok, F.col("hour")))
    rows = rows.withColumn("_good", F.collect_set("_ok").over(Window.partitionBy("ticker", "Date")))
    joined_on = F.forall(F.sequence("hour", F.lit(anchor_hour)), lambda h: F.array_contains("_good", h))
    opening = (F.col("Timestamp") >= F.col("open_ts")) & (F.col("Timestamp") < F.col("open_ts") + opening_seconds)
    return rows.where(joined_on | opening).select("ticker", "Timestamp", "Close_o")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAY = 'PARTITION BY ticker, "Date" ORDER BY "Timestamp"'

GAP_MINUTES_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT ticker, "Timestamp", ("Timestamp" - lag("Timestamp") OVER ({_DAY})) / 60.0 AS gap FROM clean_bars
"""

FIRST_DIFFERENCE_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT ticker, "Timestamp", "Close" - lag("Close") OVER ({_DAY}) AS diff FROM clean_bars
"""

SPAN_SLOPE_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT ticker, "Timestamp",
       CASE WHEN row_number() OVER ({_DAY}) >= 11
            THEN 1000.0 * ("Close" - lag("Close", 9) OVER ({_DAY}))
                 / (("Timestamp" - lag("Timestamp", 9) OVER ({_DAY})) / 60.0) END AS slope
FROM clean_bars
"""


def _forward_max_sql(w: int) -> str:
    frame = f"({_DAY} ROWS BETWEEN 1 FOLLOWING AND {w} FOLLOWING)"
    return f"CASE WHEN count(\"Close\") OVER {frame} = {w} THEN max(\"Close\") OVER {frame} - \"Close\" END AS max_{w}"


FORWARD_MAX_FEATURES_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT ticker, "Timestamp", {", ".join(_forward_max_sql(w) for w in FORWARD_WINDOWS)} FROM clean_bars
"""

# The clean bars with the forward maxima merged in by (ticker, Timestamp), as a CTE named feature_table.
FEATURE_TABLE_CTE = f"""{CLEAN_BARS_CTE},
forward_max AS (
  SELECT ticker, "Timestamp", {", ".join(_forward_max_sql(w) for w in FORWARD_WINDOWS)} FROM clean_bars),
feature_table AS (
  SELECT c.*, {", ".join(f"f.max_{w}" for w in FORWARD_WINDOWS)}
  FROM clean_bars c LEFT JOIN forward_max f ON f.ticker = c.ticker AND f."Timestamp" = c."Timestamp")"""

FORWARD_MAX_HOLD_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT ticker, "Timestamp", max("Close") OVER ({_DAY} ROWS BETWEEN CURRENT ROW AND 64 FOLLOWING) - "Close" AS hold_max
FROM clean_bars
"""

SESSION_SEGMENT_SQL = f"""
WITH {CLEAN_BARS_CTE},
b AS (SELECT ticker, "Timestamp", {open_epoch_sql('CAST("Date" AS DATE)')} AS open_ts FROM clean_bars
      WHERE {business_day_sql('CAST("Date" AS DATE)')})
SELECT ticker, "Timestamp", CASE WHEN "Timestamp" < open_ts THEN 'pre'
                                 WHEN "Timestamp" <= open_ts + 23400 THEN 'regular' ELSE 'post' END AS segment
FROM b
"""

FIRST_N_ROWS_PER_DAY_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER ({_DAY}) AS rk FROM clean_bars) WHERE rk <= 360
"""

DAY_SHAPE_STATS_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (SELECT ticker, "Date", CAST(row_number() OVER ({_DAY}) - 1 AS DOUBLE) AS x, "Close" AS y,
             "Close" - lag("Close") OVER ({_DAY}) AS d FROM clean_bars)
SELECT ticker, "Date", regr_slope(y, x) AS ls_slope, regr_intercept(y, x) AS ls_intercept,
       CASE WHEN var_pop(d) > 0 THEN kurtosis_pop(d) END AS kurtosis
FROM r GROUP BY ALL
"""

DAY_LINE_FIT_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (SELECT ticker, "Date", CAST(row_number() OVER ({_DAY}) - 1 AS DOUBLE) AS x, "Close" AS y
      FROM clean_bars WHERE "Close" IS NOT NULL),
s AS (SELECT ticker, "Date", count(*) AS n, var_pop(x) AS sxx, var_pop(y) AS syy, covar_pop(x, y) AS sxy,
             avg(x) AS mx, avg(y) AS my FROM r GROUP BY ALL),
f AS (SELECT *, CASE WHEN sxy <> 0 THEN (syy - sxx + sqrt((syy - sxx) ^ 2 + 4 * sxy ^ 2)) / (2 * sxy)
                     WHEN sxx >= syy THEN 0.0 END AS slope FROM s)
SELECT f.ticker, f."Date", f.n, f.slope, f.my - f.slope * f.mx AS intercept,
       avg(abs(r.y - (f.slope * r.x + (f.my - f.slope * f.mx)))) AS residuals_mean
FROM f JOIN r ON f.ticker = r.ticker AND f."Date" = r."Date"
GROUP BY f.ticker, f."Date", f.n, f.slope, f.my, f.mx
"""

_HOURS = 'PARTITION BY ticker, "Date", hour ORDER BY "Timestamp"'

GOOD_HOURS_FILTER_SQL = f"""
WITH {DEDUPE_BARS_CTE},
r AS (SELECT ticker, "Date", "Timestamp", Close_o, CAST(trunc(("Timestamp" % 86400) / 3600) AS INTEGER) AS hour,
             {open_epoch_sql('CAST("Date" AS DATE)')} AS open_ts
      FROM dedupe_bars WHERE {business_day_sql('CAST("Date" AS DATE)')}),
g AS (SELECT ticker, "Date", hour, ("Timestamp" - lag("Timestamp") OVER ({_HOURS})) / 60.0 AS gap FROM r),
ok AS (SELECT ticker, "Date", hour FROM g GROUP BY ALL HAVING count(*) >= 47 AND COALESCE(max(gap), 0) <= 4),
up AS (SELECT ticker, "Date", hour FROM (
         SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY hour) AS rk FROM ok WHERE hour >= 15)
       WHERE hour - 14 = rk),
down AS (SELECT ticker, "Date", hour FROM (
           SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY hour DESC) AS rk FROM ok WHERE hour <= 15)
         WHERE 16 - hour = rk),
good AS (SELECT * FROM up UNION SELECT * FROM down)
SELECT r.ticker, r."Timestamp", r.Close_o FROM r
WHERE EXISTS (SELECT 1 FROM good WHERE good.ticker = r.ticker AND good."Date" = r."Date" AND good.hour = r.hour)
   OR (r."Timestamp" >= r.open_ts AND r."Timestamp" < r.open_ts + 1800)
"""
