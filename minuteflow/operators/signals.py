"""Searches and trading-rule intervals over the bars of each ticker-day.

State machines are rewritten as window passes (gaps and islands, running
counts, nearest-later lookups over a descending window), so they run in
the JVM inside one sort per ticker-day.  The greedy non-overlapping run
search is a fold over the day's qualified rows (`aggregate` on an array
bounded by the bars of one day).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minuteflow.functions import kernels
from minuteflow.operators.clean import CLEAN_BARS_CTE
from minuteflow.operators.daywise import map_days
from minuteflow.operators.features import day_window, span_slope_expr
from minuteflow.functions.timefmt import utc_date

INTERVAL_COLUMNS = ["ticker", "Date", "row_n_bought", "row_n_sold", "bought_time", "sold_time",
                    "bought_price", "sold_price", "per_gain"]


def with_row_numbers(bars: DataFrame, name: str = "row_n") -> DataFrame:
    """0-based row position within the ticker-day, in Timestamp order."""
    return bars.withColumn(name, (F.row_number().over(day_window()) - 1).cast("int"))


# ---------------------------------------------------------------- monotone runs

def monotone_run_flag(bars: DataFrame, m: int = 40, column: str = "Close") -> DataFrame:
    """qualified(c): c >= m + 1 and the values of rows c-m..c-1 are non-null and non-decreasing.

    streak(r) = length of the non-decreasing, non-null run ending at row r,
    from the last break before it (running max); qualified(c) = streak(c-1) >= m.
    """
    w = day_window()
    x, prev = F.col(column), F.lag(column).over(w)
    rn = F.row_number().over(w) - 1
    staged = bars.select("*", rn.cast("int").alias("_c"),
                         (x.isNull() | prev.isNull() | (x < prev)).alias("_break"))
    last_break = F.max(F.when(F.col("_break"), F.col("_c"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    streak = F.when(x.isNull(), F.lit(0)).otherwise(F.col("_c") - last_break + 1)
    staged = staged.withColumn("_streak", streak)
    qualified = (F.col("_c") >= m + 1) & (F.coalesce(F.lag("_streak").over(w), F.lit(0)) >= m)
    return staged.withColumn("qualified", qualified).drop("_break", "_streak")


def monotone_search(bars: DataFrame, m: int = 40, column: str = "Close") -> DataFrame:
    """Greedy non-overlapping rising runs per ticker-day, as (start, end) time intervals.

    Qualified rows are folded in increasing c: a row is a hit when it lies at
    least m + 1 rows after the previous hit.
    """
    flagged = monotone_run_flag(bars, m, column)
    w = day_window()
    flagged = flagged.withColumn("_start_ts", F.lag("Timestamp", m).over(w))
    cands = flagged.where("qualified").select(
        "ticker", "Date", F.struct(F.col("_c").alias("c"), F.col("_start_ts").alias("start"),
                                   F.col("Timestamp").alias("end")).alias("q"))
    per_day = cands.groupBy("ticker", "Date").agg(F.sort_array(F.collect_list("q")).alias("qs"))
    hit_type = "array<struct<c:int,start:bigint,end:bigint>>"
    init = F.struct(F.lit(-(10 ** 9)).alias("last"), F.expr(f"cast(array() as {hit_type})").alias("hits"))

    def step(acc, q):
        take = q["c"] >= acc["last"] + (m + 1)
        return F.when(take, F.struct(q["c"].alias("last"), F.concat(acc["hits"], F.array(q)).alias("hits"))
                      ).otherwise(acc)

    folded = per_day.select("ticker", "Date", F.aggregate("qs", init, step)["hits"].alias("hits"))
    hits = folded.select("ticker", "Date", F.explode("hits").alias("h"))
    return hits.select("ticker", "Date", F.col("h.start").alias("start"), F.col("h.end").alias("end"),
                       F.col("h.c").alias("end_row"), utc_date(F.col("h.end")).alias("hit_date"))


def monotone_outcomes(bars: DataFrame, m: int = 40, horizon: int = 65, take_profit: float = 0.15, stop_loss: float = -1.0,
                      lookback: int = 20, column: str = "Close") -> DataFrame:
    """Hits of `monotone_search` with all that follows them: fixed exit, change before the hit, and best gain ahead.

    A day's values are gathered once, with at most one row a second of trading, so hits are found and followed up
    without a join.  The columns mean what `outcome_fixed`, `tail_move` and `features.forward_max_hold` say.
    """
    rows = monotone_run_flag(bars, m, column)
    row = F.struct(F.col("_c").alias("c"), F.col("Timestamp").alias("t"), F.col(column).alias("x"), "qualified")
    days = (rows.groupBy("ticker", "Date").agg(F.sort_array(F.collect_list(row)).alias("day"), F.bool_or("qualified").alias("_any"))
            .where("_any"))

    def step(taken, c):
        free = (F.size(taken) == 0) | (c > F.element_at(taken, -1) + m)
        return F.when(free, F.concat(taken, F.array(c))).otherwise(taken)

    found = F.aggregate(F.transform(F.filter("day", lambda r: r["qualified"]), lambda r: r["c"]), F.expr("cast(array() as array<int>)"), step)
    hits = days.select("ticker", "Date", "day", F.explode(found).alias("c"))
    entry, c = F.get("day", F.col("c")), F.col("c")
    ahead = F.transform(F.slice("day", c + 1, horizon), lambda r: r["x"] - entry["x"])
    earlier = F.when(c >= lookback, F.get("day", c - lookback)["x"])
    hits = hits.select("ticker", "Date", F.get("day", c - m)["t"].alias("start"), entry["t"].alias("end"),
                       (entry["x"] - earlier).alias("tail_move"), ahead.alias("_ahead"))
    # Position of the first change that ends the trade, else of the last row there is.
    leave = F.array_position(F.transform("_ahead", lambda d: F.coalesce((d > take_profit) | (d < stop_loss), F.lit(False))), True)
    hits = hits.withColumn("_exit", F.when(leave > 0, leave).otherwise(F.size("_ahead")).cast("int"))
    return hits.select("ticker", "Date", "start", "end", (F.col("_exit") - 1).alias("exit_offset"),
                       F.array_min(F.slice("_ahead", F.lit(1), F.col("_exit"))).alias("min_diff"),
                       F.element_at("_ahead", F.col("_exit")).alias("exit_diff"), "tail_move", F.array_max("_ahead").alias("hold_max"))


def _hit_rows(bars: DataFrame, hits: DataFrame, entry_col: str, offsets: int, column: str) -> DataFrame:
    """Each hit with the bars at entry + 0..offsets-1 (an equi-join on row number)."""
    rows = with_row_numbers(bars).select("ticker", "Date", "row_n", F.col(column).alias("_x"))
    probes = hits.select("ticker", "Date", F.col("end").alias("_hit_end"), F.col(entry_col).alias("_entry"),
                         F.explode(F.sequence(F.lit(0), F.lit(offsets - 1))).alias("_o"))
    probes = probes.withColumn("row_n", F.col("_entry") + F.col("_o"))
    return probes.join(rows, on=["ticker", "Date", "row_n"], how="inner")


def outcome_fixed(bars: DataFrame, hits: DataFrame, horizon: int = 65, take_profit: float = 0.15,
                  stop_loss: float = -1.0, column: str = "Close", keep_date: bool = False) -> DataFrame:
    """Exit of a fixed take-profit / stop-loss rule over rows entry..entry+horizon-1.

    d_j = x_j - x_entry; the exit is the first row with d > take_profit or
    d < stop_loss, else the last row available; null d never triggers.
    Grouping is by (ticker, Date, hit) so the (ticker, Date) partitioning of
    the bars is reused; `keep_date` keeps Date for joins on the same key.
    """
    rows = _hit_rows(bars, hits, "end_row", horizon, column)
    entry_x = F.first(F.when(F.col("_o") == 0, F.col("_x")), ignorenulls=True)
    w_hit = Window.partitionBy("ticker", "Date", "_hit_end")
    rows = rows.withColumn("_d", F.col("_x") - entry_x.over(w_hit))
    per_hit = rows.groupBy("ticker", "Date", "_hit_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_o").alias("o"), F.col("_d").alias("d")))).alias("ds"))
    trig = F.filter("ds", lambda e: (e["d"] > take_profit) | (e["d"] < stop_loss))
    exit_o = F.coalesce(F.array_min(F.transform(trig, lambda e: e["o"])),
                        F.array_max(F.transform("ds", lambda e: e["o"])))
    per_hit = per_hit.withColumn("exit_offset", exit_o.cast("int"))
    upto = F.filter("ds", lambda e: e["o"] <= F.col("exit_offset"))
    at_exit = F.filter("ds", lambda e: e["o"] == F.col("exit_offset"))
    return per_hit.select(
        "ticker", *(["Date"] if keep_date else []), F.col("_hit_end").alias("end"), "exit_offset",
        F.array_min(F.transform(upto, lambda e: e["d"])).alias("min_diff"),
        F.element_at(at_exit, 1)["d"].alias("exit_diff"))


def tail_move(bars: DataFrame, hits: DataFrame, lookback: int = 20, column: str = "Close",
              keep_date: bool = False) -> DataFrame:
    """Value at the hit's end row minus the value `lookback` rows earlier (same day)."""
    w = day_window()
    rows = with_row_numbers(bars).select("ticker", "Date", "row_n",
                                         (F.col(column) - F.lag(column, lookback).over(w)).alias("tail_move"))
    keyed = hits.select("ticker", "Date", "end", F.col("end_row").alias("row_n"))
    joined = keyed.join(rows, on=["ticker", "Date", "row_n"], how="left")
    return joined.select("ticker", *(["Date"] if keep_date else []), "end", "tail_move")


def interval_flag(bars: DataFrame, hits: DataFrame) -> DataFrame:
    """in_interval: the bar lies within some hit [start, end] of its ticker (inclusive).

    A hit lies within one day, so the few hits of a ticker-day go to its bars as
    one list, and no bar is numbered, sorted or copied.
    """
    per_day = hits.groupBy("ticker", "Date").agg(F.collect_list(F.struct("start", "end")).alias("_hits"))
    out = bars.select("ticker", "Date", "Timestamp").join(per_day, on=["ticker", "Date"], how="left")
    inside = F.exists("_hits", lambda h: F.col("Timestamp").between(h["start"], h["end"]))
    return out.select("ticker", "Timestamp", F.coalesce(inside, F.lit(False)).alias("in_interval"))


# ---------------------------------------------------------------- trading rules

def _pair_intervals(rows: DataFrame, entry: str, exit_: str, price: str = "Close_o") -> DataFrame:
    """Pair each entry row with the first exit row after it, else the day's last row."""
    desc = Window.partitionBy("ticker", "Date").orderBy(F.col("Timestamp").desc())
    point = F.struct(F.col("row_n").alias("n"), F.col("Timestamp").alias("t"), F.col(price).alias("p"))
    later_exit = F.last(F.when(F.col(exit_), point), ignorenulls=True).over(desc.rowsBetween(Window.unboundedPreceding, -1))
    day_last = F.first(point).over(desc.rowsBetween(Window.unboundedPreceding, 0))
    staged = rows.select("*", later_exit.alias("_exit"), day_last.alias("_last"))
    sold = F.coalesce(F.col("_exit"), F.col("_last"))
    ents = staged.where(F.col(entry)).select(
        "ticker", "Date", F.col("row_n").alias("row_n_bought"), sold["n"].alias("row_n_sold"),
        F.timestamp_seconds("Timestamp").alias("bought_time"), F.timestamp_seconds(sold["t"]).alias("sold_time"),
        F.col(price).alias("bought_price"), sold["p"].alias("sold_price"))
    return ents.withColumn("per_gain", F.try_divide(F.lit(100.0) * (F.col("sold_price") - F.col("bought_price")), F.col("bought_price")))


def rule_intervals(bars: DataFrame, inverse: bool = False, skip: int = 0, run_length: int = 11,
                   column: str = "Close") -> DataFrame:
    """Enter at the `run_length`-th consecutive non-breaker row, exit at the next breaker.

    Breaker: span slope < 0 (inverse: > 0); a null slope is no breaker.  A
    run of non-breakers is an island; the entry is its `run_length`-th row
    and the exit the breaker ending it, or the day's last row.
    """
    numbered = with_row_numbers(bars).where(F.col("row_n") >= skip)
    slope = span_slope_expr(column)
    staged = numbered.withColumn("_slope", slope)
    brk = (F.col("_slope") > 0) if inverse else (F.col("_slope") < 0)
    staged = staged.withColumn("_brk", F.coalesce(brk, F.lit(False)))
    w = day_window()
    last_brk = F.max(F.when(F.col("_brk"), F.col("row_n"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = staged.withColumn("_run", F.col("row_n") - F.coalesce(last_brk, F.lit(skip - 1)))
    staged = staged.withColumn("_entry", ~F.col("_brk") & (F.col("_run") == run_length))
    return _pair_intervals(staged, "_entry", "_brk").select(*INTERVAL_COLUMNS)


def _sum_of_gains(slope: np.ndarray, price: np.ndarray, inverse: bool, run_length: int = 11) -> float:
    """Total gain in percent of the trades of `rule_intervals` over one day's series; trades without a price add 0."""
    row = np.arange(len(slope))
    breaks = slope > 0 if inverse else slope < 0
    since = row - np.maximum.accumulate(np.where(breaks, row, -1))
    bought = np.flatnonzero(~breaks & (since == run_length))
    ends = np.append(np.flatnonzero(breaks), len(row) - 1)
    sold = ends[np.searchsorted(ends[:-1], bought)]
    paid = np.where(price[bought] == 0, np.nan, price[bought])
    return float(np.nansum(100 * (price[sold] - paid) / paid))


def smoothing_gains(bars: DataFrame, sigmas=kernels.SMOOTHING_SIGMAS) -> DataFrame:
    """Gain of the slope rule per ticker-day, sigma and kind of smoothing, in percent.

    `look_ahead` tells whether a close was smoothed with the closes after it.  The rule runs on slopes of the smoothed close,
    as it stands (bull) and inverse (bear).  All smoothings of a day are computed and judged in one call.
    """
    def run(day: pd.DataFrame) -> pd.DataFrame:
        x = day["Close"].to_numpy(dtype=np.float64, na_value=np.nan)
        price = day["Close_o"].to_numpy(dtype=np.float64, na_value=np.nan)
        minutes = day["Timestamp"].to_numpy(np.int64) / 60
        unknown = np.concatenate([[False], np.maximum.accumulate(np.isnan(x))[:-1]])
        rows = []
        for sigma in sigmas:
            past = np.where(unknown, np.nan, kernels.gaussian_causal(np.nan_to_num(x), sigma))
            whole = np.full(len(x), np.nan) if np.isnan(x).any() else kernels.gaussian_smooth(x, sigma)
            for look_ahead, smooth in ((True, whole), (False, past)):
                slope = np.full(len(x), np.nan)
                slope[10:] = 1000 * (smooth[10:] - smooth[1:-9]) / (minutes[10:] - minutes[1:-9])
                rows.append((sigma, look_ahead, *(_sum_of_gains(slope, price, inverse) for inverse in (False, True))))
        out = pd.DataFrame(rows, columns=["sigma", "look_ahead", "bull", "bear"])
        return out.assign(ticker=day["ticker"].iloc[0], Date=day["Date"].iloc[0])

    return map_days(bars.select("ticker", "Date", "Timestamp", "Close", "Close_o"), run,
                    "ticker string, Date string, sigma int, look_ahead boolean, bull double, bear double")


def gains_by_year(gains: DataFrame) -> DataFrame:
    """Mean gains over all ticker-days of a year, and the share of days that won, per sigma and kind of smoothing."""
    gain = F.col("bull") - F.col("bear")
    return gains.groupBy("sigma", "look_ahead", F.year(F.to_date("Date")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("bull").alias("mean_bull_sum_gain"), F.avg("bear").alias("mean_bear_sum_gain"),
        F.avg(gain).alias("mean_gain"), F.avg((gain > 0).cast("double")).alias("share_won"))


def rule_intervals_v2(bars: DataFrame, span: int = 5, inverse: bool = False, mean_window: int = 10,
                      entry_mean: float = 5.0, column: str = "Close") -> DataFrame:
    """Enter when the mean of the last `mean_window` slopes exceeds `entry_mean`, exit on slope < 0.

    State after row n: not holding -> E[n]; holding -> not X[n].  Rows with
    E and not X set the state to 1, X and not E set 0, both toggle, neither
    keep it; the state is the last set value XOR the parity of toggles since.
    """
    w = day_window()
    numbered = with_row_numbers(bars)
    delta = F.col(column) - F.lag(column, span).over(w)
    minutes = (F.col("Timestamp") - F.lag("Timestamp", span).over(w)) / 60.0
    staged = numbered.withColumn("_slope", F.when(F.col("row_n") >= span, F.lit(1000.0) * delta / minutes))
    frame = w.rowsBetween(-(mean_window - 1), 0)
    full = F.count("_slope").over(frame) == mean_window
    e = F.coalesce(full & (F.avg("_slope").over(frame) > entry_mean), F.lit(False))
    x = F.coalesce((F.col("_slope") > 0) if inverse else (F.col("_slope") < 0), F.lit(False))
    staged = staged.withColumn("_e", e).withColumn("_x", x)
    is_set = F.col("_e") != F.col("_x")
    toggles = F.sum(F.when(F.col("_e") & F.col("_x"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = staged.withColumn("_toggles", toggles).withColumn("_set", is_set)
    last_set = F.last(F.when(F.col("_set"), F.struct(F.col("_e").alias("v"), F.col("_toggles").alias("k"))),
                      ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = staged.withColumn("_ls", last_set)
    base = F.coalesce(F.col("_ls.v").cast("int"), F.lit(0))
    since = F.col("_toggles") - F.coalesce(F.col("_ls.k"), F.lit(0))
    staged = staged.withColumn("_state", F.pmod(base + since, F.lit(2)))
    prev_state = F.coalesce(F.lag("_state").over(w), F.lit(0))
    staged = (staged.withColumn("_enter", (prev_state == 0) & (F.col("_state") == 1))
              .withColumn("_leave", (prev_state == 1) & (F.col("_state") == 0)))
    return _pair_intervals(staged, "_enter", "_leave").select(*INTERVAL_COLUMNS)


def rule_year_summary(bars: DataFrame, ticker) -> DataFrame:
    """Per year: daily long (bull) and inverse (bear) rule results averaged over days."""
    t = ticker if isinstance(ticker, F.Column) else F.lit(ticker)
    one = bars.where(F.col("ticker") == t)
    days = one.select("Date").distinct()

    def per_day(inverse: bool, prefix: str) -> DataFrame:
        iv = rule_intervals(one, inverse=inverse)
        return iv.groupBy("Date").agg(F.sum("per_gain").alias(f"{prefix}_sum_gain"),
                                      F.count(F.lit(1)).alias(f"{prefix}_bets"))

    daily = days.join(per_day(False, "bull"), "Date", "left").join(per_day(True, "bear"), "Date", "left")
    daily = daily.select(
        "Date",
        F.coalesce("bull_sum_gain", F.lit(0.0)).alias("bull_sum_gain"),
        F.coalesce("bear_sum_gain", F.lit(0.0)).alias("bear_sum_gain"),
        F.coalesce("bull_bets", F.lit(0)).alias("bull_bets"),
        F.coalesce("bear_bets", F.lit(0)).alias("bear_bets"))
    daily = (daily.withColumn("bull_won", F.col("bull_sum_gain") > 0)
             .withColumn("bear_won", F.col("bear_sum_gain") < 0)
             .withColumn("overall_won", F.col("bull_sum_gain") - F.col("bear_sum_gain") > 0))
    yearly = daily.groupBy(F.year(F.to_date("Date")).alias("year")).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in
          ["bull_sum_gain", "bear_sum_gain", "bull_bets", "bear_bets", "bull_won", "bear_won", "overall_won"]],
        F.min("bull_sum_gain").alias("min_bull_sum_gain"), F.max("bear_sum_gain").alias("max_bear_sum_gain"),
        F.count(F.lit(1)).alias("n_days"))
    return yearly


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAY = 'PARTITION BY ticker, "Date" ORDER BY "Timestamp"'

_MONOTONE_FLAG_CTE = f"""{CLEAN_BARS_CTE},
steps AS (SELECT ticker, "Date", "Timestamp", "Close", CAST(row_number() OVER ({_DAY}) - 1 AS INTEGER) AS c,
                 COALESCE("Close" >= lag("Close") OVER ({_DAY}), FALSE) AS step_ok,
                 lag("Close", 40) OVER ({_DAY}) AS close_40, lag("Timestamp", 40) OVER ({_DAY}) AS start_ts
          FROM clean_bars),
flagged AS (
  SELECT *, c >= 41 AND close_40 IS NOT NULL
            AND COALESCE(sum(CAST(step_ok AS INTEGER)) OVER ({_DAY} ROWS BETWEEN 39 PRECEDING AND 1 PRECEDING), 0) = 39
            AS qualified
  FROM steps)"""

MONOTONE_RUN_FLAG_SQL = f"WITH {_MONOTONE_FLAG_CTE}\nSELECT ticker, \"Timestamp\", qualified FROM flagged"

MONOTONE_SEARCH_CTE = f"""{_MONOTONE_FLAG_CTE},
q AS (SELECT ticker, "Date", c, start_ts, "Timestamp" AS end_ts FROM flagged WHERE qualified),
chain AS (
  SELECT ticker, "Date", min(c) AS c FROM q GROUP BY ticker, "Date"
  UNION ALL
  SELECT q.ticker, q."Date", min(q.c) FROM chain JOIN q ON q.ticker = chain.ticker AND q."Date" = chain."Date"
                                              AND q.c >= chain.c + 41
  GROUP BY q.ticker, q."Date"),
hits AS (
  SELECT q.ticker, q."Date", q.start_ts AS start, q.end_ts AS "end", q.c AS end_row,
         CAST(make_timestamp(q.end_ts * 1000000) AS DATE) AS hit_date
  FROM chain JOIN q ON q.ticker = chain.ticker AND q."Date" = chain."Date" AND q.c = chain.c)"""

MONOTONE_SEARCH_SQL = f"WITH RECURSIVE {MONOTONE_SEARCH_CTE}\nSELECT * FROM hits"

TAIL_MOVE_SQL = f"""WITH RECURSIVE {MONOTONE_SEARCH_CTE},
lagged AS (SELECT ticker, "Date", c, "Close" - lag("Close", 20) OVER ({_DAY}) AS tail_move FROM steps)
SELECT h.ticker, h."end", l.tail_move
FROM hits h LEFT JOIN lagged l ON l.ticker = h.ticker AND l."Date" = h."Date" AND l.c = h.end_row
"""

# Fixed-exit outcome of each monotone hit, as a CTE named fixed (after MONOTONE_SEARCH_CTE).
FIXED_OUTCOME_CTE = """
j AS (SELECT h.ticker, h."end", b.c - h.end_row AS o, b."Close" - e."Close" AS d
      FROM hits h
      JOIN steps b ON b.ticker = h.ticker AND b."Date" = h."Date" AND b.c BETWEEN h.end_row AND h.end_row + 64
      JOIN steps e ON e.ticker = h.ticker AND e."Date" = h."Date" AND e.c = h.end_row),
ex AS (SELECT ticker, "end", COALESCE(min(o) FILTER (WHERE d > 0.15 OR d < -1), max(o)) AS exit_offset
       FROM j GROUP BY ALL),
fixed AS (
  SELECT ex.ticker, ex."end", CAST(ex.exit_offset AS INTEGER) AS exit_offset,
         min(j.d) FILTER (WHERE j.o <= ex.exit_offset) AS min_diff,
         max(j.d) FILTER (WHERE j.o = ex.exit_offset) AS exit_diff
  FROM ex JOIN j ON j.ticker = ex.ticker AND j."end" = ex."end"
  GROUP BY ex.ticker, ex."end", ex.exit_offset)"""

OUTCOME_FIXED_SQL = f"""WITH RECURSIVE {MONOTONE_SEARCH_CTE},{FIXED_OUTCOME_CTE}
SELECT * FROM fixed
"""

MONOTONE_HIT_OUTCOMES_SQL = f"""WITH RECURSIVE {MONOTONE_SEARCH_CTE},{FIXED_OUTCOME_CTE},
lagged AS (SELECT ticker, "Date", c, "Close" - lag("Close", 20) OVER ({_DAY}) AS tail_move FROM steps),
hold AS (SELECT ticker, "Date", c, max("Close") OVER ({_DAY} ROWS BETWEEN CURRENT ROW AND 64 FOLLOWING) - "Close"
                AS hold_max FROM steps)
SELECT h.ticker, h."Date", h.start, h."end", f.exit_offset, f.min_diff, f.exit_diff, l.tail_move, hd.hold_max
FROM hits h
LEFT JOIN fixed f ON f.ticker = h.ticker AND f."end" = h."end"
LEFT JOIN lagged l ON l.ticker = h.ticker AND l."Date" = h."Date" AND l.c = h.end_row
LEFT JOIN hold hd ON hd.ticker = h.ticker AND hd."Date" = h."Date" AND hd.c = h.end_row
"""

INTERVAL_FLAG_SQL = f"""WITH RECURSIVE {MONOTONE_SEARCH_CTE}
SELECT c.ticker, c."Timestamp",
       EXISTS (SELECT 1 FROM hits h WHERE h.ticker = c.ticker AND c."Timestamp" BETWEEN h.start AND h."end") AS in_interval
FROM clean_bars c
"""


def _rule_intervals_sql(breaker: str) -> str:
    return f"""
WITH {CLEAN_BARS_CTE},
s AS (SELECT ticker, "Date", "Timestamp", Close_o, CAST(row_number() OVER ({_DAY}) - 1 AS INTEGER) AS n,
             CASE WHEN row_number() OVER ({_DAY}) >= 11
                  THEN 1000.0 * ("Close" - lag("Close", 9) OVER ({_DAY}))
                       / (("Timestamp" - lag("Timestamp", 9) OVER ({_DAY})) / 60.0) END AS slope
      FROM clean_bars),
b AS (SELECT *, COALESCE({breaker}, FALSE) AS brk FROM s),
isl AS (SELECT *, sum(CAST(brk AS INTEGER)) OVER ({_DAY} ROWS UNBOUNDED PRECEDING) AS island FROM b),
pos AS (SELECT *, row_number() OVER (PARTITION BY ticker, "Date", island, brk ORDER BY "Timestamp") AS cnt FROM isl),
entries AS (SELECT * FROM pos WHERE NOT brk AND cnt = 11),
matched AS (
  SELECT e.*, COALESCE((SELECT min(x.n) FROM b x WHERE x.ticker = e.ticker AND x."Date" = e."Date" AND x.brk AND x.n > e.n),
                       (SELECT max(x.n) FROM b x WHERE x.ticker = e.ticker AND x."Date" = e."Date")) AS sold_n
  FROM entries e)
SELECT p.ticker, p."Date", p.n AS row_n_bought, p.sold_n AS row_n_sold,
       make_timestamp(p."Timestamp" * 1000000) AS bought_time, make_timestamp(x."Timestamp" * 1000000) AS sold_time,
       p.Close_o AS bought_price, x.Close_o AS sold_price, 100.0 * (x.Close_o - p.Close_o) / p.Close_o AS per_gain
FROM matched p JOIN b x ON x.ticker = p.ticker AND x."Date" = p."Date" AND x.n = p.sold_n
"""


RULE_INTERVALS_SQL = _rule_intervals_sql("slope < 0")

# Second rule as an explicit row-by-row walk (recursive CTE): holding after row n is
# (not holding before and E[n]) or (holding before and not X[n]).
RULE_INTERVALS_V2_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
s AS (SELECT ticker, "Date", "Timestamp", Close_o, CAST(row_number() OVER ({_DAY}) - 1 AS INTEGER) AS n,
             CASE WHEN row_number() OVER ({_DAY}) - 1 >= 5
                  THEN 1000.0 * ("Close" - lag("Close", 5) OVER ({_DAY}))
                       / (("Timestamp" - lag("Timestamp", 5) OVER ({_DAY})) / 60.0) END AS slope
      FROM clean_bars),
f AS (SELECT *, COALESCE(count(slope) OVER ({_DAY} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
                         AND avg(slope) OVER ({_DAY} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) > 5, FALSE) AS e,
             COALESCE(slope < 0, FALSE) AS x
      FROM s),
walk AS (
  SELECT ticker, "Date", n, e AS holding FROM f WHERE n = 0
  UNION ALL
  SELECT f.ticker, f."Date", f.n, CASE WHEN w.holding THEN NOT f.x ELSE f.e END
  FROM walk w JOIN f ON f.ticker = w.ticker AND f."Date" = w."Date" AND f.n = w.n + 1),
steps AS (SELECT *, COALESCE(lag(holding) OVER (PARTITION BY ticker, "Date" ORDER BY n), FALSE) AS before FROM walk),
entries AS (SELECT ticker, "Date", n FROM steps WHERE holding AND NOT before),
matched AS (
  SELECT e.*, COALESCE((SELECT min(x.n) FROM steps x WHERE x.ticker = e.ticker AND x."Date" = e."Date"
                                                         AND x.n > e.n AND NOT x.holding),
                       (SELECT max(x.n) FROM steps x WHERE x.ticker = e.ticker AND x."Date" = e."Date")) AS sold_n
  FROM entries e)
SELECT m.ticker, m."Date", m.n AS row_n_bought, m.sold_n AS row_n_sold,
       make_timestamp(p."Timestamp" * 1000000) AS bought_time, make_timestamp(x."Timestamp" * 1000000) AS sold_time,
       p.Close_o AS bought_price, x.Close_o AS sold_price, 100.0 * (x.Close_o - p.Close_o) / p.Close_o AS per_gain
FROM matched m
JOIN f p ON p.ticker = m.ticker AND p."Date" = m."Date" AND p.n = m.n
JOIN f x ON x.ticker = m.ticker AND x."Date" = m."Date" AND x.n = m.sold_n
"""

# Yearly backtest of both rules on the ticker with the most vendor lines (ties: smallest name).
RULE_YEAR_SUMMARY_SQL = f"""
WITH bull AS ({_rule_intervals_sql("slope < 0").strip()}),
bear AS ({_rule_intervals_sql("slope > 0").strip()}),
{CLEAN_BARS_CTE},
busiest AS (SELECT split_part(file_name, '-', 1) AS ticker FROM vendor_bars WHERE NOT starts_with(file_name, '-')
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
days AS (SELECT DISTINCT "Date" FROM clean_bars WHERE ticker = (SELECT ticker FROM busiest)),
per_day AS (
  SELECT d."Date",
         COALESCE((SELECT sum(per_gain) FROM bull b WHERE b.ticker = (SELECT ticker FROM busiest)
                   AND b."Date" = d."Date"), 0) AS bull_sum_gain,
         COALESCE((SELECT sum(per_gain) FROM bear b WHERE b.ticker = (SELECT ticker FROM busiest)
                   AND b."Date" = d."Date"), 0) AS bear_sum_gain,
         (SELECT count(*) FROM bull b WHERE b.ticker = (SELECT ticker FROM busiest) AND b."Date" = d."Date") AS bull_bets,
         (SELECT count(*) FROM bear b WHERE b.ticker = (SELECT ticker FROM busiest) AND b."Date" = d."Date") AS bear_bets
  FROM days d)
SELECT CAST(year(CAST("Date" AS DATE)) AS INTEGER) AS year,
       avg(bull_sum_gain) AS mean_bull_sum_gain, avg(bear_sum_gain) AS mean_bear_sum_gain,
       avg(bull_bets) AS mean_bull_bets, avg(bear_bets) AS mean_bear_bets,
       avg(CASE WHEN bull_sum_gain > 0 THEN 1.0 ELSE 0.0 END) AS mean_bull_won,
       avg(CASE WHEN bear_sum_gain < 0 THEN 1.0 ELSE 0.0 END) AS mean_bear_won,
       avg(CASE WHEN bull_sum_gain - bear_sum_gain > 0 THEN 1.0 ELSE 0.0 END) AS mean_overall_won,
       min(bull_sum_gain) AS min_bull_sum_gain, max(bear_sum_gain) AS max_bear_sum_gain, count(*) AS n_days
FROM per_day GROUP BY 1
"""
