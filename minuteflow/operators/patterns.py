"""Five-leg zig-zag search in sliding 100-bar windows of each ticker-day.

For a window of closes: reverse it (the search runs from the latest bar
back), smooth it with a Gaussian (sigma 6), subtract the orthogonal-distance
line, and take first differences.  The differences must then form legs of
alternating direction whose lengths fall within share bounds of the
difference count.  The day is scanned greedily: a match at window end i
skips to i + window.

The matcher is a data-dependent loop with early exit, so it runs as numpy
and plain Python over one ticker-day per call (`daywise.map_days`).  All the
smoothing and line fits of one day are computed at once as matrix
products; the loop only walks the leg rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.functions import kernels
from minuteflow.operators.daywise import map_days

# Leg rules of the default matcher, in search order (latest leg first):
# (lower share, upper share, direction) of the 99 first differences.
FIVE_LEGS = [(0.05, 0.10, "-"), (0.15, 0.35, "+"), (0.15, 0.35, "-"), (0.15, 0.35, "+"), (0.15, 0.35, "-")]
# Earlier matcher: opposite directions, wider first leg, no smoothing.
FIVE_LEGS_RISING = [(0.07, 0.15, "+"), (0.15, 0.35, "-"), (0.15, 0.35, "+"), (0.15, 0.35, "-"), (0.15, 0.35, "+")]

LEG_TYPE = "array<struct<len_in_range:int,i_when_leave:int,gain:double,overall_slope:double>>"
HIT_SCHEMA = ("ticker string, Date string, start_row int, end_row int, start_ts long, end_ts long, "
              f"fittedslope double, residuals_mean double, coef_slope double, coef_intercept double, legs {LEG_TYPE}")


@dataclass
class ZigzagRules:
    legs: list = field(default_factory=lambda: list(FIVE_LEGS))
    window: int = 100
    sigma: float | None = 6.0
    detrend: bool = True
    accept_early_end: bool = False


def _smoothing_matrix(n: int, sigma: float | None) -> np.ndarray:
    """Matrix S with S @ x = reflected-edge Gaussian filter of x (identity without sigma)."""
    if sigma is None:
        return np.eye(n)
    w = kernels.gaussian_weights(sigma)
    radius = (len(w) - 1) // 2
    s = np.zeros((n, n))
    idx = kernels.reflect_index(np.arange(n)[:, None] + np.arange(-radius, radius + 1)[None, :], n)
    for j in range(len(w)):
        np.add.at(s, (np.arange(n), idx[:, j]), w[j])
    return s


def _orthogonal_fit(y: np.ndarray, x: np.ndarray):
    """Orthogonal-distance lines for the rows of y (vectorised closed form)."""
    mx, my = x.mean(), y.mean(axis=1)
    dx, dy = x - mx, y - my[:, None]
    sxx = (dx * dx).mean()
    syy = (dy * dy).mean(axis=1)
    sxy = (dy * dx).mean(axis=1)
    root = np.sqrt((syy - sxx) ** 2 + 4 * sxy * sxy)
    with np.errstate(divide="ignore", invalid="ignore"):
        # Two equal forms; each is used where it subtracts no nearly equal numbers.
        m = np.where(sxx > syy, 2 * sxy / (sxx - syy + root), (syy - sxx + root) / (2 * sxy))
    m = np.where(sxy == 0, np.where(sxx >= syy, 0.0, np.nan), m)
    return m, my - m * mx


def match_legs(slopes: np.ndarray, legs, accept_early_end: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of differences show the legs one after the other, and where each leg ends.

    A leg runs from the end of the one before to the next difference that does not have its sign.
    Its length must lie above the lower and not above the upper share of the row.  The last leg
    must last to the row's last difference; with `accept_early_end` it may also end before.
    All rows are tested at once, leg by leg.
    """
    count, n = slopes.shape
    places, row = np.arange(n), np.arange(count)
    turns = {}
    for sign, right in (("+", slopes > 0), ("-", slopes < 0)):
        # Per place, the next one at or after it where the sign is broken; n if there is none.
        turns[sign] = np.minimum.accumulate(np.where(right, n, places)[:, ::-1], axis=1)[:, ::-1]
    ends = np.zeros((count, len(legs)), np.int64)
    fits, begin, look = np.ones(count, bool), np.zeros(count, np.int64), np.zeros(count, np.int64)
    least = 0
    for number, (low, high, sign) in enumerate(legs):
        shortest, longest = math.floor(low * n), math.floor(high * n)
        turn = np.minimum(turns[sign][row, np.minimum(look, n - 1)], n - 1)
        length = turn - begin
        inside = (turn < n - 1) & (length > shortest) & (length <= longest)
        if number == len(legs) - 1:
            # A last leg of one step is measured against the leg it follows.
            needed = np.where((begin == n - 2) & (number > 0), least, shortest)
            lasting = (turn == n - 1) & (length >= needed) & (length - 1 <= longest)
            inside = lasting | (inside & accept_early_end)
        fits &= inside
        ends[:, number] = turn
        begin, look, least = turn, turn + 1, shortest
    return fits, ends


def _leg_stats(smooth: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Length, last place, gain and slope of every leg of one window."""
    starts = np.concatenate([[0], ends[:-1]])
    gains = smooth[ends] - smooth[starts]
    return [{"len_in_range": int(e - b), "i_when_leave": int(e), "gain": float(g),
             "overall_slope": float(g / (e - b)) if e > b else float("nan")} for b, e, g in zip(starts, ends, gains)]


def _search_day(rules: ZigzagRules, column: str):
    win = rules.window
    smat = _smoothing_matrix(win, rules.sigma)
    xs = np.arange(win, dtype=np.float64)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Timestamp")
        closes = pdf[column].to_numpy(dtype=np.float64, na_value=np.nan)
        ts = pdf["Timestamp"].to_numpy()
        n = len(closes)
        rows = []
        if n > win:
            starts = np.arange(0, n - win)
            windows = np.stack([closes[s:s + win] for s in starts])
            reversed_ = windows[:, ::-1]
            smooth = reversed_ @ smat.T
            m, c = _orthogonal_fit(smooth, xs) if rules.detrend else (np.zeros(len(starts)), np.zeros(len(starts)))
            flat = smooth - (m[:, None] * xs[None, :] + c[:, None])
            slopes = np.diff(flat, axis=1)
            resid = np.abs(reversed_ - smooth).mean(axis=1)
            fits, ends = match_legs(slopes, rules.legs, rules.accept_early_end)
            free = 0
            for s in np.flatnonzero(fits & ~np.isnan(windows).any(axis=1)):
                if s < free:  # overlaps the hit before
                    continue
                free = s + win
                fitted = float(np.polyfit(xs, windows[s], 1)[0])
                rows.append((pdf["ticker"].iloc[0], pdf["Date"].iloc[0], int(s), int(free), int(ts[s]), int(ts[free]),
                             fitted, float(resid[s]), float(m[s]), float(c[s]), _leg_stats(smooth[s], ends[s])))
        cols = ["ticker", "Date", "start_row", "end_row", "start_ts", "end_ts", "fittedslope",
                "residuals_mean", "coef_slope", "coef_intercept", "legs"]
        return pd.DataFrame(rows, columns=cols)
    return run


def zigzag_search(bars: DataFrame, rules: ZigzagRules | None = None, column: str = "Close") -> DataFrame:
    """Zig-zag hits per ticker-day: window rows [start_row, end_row), leg statistics.

    `end_row` is the first row after the window (the entry row of a trade).
    """
    rules = rules or ZigzagRules()
    return map_days(bars.select("ticker", "Date", "Timestamp", column), _search_day(rules, column), HIT_SCHEMA)


def rising_zigzag_hits(hits: DataFrame, years=None) -> DataFrame:
    """Hits whose least-squares trend over the window is not falling, optionally by year."""
    out = hits.where(F.col("fittedslope") >= 0)
    if years:
        out = out.where(F.year(F.to_date("Date")).isin(list(years)))
    return out


def _adaptive_exits(x: np.ndarray, entry: np.ndarray, residuals: np.ndarray, horizon: int = 30, take_profit: float = 0.10,
                    sigma: float = 3, residual_multiple: float = 3.0):
    """Offset, lowest and last change of every trade that enters a day's series x at the rows `entry` (at least 2)."""
    level = np.array([kernels.gaussian_smooth(x[:e - 1], sigma)[-1] for e in entry])
    place = entry[:, None] + np.arange(horizon)
    price = x[np.minimum(place, len(x) - 1)]
    change = price - x[entry - 1][:, None]
    near = price - level[:, None] < residual_multiple * residuals[:, None]
    # The last row looked at always ends the trade.
    leave = (change > take_profit) | near | (place == len(x) - 1)
    leave[:, -1] = True
    return _at_exit(change, leave.argmax(axis=1))


def _at_exit(change: np.ndarray, first: np.ndarray):
    row = np.arange(len(first))
    return first, np.fmin.accumulate(change, axis=1)[row, first], change[row, first]


def _fixed_exits(x: np.ndarray, entry: np.ndarray, horizon: int = 65, take_profit: float = 0.15, stop_loss: float = -1.0):
    """As `signals.outcome_fixed`, for rows of one day, and the best gain within the same rows."""
    place = entry[:, None] + np.arange(horizon)
    change = np.where(place < len(x), x[np.minimum(place, len(x) - 1)], np.nan) - x[entry][:, None]
    leave = (change > take_profit) | (change < stop_loss) | (place == len(x) - 1)
    leave[:, -1] = True
    return *_at_exit(change, leave.argmax(axis=1)), np.fmax.reduce(change, axis=1)


def _adaptive_day(horizon, take_profit, sigma, residual_multiple, column):
    def run(bars: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        cols = ["ticker", "Date", "end_row", "exit_offset", "min_diff", "exit_diff"]
        if bars.empty or hits.empty:
            return pd.DataFrame([], columns=cols)
        bars = bars.sort_values("Timestamp")
        x = bars[column].to_numpy(dtype=np.float64, na_value=np.nan)
        hits = hits[(hits["end_row"] >= 2) & (hits["end_row"] < len(x))]
        if hits.empty:
            return pd.DataFrame([], columns=cols)
        entry = hits["end_row"].to_numpy(np.int64)
        offset, low, last = _adaptive_exits(x, entry, hits["residuals_mean"].to_numpy(np.float64), horizon, take_profit,
                                            sigma, residual_multiple)
        out = {"ticker": bars["ticker"].iloc[0], "Date": bars["Date"].iloc[0], "end_row": entry, "exit_offset": offset,
               "min_diff": low, "exit_diff": last}
        return pd.DataFrame(out, columns=cols)
    return run


OUTCOME_COLUMNS = ["fixed_exit_offset", "fixed_min_diff", "fixed_exit_diff", "adaptive_exit_offset", "adaptive_min_diff",
                   "adaptive_exit_diff", "hold_max"]
OUTCOME_SCHEMA = ("ticker string, Date string, end_row int, start_row int, end_ts long, fittedslope double, "
                  + ", ".join(f"{c} {'int' if c.endswith('offset') else 'double'}" for c in OUTCOME_COLUMNS))


def zigzag_outcomes(bars: DataFrame, rules: ZigzagRules | None = None, column: str = "Close") -> DataFrame:
    """Zig-zag hits with the outcomes of buying after each: fixed exit, adaptive exit and best reachable gain.

    The call that finds a day's hits also follows them up, so the bars are read and dealt out once.
    """
    search = _search_day(rules or ZigzagRules(), column)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        hits = search(pdf)
        if hits.empty:
            return hits
        x = pdf.sort_values("Timestamp")[column].to_numpy(dtype=np.float64, na_value=np.nan)
        entry = hits["end_row"].to_numpy(np.int64)
        *fixed, best = _fixed_exits(x, entry)
        found = [*fixed, *_adaptive_exits(x, entry, hits["residuals_mean"].to_numpy(np.float64)), best]
        return hits.assign(**dict(zip(OUTCOME_COLUMNS, found)))

    out = map_days(bars.select("ticker", "Date", "Timestamp", column), run, OUTCOME_SCHEMA)
    return out.select(*[F.nullif(c, F.lit(float("nan"))).alias(c) if t == "double" else c for c, t in out.dtypes])


def outcomes_by_year(outcomes: DataFrame) -> DataFrame:
    """Number and mean outcomes of rising zig-zag hits per calendar year."""
    return (rising_zigzag_hits(outcomes).groupBy(F.year(F.to_date("Date")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_hits"), F.avg("fixed_exit_diff").alias("mean_fixed_exit"),
                 F.avg("adaptive_exit_diff").alias("mean_adaptive_exit"), F.avg("hold_max").alias("mean_hold_max")))


def outcome_adaptive(bars: DataFrame, hits: DataFrame, horizon: int = 30, take_profit: float = 0.10,
                     sigma: float = 3, residual_multiple: float = 3.0, column: str = "Close") -> DataFrame:
    """Exit when the gain passes `take_profit` or the price falls near a trailing smoothed level.

    Entry price = close of the window's last row (end_row - 1); rows end_row
    .. end_row + horizon - 1 are scanned; the trailing level is the last value
    of a sigma-3 Gaussian over the closes before the entry row.  Exit when
    price - level < residual_multiple x the hit's mean residual, else at the
    last row scanned.  Only days holding hits are read, and bars and hits of
    a day meet in one cogrouped call.
    """
    ship_package(bars.sparkSession)
    days = hits.select("ticker", "Date").distinct()
    b = bars.join(days, on=["ticker", "Date"], how="left_semi").select("ticker", "Date", "Timestamp", column)
    h = hits.select("ticker", "Date", "end_row", "residuals_mean")
    schema = "ticker string, Date string, end_row int, exit_offset int, min_diff double, exit_diff double"
    return (b.groupBy("ticker", "Date").cogroup(h.groupBy("ticker", "Date"))
            .applyInPandas(_adaptive_day(horizon, take_profit, sigma, residual_multiple, column), schema))
