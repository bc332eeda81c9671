"""Seeded lookups and samples obey their laws; smoothing equals direct sums in plain Python."""

import math
import os

from minuteflow.operators import features, lookup
from minuteflow.plans import jobs


def _direct_smooth(x, sigma):
    radius = int(math.floor(4 * sigma + 0.5))
    w = [math.exp(-(j * j) / (2.0 * sigma * sigma)) for j in range(-radius, radius + 1)]
    total = sum(w)
    n = len(x)

    def at(k):
        m = k % (2 * n)
        return x[2 * n - 1 - m] if m >= n else x[m]
    return [sum(w[j + radius] / total * at(i + j) for j in range(-radius, radius + 1)) for i in range(n)]


def _bars(spark):
    # made-up closes: one smooth day, one day with a null close, one single-bar day
    rows = []
    for i in range(30):
        rows.append(("AA", "2030-01-02", 1000 + 60 * i, math.sin(i / 3.0) + i * 0.1))
    for i in range(12):
        rows.append(("AA", "2030-01-03", 90000 + 60 * i, None if i == 5 else float(i % 4)))
    rows.append(("B.WS", "2030-01-02", 5000, 7.5))
    return spark.createDataFrame(rows, "ticker string, Date string, Timestamp long, Close double")


def test_gaussian_smooth_equals_direct_sums(spark):
    bars = _bars(spark)
    got = {(r.ticker, r.Timestamp): r for r in features.gaussian_smooth(bars, sigmas=[2, 5]).collect()}
    days = {}
    for r in sorted(bars.collect(), key=lambda r: (r.ticker, r.Date, r.Timestamp)):
        days.setdefault((r.ticker, r.Date), []).append(r)
    for rows in days.values():
        closes = [r.Close for r in rows]
        for s in [2, 5]:
            want = None if any(c is None for c in closes) else _direct_smooth(closes, s)
            for i, r in enumerate(rows):
                value = getattr(got[(r.ticker, r.Timestamp)], f"gauss{s}")
                if want is None:
                    assert value is None
                else:
                    assert abs(value - want[i]) < 1e-9


def test_gaussian_causal_equals_prefix_smoothing(spark):
    bars = _bars(spark)
    got = {(r.ticker, r.Timestamp): r.gauss_causal for r in features.gaussian_causal(bars, 3).collect()}
    days = {}
    for r in sorted(bars.collect(), key=lambda r: (r.ticker, r.Date, r.Timestamp)):
        days.setdefault((r.ticker, r.Date), []).append(r)
    for rows in days.values():
        for i, r in enumerate(rows):
            prefix = [b.Close for b in rows[:i]]
            value = got[(r.ticker, r.Timestamp)]
            if i == 0 or any(c is None for c in prefix):
                assert value is None
            else:
                assert abs(value - _direct_smooth(prefix, 3)[-1]) < 1e-9


def test_sample_bars_is_seeded_and_within_bounds(spark, data_dir):
    bars = jobs._clean(jobs._tables(spark, os.path.join(data_dir, "sf0.01")))
    n = bars.count()
    first = lookup.sample_bars(bars, 0.2, seed=3)
    again = lookup.sample_bars(bars, 0.2, seed=3)
    keys = sorted((r.ticker, r.Timestamp) for r in first.select("ticker", "Timestamp").collect())
    assert keys == sorted((r.ticker, r.Timestamp) for r in again.select("ticker", "Timestamp").collect())
    assert abs(len(keys) - n * 0.2) <= 5 * math.sqrt(n * 0.2 * 0.8)
    assert first.exceptAll(bars).count() == 0


def test_random_day_returns_one_whole_day(spark, data_dir):
    bars = jobs._clean(jobs._tables(spark, os.path.join(data_dir, "sf0.01")))
    ticker = bars.groupBy("ticker").count().orderBy("count", ascending=False).first().ticker
    day = lookup.random_day(bars, ticker, seed=7)
    rows = day.collect()
    dates = {r.Date for r in rows}
    assert len(dates) <= 1
    if rows:
        whole = bars.where((bars.ticker == ticker) & (bars.Date == rows[0].Date)).count()
        assert whole == len(rows)
        assert [r.Timestamp for r in rows] == sorted(r.Timestamp for r in rows)
    again = lookup.random_day(bars, ticker, seed=7).select("Date").distinct().collect()
    assert {r.Date for r in again} == dates
