"""Window-based state machines against plain Python loops of the same rules (random, made-up series)."""

import random

import numpy as np
import pytest

from minuteflow.functions import kernels
from minuteflow.operators import patterns, signals
from helpers import bars_df

T0 = 1893594600  # 2030-01-02 14:30 UTC


def _series(seed, n_days=6, length=180, null_share=0.03):
    rnd = random.Random(seed)
    out = {}
    for d in range(n_days):
        x, vals = 0.0, []
        t = T0 + d * 86400
        for i in range(length):
            t += 60 if rnd.random() > 0.1 else 120
            x += rnd.gauss(0.004, 0.02)
            close = None if rnd.random() < null_share else round(x, 6)
            vals.append((t, close, 100.0 + x))
        out[("T", f"2030-01-{2 + d:02d}")] = vals
    return out


def _slopes(vals, span, first):
    out = []
    for i, (t, c, _) in enumerate(vals):
        if i < first or i < span:
            out.append(None)
            continue
        t0, c0, _ = vals[i - span]
        out.append(None if c is None or c0 is None else 1000.0 * (c - c0) / ((t - t0) / 60.0))
    return out


def _rule_loop(vals, inverse):
    slopes = _slopes(vals, 9, 10)
    hold, cnt, out, entry = False, 0, [], None
    for n, s in enumerate(slopes):
        brk = s is not None and (s > 0 if inverse else s < 0)
        if not hold:
            if brk:
                cnt = 0
            else:
                cnt += 1
                if cnt == 11:
                    hold, entry = True, n
        elif brk:
            out.append((entry, n))
            hold, cnt = False, 0
    if hold:
        out.append((entry, len(vals) - 1))
    return out


def _rule2_loop(vals, span=5, inverse=False):
    slopes = _slopes(vals, span, span)
    hold, out, entry = False, [], None
    for n, s in enumerate(slopes):
        window = slopes[n - 9:n + 1] if n >= 9 else []
        e = len(window) == 10 and all(v is not None for v in window) and sum(window) / 10 > 5
        x = s is not None and (s > 0 if inverse else s < 0)
        if not hold and e:
            hold, entry = True, n
        elif hold and x:
            out.append((entry, n))
            hold = False
    if hold:
        out.append((entry, len(vals) - 1))
    return out


@pytest.mark.parametrize("inverse", [False, True])
def test_rule_intervals_equal_loop(spark, inverse):
    series = _series(3)
    got = sorted((r.Date, r.row_n_bought, r.row_n_sold) for r in
                 signals.rule_intervals(bars_df(spark, series), inverse=inverse).collect())
    want = sorted((d, a, b) for (_, d), vals in series.items() for a, b in _rule_loop(vals, inverse))
    assert got == want and len(want) > 0


@pytest.mark.parametrize("inverse", [False, True])
def test_rule_intervals_v2_equal_loop(spark, inverse):
    series = _series(5, null_share=0.01)
    got = sorted((r.Date, r.row_n_bought, r.row_n_sold) for r in
                 signals.rule_intervals_v2(bars_df(spark, series), inverse=inverse).collect())
    want = sorted((d, a, b) for (_, d), vals in series.items() for a, b in _rule2_loop(vals, inverse=inverse))
    assert got == want and len(want) > 0


def _monotone_loop(vals, m):
    closes = [c for _, c, _ in vals]
    hits, c = [], m + 1
    while c < len(closes):
        run = closes[c - m:c]
        if all(v is not None for v in run) and all(b >= a for a, b in zip(run, run[1:])):
            hits.append(c)
            c += m + 1
        else:
            c += 1
    return hits


def test_monotone_search_equal_loop(spark):
    rnd = random.Random(9)
    series = {}
    for d in range(4):
        vals, x, t = [], 0.0, T0 + d * 86400
        for i in range(300):
            t += 60
            x += abs(rnd.gauss(0, 1)) if (i // 25) % 2 == 0 else rnd.gauss(0, 1)
            vals.append((t, None if rnd.random() < 0.005 else x, x))
        series[("T", f"2030-01-{2 + d:02d}")] = vals
    got = sorted((r.Date, r.end_row) for r in signals.monotone_search(bars_df(spark, series), m=6).collect())
    want = sorted((d, c) for (_, d), vals in series.items() for c in _monotone_loop(vals, 6))
    assert got == want and len(want) > 3


def test_interval_flag_handles_overlapping_hits(spark):
    vals = [(T0 + 60 * i, float(i), float(i)) for i in range(10)]
    bars = bars_df(spark, {("T", "2030-01-02"): vals})
    hits = spark.createDataFrame([("T", "2030-01-02", T0 + 60, T0 + 180, 3), ("T", "2030-01-02", T0 + 120, T0 + 240, 4)],
                                 "ticker string, Date string, start long, end long, end_row int")
    flags = sorted((r.Timestamp, r.in_interval) for r in signals.interval_flag(bars, hits).collect())
    assert [f for _, f in flags] == [False, True, True, True, True, False, False, False, False, False]


def test_outcome_fixed_equal_loop(spark):
    series = _series(11, n_days=3, length=300, null_share=0.02)
    bars = bars_df(spark, series)
    hits = spark.createDataFrame([("T", d, vals[i][0], i) for (_, d), vals in series.items() for i in (20, 150, 280)],
                                 "ticker string, Date string, end long, end_row int")
    got = {(r.end,): (r.exit_offset, r.min_diff, r.exit_diff) for r in signals.outcome_fixed(bars, hits).collect()}
    for (_, d), vals in series.items():
        for i in (20, 150, 280):
            entry = vals[i][1]
            ds = [None if entry is None or c is None else c - entry for _, c, _ in vals[i:i + 65]]
            exit_o = next((o for o, v in enumerate(ds) if v is not None and (v > 0.15 or v < -1)), len(ds) - 1)
            seen = [v for v in ds[:exit_o + 1] if v is not None]
            want = (exit_o, min(seen) if seen else None, ds[exit_o])
            g = got[(vals[i][0],)]
            assert g[0] == want[0]
            for a, b in zip(g[1:], want[1:]):
                assert (a is None and b is None) or abs(a - b) < 1e-9


def test_gaussian_kernels_equal_direct_sums():
    rnd = np.random.default_rng(1)
    for n in (1, 3, 7, 40):
        x = rnd.normal(size=n)
        for sigma in (2, 3):
            w = kernels.gaussian_weights(sigma)
            r = (len(w) - 1) // 2

            def at(k, size):
                m = k % (2 * size)
                return m if m < size else 2 * size - 1 - m
            direct = [sum(w[j + r] * x[at(i + j, n)] for j in range(-r, r + 1)) for i in range(n)]
            assert np.allclose(kernels.gaussian_smooth(x, sigma), direct)
            causal = kernels.gaussian_causal(x, sigma)
            for i in range(1, n):
                prefix = x[:i]
                last = sum(w[j + r] * prefix[at(i - 1 + j, i)] for j in range(-r, r + 1))
                assert abs(causal[i] - last) < 1e-12


def test_tail_blend_weights_are_normalised():
    table = kernels.tail_blend_weights()
    assert table.shape == (16, 8)
    assert np.allclose(table.sum(axis=1), 1.0)
    assert table[0].argmax() < table[-1].argmax()


def test_legs_of_several_windows_at_once():
    shape = np.array([-1.0] * 6 + [1.0] * 20 + [-1.0] * 20 + [1.0] * 20 + [-1.0] * 33)
    early = np.array([-1.0] * 6 + [1.0] * 20 + [-1.0] * 20 + [1.0] * 20 + [-1.0] * 25 + [1.0] * 8)
    rows = np.stack([shape, -shape, np.array([-1.0] * 12 + [1.0] * 87), early])
    fits, ends = patterns.match_legs(rows, patterns.FIVE_LEGS)
    assert fits.tolist() == [True, False, False, False]
    assert ends[0].tolist() == [6, 26, 46, 66, 98]
    fits, ends = patterns.match_legs(rows, patterns.FIVE_LEGS, accept_early_end=True)
    assert fits.tolist() == [True, False, False, True] and ends[3, -1] == 91


def test_zigzag_search_finds_planted_window(spark):
    slopes = [-1.0] * 6 + [1.0] * 20 + [-1.0] * 20 + [1.0] * 20 + [-1.0] * 33
    reversed_window = np.concatenate([[0.0], np.cumsum(slopes)])
    window = list(reversed_window[::-1])
    closes = window + [window[-1] + 0.1 * i for i in range(1, 31)]
    vals = [(T0 + 60 * i, float(c), float(c)) for i, c in enumerate(closes)]
    rules = patterns.ZigzagRules(sigma=None, detrend=False)
    hits = patterns.zigzag_search(bars_df(spark, {("T", "2030-01-02"): vals}), rules).collect()
    assert [(h.start_row, h.end_row) for h in hits] == [(0, 100)]
    assert [leg.len_in_range for leg in hits[0].legs] == [6, 20, 20, 20, 32]
    assert [leg.gain for leg in hits[0].legs] == [-6.0, 20.0, -20.0, 20.0, -32.0]
    assert {leg.overall_slope for leg in hits[0].legs} == {-1.0, 1.0}
    assert hits[0].fittedslope > 0 and hits[0].residuals_mean == 0.0


def test_adaptive_exit_values(spark):
    # Flat at 5 up to the entry, so the smoothed level is 5 as well.
    closes = [5.0] * 20 + [5.05, 5.04, 5.2, 4.0]
    bars = bars_df(spark, {("T", "2030-01-02"): [(T0 + 60 * i, c, c) for i, c in enumerate(closes)]})
    hits = spark.createDataFrame([("T", "2030-01-02", 20, 0.0), ("T", "2030-01-02", 23, 0.0), ("T", "2030-01-02", 99, 0.0)],
                                 "ticker string, Date string, end_row int, residuals_mean double")
    found = {r.end_row: r for r in patterns.outcome_adaptive(bars, hits).collect()}
    assert set(found) == {20, 23}
    assert found[20].exit_offset == 2 and abs(found[20].exit_diff - 0.2) < 1e-9 and abs(found[20].min_diff - 0.04) < 1e-9
    assert found[23].exit_offset == 0 and abs(found[23].exit_diff + 1.2) < 1e-9
