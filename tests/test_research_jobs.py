"""Backtests and user features against the operators they stand for, on small made-up bars."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from minuteflow import config
from minuteflow.functions import kernels
from minuteflow.operators import custom, features, patterns, signals

START = 1_893_594_600


@pytest.fixture(scope="module")
def bars(spark):
    """Random walks over three days of two tickers; one close is missing and one price is 0."""
    rng = np.random.default_rng(12)
    rows = []
    for ticker in ("AAA", "BBB"):
        for day in range(3):
            x = np.cumsum(rng.normal(0, 0.1, 330)) + 3 * np.sin(np.arange(330) / 16)
            for i, v in enumerate(x.tolist()):
                missing = ticker == "BBB" and day == 1 and i == 200
                rows.append((ticker, f"2030-01-0{2 + day}", START + 86_400 * day + 60 * i + 60 * (i > 99), None if missing else v,
                             0.0 if i == 60 else 100 + v, 10 + i % 7))
    return spark.createDataFrame(rows, "ticker string, Date string, Timestamp long, Close double, Close_o double, Volume long")


def test_smoothing_gains_equal_the_rule_on_smoothed_closes(bars):
    got = {(r.ticker, r.Date, r.look_ahead): (r.bull, r.bear) for r in signals.smoothing_gains(bars, [4]).collect()}
    assert len(got) == 12
    for look_ahead, smooth, name in ((True, features.gaussian_smooth(bars, [4]), "gauss4"),
                                     (False, features.gaussian_causal(bars, 4), "gauss_causal")):
        series = bars.drop("Close").join(smooth.withColumnRenamed(name, "Close"), ["ticker", "Timestamp"])
        for side, inverse in enumerate((False, True)):
            trades = signals.rule_intervals(series, inverse).groupBy("ticker", "Date").agg(F.coalesce(F.sum("per_gain"), F.lit(0.0)).alias("g"))
            want = {(r.ticker, r.Date, look_ahead): r.g for r in trades.collect()}
            for key in (k for k in got if k[2] == look_ahead):
                assert got[key][side] == pytest.approx(want.get(key, 0.0), abs=1e-9)
    years = signals.gains_by_year(signals.smoothing_gains(bars, [4, 6])).collect()
    assert [(r.year, r.n_days) for r in years] == [(2030, 6)] * 4


def test_feature_expressions_equal_the_pandas_form(bars):
    running = lambda day: day.rowsBetween(Window.unboundedPreceding, 0)
    found = custom.add_expressions(
        bars, vwap=lambda day: F.sum(F.col("Close_o") * F.col("Volume")).over(running(day)) / F.sum("Volume").over(running(day)),
        move=lambda day: F.col("Close") - F.lag("Close").over(day))
    rows = {(r.ticker, r.Timestamp): r for r in found.collect()}
    want = custom.add_feature(bars, custom.running_vwap, custom.VWAP_SCHEMA, ["ticker", "Date", "Timestamp", "Close_o", "Volume"])
    for r in want.collect():
        assert rows[r.ticker, r.Timestamp].vwap == pytest.approx(r.vwap)
    for r in features.first_difference(bars).collect():
        assert rows[r.ticker, r.Timestamp].move == r.diff


def test_zigzag_outcomes_equal_single_operators(bars):
    """Hits of a loose shape, followed up in one call and by the operators for each outcome."""
    rules = patterns.ZigzagRules(legs=[(0.0, 0.9, "-"), (0.0, 0.9, "+")], window=40, accept_early_end=True)
    hits = patterns.zigzag_search(bars, rules).cache()
    got = {(r.ticker, r.Date, r.end_row): r for r in patterns.zigzag_outcomes(bars, rules).collect()}
    assert len(got) == hits.count() > 3
    for r in signals.outcome_fixed(bars, hits.withColumn("end", F.col("end_row").cast("long")), keep_date=True).collect():
        found = got[r.ticker, r.Date, r.end]
        assert (found.fixed_exit_offset, found.fixed_min_diff, found.fixed_exit_diff) == (r.exit_offset, r.min_diff, r.exit_diff)
    for r in patterns.outcome_adaptive(bars, hits).collect():
        found = got[r.ticker, r.Date, r.end_row]
        assert (found.adaptive_exit_offset, found.adaptive_min_diff, found.adaptive_exit_diff) == (r.exit_offset, r.min_diff, r.exit_diff)


def test_tail_blend_of_a_day(bars):
    """The last sixteen values are the blend of smoothings, all others the wide smoothing."""
    day = bars.where("ticker = 'AAA' AND Date = '2030-01-02'").orderBy("Timestamp").toPandas()
    x, weights = day.Close.to_numpy(), kernels.tail_blend_weights()
    want = kernels.gaussian_smooth(x, 20)
    for r in range(16):
        want[len(x) - 1 - r] = sum(kernels.gaussian_smooth(x, s)[len(x) - 1 - r] * weights[r, s - 2] for s in range(2, 10))
    found = features.tail_blend(bars).where("ticker = 'AAA'").orderBy("Timestamp").limit(len(x)).toPandas()
    assert np.allclose(found.blended, want)


def test_prefix_search_over_arrays_equals_frames(bars):
    """The predicate sees the same growing prefixes in both forms, the day with a missing close included."""
    columns = ["ticker", "Date", "Timestamp", "Close"]

    def falling(rows):
        return custom.never_rising_tail({"Close": np.asarray(rows["Close"])}, 4)

    frames = custom.prefix_search(bars, falling, 4, columns).collect()
    arrays = custom.prefix_search(bars, lambda rows: custom.never_rising_tail(rows, 4), 4, columns, arrays=True).collect()
    assert sorted(frames) == sorted(arrays) and len(arrays) > 6
    assert not custom.never_rising_tail({"Close": np.array([3.0, np.nan, 1.0])}, 3)


def test_windows_run_on_small_partitions(spark):
    """Without a size set by the user, partitions stay well under Spark's default; a user's size stays."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    for own, want in ((None, "16m"), ("8m", "8m")):
        session = spark.newSession()
        session.conf.unset(key)
        if own:
            session.conf.set(key, own)
        config.apply_recommended(session)
        assert session.conf.get(key) in (want, str(int(want[:-1]) << 20), f"{int(want[:-1]) << 20}b")
