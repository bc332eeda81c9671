"""Cleaning rules on hand-made vendor lines (made-up tickers and prices)."""

from pyspark.sql import functions as F

from minuteflow.operators.clean import clean_bars
from minuteflow.operators.raw import dedupe_bars, read_vendor_bars
from helpers import epoch, files_df, holidays_df, lines_df

# 2030-01-02 is a Wednesday; the session opens 09:30 New York = 14:30 UTC.
OPEN = epoch("2030-01-02 14:30:00")
NAME = "TEST-2030-01-01-2030-01-03.csv"


def _clean(spark, rows, files=None, holidays=()):
    files = files or [(1, NAME, "2030-01-03 00:00:00")]
    return clean_bars(lines_df(spark, rows), files_df(spark, files), holidays_df(spark, holidays))


def test_linear_series_with_removed_rows_comes_back(spark):
    minutes = list(range(0, 60))
    removed = {3, 4, 5, 17, 30, 31, 58}
    rows = [(1, NAME, i, OPEN + 60 * m, 10.0 + m, 11.0 + m, 9.0 + m, 10.5 + m, 100 + 10 * m)
            for i, m in enumerate(minutes) if m not in removed]
    got = {r.Timestamp: r for r in _clean(spark, rows).collect()}
    assert sorted(got) == [OPEN + 60 * m for m in minutes]
    for m in minutes:
        r = got[OPEN + 60 * m]
        assert r.interpolate == (m in removed)
        assert abs(r.Open_o - (10.0 + m)) < 1e-9 and abs(r.Close_o - (10.5 + m)) < 1e-9
        assert r.Volume == 100 + 10 * m
        assert abs(r.Open - 100.0 * m / 10.0) < 1e-9


def test_short_gaps_session_edges_and_zero_base(spark):
    pre = OPEN - 300
    rows = [
        (1, NAME, 0, pre, 0.0, 1.0, 0.0, 1.0, 5),           # zero first open: no percentages for the day
        (1, NAME, 1, OPEN + 60, 2.0, 2.0, 2.0, 2.0, 5),      # gap across the open: no fill
        (1, NAME, 2, OPEN + 90, 2.0, 2.0, 2.0, 2.0, 5),      # two bars in one minute
        (1, NAME, 3, OPEN + 180, 2.0, 2.0, 2.0, 2.0, None),  # 90-second gap: nothing added; null Volume -> 0
    ]
    out = sorted(_clean(spark, rows).collect(), key=lambda r: r.Timestamp)
    assert [r.Timestamp for r in out] == [pre, OPEN + 60, OPEN + 90, OPEN + 180]
    assert all(r.Open is None and r.Close is None for r in out)
    assert out[-1].Volume == 0


def test_invalid_rows_weekends_and_holidays_are_dropped(spark):
    saturday = epoch("2030-01-05 15:00:00")
    holiday = epoch("2030-01-03 15:00:00")
    rows = [
        (1, NAME, 0, OPEN, 1.0, 1.0, 1.0, 1.0, 1),
        (1, NAME, 1, OPEN + 60, 1.0, 1.0, 1.0, 1.0, 1, "2030-02-30 25:61:00"),
        (1, NAME, 2, None, 1.0, 1.0, 1.0, 1.0, 1),
        (1, NAME, 3, saturday, 1.0, 1.0, 1.0, 1.0, 1),
        (1, NAME, 4, holiday, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    out = _clean(spark, rows, holidays=[("2030-01-03", "closed", "made-up closure")]).collect()
    assert [r.Timestamp for r in out] == [OPEN]


def test_newest_file_wins_and_repeats_collapse(spark):
    other = "TEST-2030-01-02-2030-01-04.csv"
    rows = [
        (1, NAME, 0, OPEN, 1.0, 1.0, 1.0, 1.0, 1),
        (1, NAME, 0, OPEN, 1.0, 1.0, 1.0, 1.0, 1),
        (2, other, 7, OPEN, 1.0, 1.0, 1.0, 3.0, 9),
        (1, NAME, 1, OPEN + 60, 1.0, 1.0, 1.0, 2.0, 1),
    ]
    files = [(1, NAME, "2030-01-03 00:00:00"), (2, other, "2030-01-04 00:00:00")]
    out = sorted(_clean(spark, rows, files).collect(), key=lambda r: r.Timestamp)
    assert [(r.Timestamp, r.Close_o, r.Volume) for r in out] == [(OPEN, 3.0, 9), (OPEN + 60, 2.0, 1)]
    dd = dedupe_bars(lines_df(spark, rows), files_df(spark, files)).collect()
    assert sorted((r.Timestamp, r.file_id) for r in dd) == [(OPEN, 2), (OPEN + 60, 1)]


def test_read_vendor_bars_types_and_sentinel_date(spark):
    rows = [(1, NAME, 0, OPEN + 0.7, 1.0, 1.0, 1.0, 1.0, 12.9), (1, NAME, 1, OPEN, 1.0, 1.0, 1.0, 1.0, 1, "NaT"),
            (1, "-2030-01-01-2030-01-02.csv", 0, OPEN, 1.0, 1.0, 1.0, 1.0, 1)]
    out = sorted(read_vendor_bars(lines_df(spark, rows)).collect(), key=lambda r: r.Index)
    assert len(out) == 2
    assert out[0].Timestamp == OPEN and out[0].Volume == 12 and out[0].Date == "2030-01-02"
    assert out[1].Datetime is None and out[1].Date == "2000-12-31"


def test_bars_to_store_lie_by_ticker(spark):
    """The filled bars of a ticker are in one task, so writing them by ticker moves no row."""
    rows = [(i, f"T{i}-2030-01-01-2030-01-05.csv", k, 1893594600 + 86400 * (k // 9) + 300 * k, 10.0, 11.0, 9.0, 10.5, 100)
            for i in range(6) for k in range(18)]
    files = files_df(spark, [(i, f"T{i}-2030-01-01-2030-01-05.csv", "2030-01-05 00:00:00") for i in range(6)])
    bars = clean_bars(lines_df(spark, rows), files, holidays_df(spark), by_ticker=True)
    assert bars.select("ticker", F.spark_partition_id().alias("task")).distinct().count() == 6
