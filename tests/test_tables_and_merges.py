"""Merges, snapshots and table maintenance on small made-up bar tables."""

import glob
import os

import pytest

from minuteflow.config import apply_recommended, new_location
from minuteflow.operators import custom
from minuteflow.plans.jobs import ingest, read_bars
from helpers import epoch, files_df, holidays_df, lines_df

OPEN = epoch("2030-01-02 14:30:00")


def _lines(spark, tickers=("AAA", "BBB", "CCC"), minutes=30):
    rows = []
    for k, t in enumerate(tickers):
        name = f"{t}-2030-01-01-2030-01-03.csv"
        for m in range(minutes):
            if m % 7 == 3:
                continue
            rows.append((k + 1, name, m, OPEN + 60 * m, 10.0 + m, 11.0 + m, 9.0 + m, 10.0 + m, 100 + m))
    files = [(k + 1, f"{t}-2030-01-01-2030-01-03.csv", "2030-01-03 00:00:00") for k, t in enumerate(tickers)]
    return lines_df(spark, rows), files_df(spark, files), holidays_df(spark)


def _key_rows(df):
    return sorted(tuple(r) for r in df.select("ticker", "Timestamp", "Close_o", "Volume", "interpolate").collect())


def test_custom_feature_and_search(spark):
    lines, files, hol = _lines(spark, ("AAA",), minutes=60)
    bars = read_bars(spark, ingest(spark, lines, files, hol, new_location(spark, "test/clean")))
    with_vwap = custom.add_feature(bars, custom.running_vwap, custom.VWAP_SCHEMA,
                                   ["ticker", "Date", "Timestamp", "Close_o", "Volume"])
    first = with_vwap.orderBy("Timestamp").first()
    assert abs(first.vwap - first.Close_o) < 1e-9
    rising = custom.prefix_search(bars, lambda pdf: bool(pdf["Close"].is_monotonic_increasing), 10,
                                  ["ticker", "Date", "Timestamp", "Close"])
    hits = sorted((r.start, r.end) for r in rising.collect())
    assert hits and all(b > a for a, b in hits)
