"""Inclusive time bounds, exact filled volumes, and a session without a checkpoint folder."""

import os
import subprocess
import sys

import pytest

from helpers import epoch, files_df, holidays_df, lines_df
from minuteflow.operators import clean, lookup


@pytest.mark.parametrize("lower,upper,want", [
    (None, None, [0, 1, 2, 3]), ("2030-01-02 23:00:00", None, [1, 2, 3]), (None, "2030-01-03 01:00:00", [0, 1, 2]),
    ("2030-01-02 23:00:00", "2030-01-03 01:00:00", [1, 2]), (None, "2030-01-02 20:00:00-05:00", [0, 1, 2]),
    ("2030-1-3", None, [2, 3])])
def test_range_bounds_are_inclusive(spark, lower, upper, want):
    times = ["2030-01-02 22:59:59", "2030-01-02 23:00:00", "2030-01-03 01:00:00", "2030-01-04 00:00:00"]
    bars = spark.createDataFrame([(i, t, t[:10]) for i, t in enumerate(times)], "i int, t string, Date string")
    found = lookup.date_range_scan(bars.selectExpr("i", "CAST(t AS timestamp) AS Datetime", "Date"), lower, upper)
    assert sorted(r.i for r in found.collect()) == want


def test_filled_volume_is_exact(spark):
    start, name = epoch("2030-01-02 15:00:00"), "AAA-2030-01-01-2030-01-05.csv"
    lines = lines_df(spark, [(1, name, 0, start, 10.0, 10.0, 10.0, 10.0, 359), (1, name, 1, start + 17 * 60, 10.0, 10.0, 10.0, 10.0, 9760)])
    bars = clean.clean_bars(lines, files_df(spark, [(1, name, "2030-01-05 00:00:00")]), holidays_df(spark))
    volume = {(r.Timestamp - start) // 60: r.Volume for r in bars.collect()}
    assert volume == {k: (359 * 17 + k * 9401) // 17 for k in range(18)} and volume[13] == 7548


def test_tables_are_written_without_a_checkpoint_setting(data_dir):
    code = f"""
from pyspark.sql import SparkSession
from minuteflow.plans import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert jobs.file_batches(spark, {data_dir + '/sf0.001'!r}).count() > 0
assert jobs.clean_bars(spark, {data_dir + '/sf0.001'!r}).count() > 0
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600,
                          env={**os.environ, "PYTHONPATH": ":".join(sys.path)})
    assert done.returncode == 0, done.stderr[-2000:]
