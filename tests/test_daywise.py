"""map_days hands every ticker-day to the function whole, sorted, exactly once."""

import random

import pandas as pd
from pyspark.sql import functions as F

from minuteflow.config import apply_recommended
from minuteflow.operators.daywise import map_days


def test_days_arrive_whole_across_small_batches(spark):
    # Defined inside the test so it is pickled by value for the Python workers.
    def _day_summary(pdf: pd.DataFrame) -> pd.DataFrame:
        ts = pdf["Timestamp"].tolist()
        return pd.DataFrame({
            "ticker": [pdf["ticker"].iloc[0]], "Date": [pdf["Date"].iloc[0]], "n": [len(pdf)],
            "sorted": [ts == sorted(ts)], "first_ts": [ts[0]], "total": [float(pdf["Close"].sum())],
        })

    rng = random.Random(5)
    rows = []
    for ticker in ["A", "BB", "C.WS"]:
        for day in range(1, 9):
            n = rng.choice([1, 2, 3, 7, 20])
            stamps = rng.sample(range(100_000), n)
            for ts in stamps:
                # made-up bars: random times and prices
                rows.append((ticker, f"2030-01-{day:02d}", ts, None if rng.random() < 0.1 else rng.random()))
    df = spark.createDataFrame(rows, "ticker string, Date string, Timestamp long, Close double").repartition(3)
    schema = "ticker string, Date string, n long, sorted boolean, first_ts long, total double"
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = {(r.ticker, r.Date): r for r in map_days(df, _day_summary, schema).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = {}
    for ticker, date, ts, close in rows:
        want.setdefault((ticker, date), []).append((ts, close))
    assert set(got) == set(want)
    for key, bars in want.items():
        r = got[key]
        assert r.n == len(bars) and r.sorted
        assert r.first_ts == min(ts for ts, _ in bars)
        assert abs(r.total - sum(c for _, c in bars if c is not None)) < 1e-9


def test_partitions_stay_small_when_rows_grow(spark):
    """Rows beyond the session's partitions times the advised size go to more tasks, not to larger ones."""
    apply_recommended(spark)
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1m")
    try:
        rows = spark.range(1_000_000).select("id", F.rand(1).alias("x"), F.rand(2).alias("y")).repartition("id")
        tasks = len(rows.groupBy(F.spark_partition_id()).agg(F.max("x"), F.max("y")).collect())
    finally:
        spark.conf.set(name, before)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
