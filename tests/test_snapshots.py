"""Snapshots that share files, incremental loads and trades, on small made-up tables."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from minuteflow.config import new_location
from minuteflow.operators import backfill, clean, features
from minuteflow.plans import jobs
from minuteflow.schemas import CLEAN_BAR_COLUMNS
from minuteflow.streaming import ticks
from helpers import epoch, files_df, holidays_df, lines_df

OPEN = epoch("2030-01-02 14:30:00")
DAY = 86_400
NAMES = {1: "AAA", 2: "BBB", 3: "AAA", 4: "C.B", 5: "AAA"}


def delivery(file_id, first, count, step=1, shift=0.0):
    name = f"{NAMES[file_id]}-2030-01-01-2030-01-09.csv"
    return [(file_id, name, i, first + 60 * step * i, 10.0 + i + shift, 12.0 + i, 9.0 + i, 11.0 + i + shift, 100 + i)
            for i in range(count)]


FIRST = delivery(1, OPEN, 30, 2) + delivery(1, OPEN + DAY, 20) + delivery(2, OPEN, 25)
LATER = (delivery(3, OPEN + 60, 10, 2, 5.0) + delivery(3, OPEN - 600, 2)  # missing minutes, and a new first bar of the day
         + delivery(4, OPEN + DAY, 15, 3) + delivery(5, OPEN, 5, 2, 1.0))  # a new ticker, and revised prices


@pytest.fixture(scope="module")
def side(spark):
    files = [(i, f"{n}-2030-01-01-2030-01-09.csv", f"2030-01-09 00:00:0{i}") for i, n in NAMES.items()]
    return files_df(spark, files), holidays_df(spark)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def with_max(bars):
    return features.forward_max_features(bars, windows=[10], keep=bars.columns)


def names(table, number=None):
    return {r.file for r in table.files(number).collect()}


def test_csv_folder(spark, side):
    """Misleading headers, a file without lines, one name fetched twice, empty fields, and a second run."""
    folder = new_location(spark, "test/fetched")
    fs = spark._jvm.org.apache.hadoop.fs
    store = fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def write(file_id, name, text):
        out = store.create(fs.Path(f"{folder}/{file_id}/{name}"))
        out.write(bytearray(text.encode()))
        out.close()

    lines = {}
    for r in FIRST + LATER:
        when = dt.datetime.fromtimestamp(r[3], dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        lines.setdefault(r[:2], []).append(f"{r[2]},{float(r[3])},0,{when},{r[4]},{r[5]},{r[6]},{r[7]},{r[8]}")
    for (file_id, name), texts in lines.items():
        write(file_id, name, "\n".join(["Close,Open,c,d,e,f,g,h,i", *texts, "99,,0,,,,,,", ""]))
    write(6, "DDD-2030-01-01-2030-01-09.csv", "Index,Timestamp\n")
    root = new_location(spark, "test/bars")
    want = rows(clean.clean_bars(lines_df(spark, FIRST + LATER), *side))
    for _ in range(2):
        assert rows(jobs.ingest_csv_folder(spark, folder, *side, root).read().select(*CLEAN_BAR_COLUMNS)) == want


def test_worklist_matches_a_plain_planner(spark):
    """Tickers that hold all, most, few and none of the days, with a run at and after midnight."""
    first, wanted = dt.date(2030, 1, 2), []
    for run in ("2030-12-31 00:00:00", "2030-12-28 13:30:00", "2030-05-02 00:00:00"):
        now = dt.datetime.fromisoformat(run)
        days = [first + dt.timedelta(i) for i in range(400)]
        # Sessions close at 21:00 UTC, or at 20:00 in summer.
        days = [d for d in days if d.weekday() < 5 and dt.datetime(d.year, d.month, d.day, 21) <= now]
        held = {"all": set(days), "most": set(days[:5] + days[9:]), "few": set(days[:20] + days[130:]), "none": set()}
        for ticker, own in held.items():
            missing = [d for d in days if d not in own]
            at = lambda d, h=0: dt.datetime(d.year, d.month, d.day, h)
            if 10 * len(own) > 9 * len(days):
                wanted += [(run, ticker, "missing_days", at(d), at(d, 23)) for d in missing]
                continue
            end = now
            while True:
                start = end - dt.timedelta(120)
                if any(start.date() <= d <= end.date() for d in missing):
                    wanted.append((run, ticker, "full_reload", start, end))
                end = start
                if start <= at(days[0]):
                    break
        table = spark.createDataFrame([(t, str(d)) for t, own in held.items() for d in own], "ticker string, Date string")
        found = backfill.download_worklist(spark.createDataFrame([(t,) for t in held], "ticker string"), table, holidays_df(spark),
                                           F.lit(run).cast("timestamp"))
        got = [(run, r.ticker, r.mode, r.s, r.e) for r in found.select(
            "ticker", "mode", F.date_format("request_start", "yyyy-MM-dd HH:mm:ss").alias("s"),
            F.date_format("request_end", "yyyy-MM-dd HH:mm:ss").alias("e")).collect()]
        assert sorted(got) == sorted((*w[:3], str(w[3]), str(w[4])) for w in wanted if w[0] == run)


def test_trades_give_the_same_bars_as_table_and_as_stream(spark):
    rng = random.Random(3)
    start = dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc)
    # Made-up trades with repeats, ties, missing values and tickers that differ only in case or spaces.
    trades = [(rng.choice(["A", "a", " A", "", None]), start + dt.timedelta(seconds=rng.choice([0, 59.5, 60, rng.random() * 9e4])),
               rng.randrange(40), rng.choice([1.0, 2.5, float("nan"), None, rng.random()])) for _ in range(800)]
    trades += trades[:200] + [("A", None, 1, 1.0)]
    table = spark.createDataFrame(trades, "ticker string, time timestamp, trade_id long, price double")
    frame = table.withColumn("time", F.col("time").cast("timestamp_ntz")).toPandas()
    con = duckdb.connect()
    con.register("trades", frame)
    want = sorted(con.execute(ticks.MINUTE_BARS_SQL).fetchall())
    assert sorted(map(tuple, ticks.minute_bars(table).collect())) == want
    landing, root, checkpoint = (new_location(spark, f"test/{k}") for k in ("trades", "bars", "checkpoint"))
    for part in table.randomSplit([0.5, 0.5], 1):  # the stream stops and goes on with new files
        part.repartition(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        ticks.start_trade_stream(stream, root, checkpoint).awaitTermination()
    assert sorted(map(tuple, ticks.read_bars(spark, root).collect())) == want
