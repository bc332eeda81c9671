"""What the table jobs store, read and hold, on small made-up vendor tables."""

import pytest
from pyspark.sql import functions as F

from minuteflow.config import apply_recommended, new_location
from minuteflow.functions import kernels
from minuteflow.operators import clean, features, refresh, signals
from minuteflow.plans import jobs
from minuteflow.sources.vendor import Tables
from helpers import epoch, files_df, holidays_df, lines_df

OPEN = epoch("2030-01-02 14:30:00")
NAMES = ["AAA-2030-01-01-2030-01-09.csv", "BBB-2030-01-01-2030-01-09.csv", "AAA-2030-01-01-2030-01-09.csv"]


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up bars with gaps: two tickers on two days, and a file fetched later."""
    apply_recommended(spark)
    rows = [(k + 1, name, i, OPEN + 86_400 * day + 120 * i + 60 * (k == 2), 10.1 + i % 7, 12.3 + i, 9.7, 11.3 + i % 5, 100 + i)
            for k, name in enumerate(NAMES) for day in (range(2) if k < 2 else [1]) for i in range(30 - 8 * k)]
    files = files_df(spark, [(k + 1, name, f"2030-01-09 00:00:0{k}") for k, name in enumerate(NAMES)])
    base = new_location(spark, "test/vendor")
    lines_df(spark, rows).write.parquet(f"{base}/vendor_bars.parquet")
    (files.withColumn("fetch_kind", F.when(F.col("file_id") == 3, "refetch").otherwise("backfill"))
     .write.parquet(f"{base}/vendor_files.parquet"))
    holidays_df(spark).write.parquet(f"{base}/market_holidays.parquet")
    return base


@pytest.fixture(scope="module")
def years(spark):
    """Made-up bars of two tickers on a day in each of six years; the second file of a ticker was fetched later."""
    apply_recommended(spark)
    days = [epoch(f"{day} 15:00:00") for day in ("2028-01-05", "2029-01-04", "2030-01-03", "2031-01-02", "2032-01-06", "2033-01-05")]
    rows = [(k + 1, name, i, day + 60 * i + 30 * (k == 2), 10.0, 12.0, 9.0, 11.0 + i, 100)
            for k, name in enumerate(NAMES) for day in days for i in range(5)]
    files = files_df(spark, [(k + 1, name, f"2034-01-09 00:00:0{k}") for k, name in enumerate(NAMES)])
    base = new_location(spark, "test/years")
    lines_df(spark, rows).write.parquet(f"{base}/vendor_bars.parquet")
    (files.withColumn("fetch_kind", F.when(F.col("file_id") == 3, "refetch").otherwise("backfill"))
     .write.parquet(f"{base}/vendor_files.parquet"))
    holidays_df(spark).write.parquet(f"{base}/market_holidays.parquet")
    return base


@pytest.fixture
def small_tasks(spark):
    """Shuffled rows are not merged into few tasks, as in a large table."""
    own = {"advisoryPartitionSizeInBytes": "1b", "coalescePartitions.minPartitionSize": "1b", "coalescePartitions.initialPartitionNum": "6"}
    own = {f"spark.sql.adaptive.{k}": value for k, value in own.items()}
    before = {k: spark.conf.get(k, None) for k in own}
    for k, value in own.items():
        spark.conf.set(k, value)
    yield
    for k, value in before.items():
        spark.conf.unset(k) if value is None else spark.conf.set(k, value)


def tasks_of_ticker(bars, ticker="AAA"):
    """How many tasks have stored the ticker's bars."""
    return len({f.split("/part-")[1].split("-")[0] for f in bars.inputFiles() if f"ticker={ticker}/" in f})


def test_no_task_stores_all_years_of_a_ticker_before_a_delete(spark, years, small_tasks):
    assert tasks_of_ticker(jobs.delete_tickers(spark, years, ["BBB"])) > 1


def test_no_task_stores_all_years_of_a_ticker_in_an_upsert(spark, years, small_tasks):
    assert tasks_of_ticker(jobs.upsert_merge(spark, years)) > 1


def test_no_task_stores_all_years_of_a_ticker_in_an_insert(spark, years, small_tasks):
    assert tasks_of_ticker(jobs.insert_only_merge(spark, years)) > 1


def test_loads_store_a_ticker_by_ranges_of_days(spark, years, small_tasks):
    t = Tables(spark, years)
    table = refresh.BarTable.create(spark, new_location(spark, "test/bars"), refresh.VERSIONED_BAR_SCHEMA)
    refresh.add_lines(table, t.lines(), t.files(), t.holidays())
    ranges = sorted((r.first_date, r.last_date) for r in table.files().where("ticker = 'AAA'").collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_bars_are_stored_without_another_sort(spark):
    apply_recommended(spark)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1


def test_day_sorts_hold_each_value_once(spark):
    bars = spark.createDataFrame([("A", "2030-01-02", 1, 1.0)], "ticker string, Date string, Timestamp long, Close double")
    plan = features.forward_max_hold(bars)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS _span0" not in plan.split("Window")[-1]


def is_lean(spark, bars):
    """Whether the files leave out the percent prices that the rows have."""
    held = spark.read.parquet(*bars.inputFiles())
    assert bars.where("Close IS NOT NULL").count() == bars.count() > 0
    return held.where("Close IS NOT NULL OR Datetime IS NOT NULL").isEmpty()


def test_refreshed_table_leaves_out_what_follows_from_other_columns(spark, folder):
    bars = jobs.refresh_stored_table(spark, folder)
    assert is_lean(spark, bars)
    assert spark.read.parquet(*bars.inputFiles()).where("max_10 IS NOT NULL").isEmpty()
    want = jobs.update_merge_feature(spark, folder)
    assert sorted(map(tuple, bars.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_compacted_table_is_lean(spark, folder):
    assert is_lean(spark, jobs.compact_table(spark, folder))


def test_report_looks_at_days_with_new_lines(spark, folder):
    t = Tables(spark, folder)
    lines = t.lines().where("file_id = 3")
    want = clean.newest_versions(lines, t.files(), t.holidays()).select("ticker", "Date").distinct()
    assert refresh.days_of_lines(lines).collect() == want.collect() != []


def test_table_of_a_csv_folder_is_lean(spark, folder):
    t = Tables(spark, folder)
    table = refresh.BarTable.create(spark, new_location(spark, "test/bars"), refresh.VERSIONED_BAR_SCHEMA)
    refresh.add_lines(table, t.lines(), t.files(), t.holidays())
    assert is_lean(spark, table.read())


def test_insert_only_merge_is_lean(spark, folder):
    assert is_lean(spark, jobs.insert_only_merge(spark, folder))


def test_bars_are_flagged_by_the_times_of_hits_alone(spark):
    bars = spark.createDataFrame([(t, "2030-01-02", i) for t in "AB" for i in range(9)], "ticker string, Date string, Timestamp long")
    hits = spark.createDataFrame([("A", "2030-01-02", 1, 3), ("A", "2030-01-02", 3, 5)], "ticker string, Date string, start long, end long")
    got = signals.interval_flag(bars, hits).collect()
    assert len(got) == 18 and sorted((r.ticker, r.Timestamp) for r in got if r.in_interval) == [("A", i) for i in range(1, 6)]


def test_union_stores_no_table_of_its_own(spark, folder):
    assert all("/test/vendor/" in f for f in jobs.union_align(spark, folder).inputFiles())


def test_upsert_merge_is_lean(spark, folder):
    assert is_lean(spark, jobs.upsert_merge(spark, folder))


def test_table_after_a_delete_is_lean(spark, folder):
    assert is_lean(spark, jobs.delete_tickers(spark, folder))


def test_days_of_like_length_share_the_places_of_a_filter():
    series = [kernels.np.arange(n, dtype=float) for n in (300, 301, 400)]
    kernels._places_before.cache_clear()
    for x in series:
        assert kernels.gaussian_causal(x, 3)[-1] == pytest.approx(kernels.gaussian_smooth(x[:-1], 3)[-1])
    assert kernels._places_before.cache_info().misses == 1


def test_tasks_read_small_parts_unless_the_session_says_otherwise(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key, None)
    try:
        for own, want in ((None, "32m"), ("64m", "64m")):
            spark.conf.unset(key)
            if own:
                spark.conf.set(key, own)
            apply_recommended(spark)
            assert spark.conf.get(key) == want
    finally:
        spark.conf.unset(key)
        if before:
            spark.conf.set(key, before)


def test_only_lines_of_wanted_days_are_cleaned_again(spark, folder):
    days = spark.createDataFrame([("AAA", "2030-01-03")], "ticker string, Date string")
    t = Tables(spark, folder)
    got = jobs._clean(t, jobs._lines_of_days(t, days)).collect()
    want = jobs._clean(t).where("ticker = 'AAA' AND Date = '2030-01-03'").collect()
    assert sorted(got) == sorted(want) != []
