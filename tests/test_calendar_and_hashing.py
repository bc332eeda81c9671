import hashlib

from pyspark.sql import functions as F

from minuteflow.functions.hashing import sha1_mod
from minuteflow.functions.timefmt import parse_utc_datetime
from minuteflow.operators.calendar import trading_calendar
from helpers import epoch, holidays_df


def test_session_open_follows_daylight_rule(spark):
    hol = holidays_df(spark, [("2030-03-12", "closed", "made-up closure"), ("2030-11-04", "early_close", "made-up")])
    cal = {r.Date: r for r in trading_calendar(hol, "2030-03-07", "2030-11-05").collect()}
    assert cal["2030-03-08"].open_ts == epoch("2030-03-08 14:30:00")   # before the second Sunday of March
    assert cal["2030-03-11"].open_ts == epoch("2030-03-11 13:30:00")   # daylight time
    assert cal["2030-11-01"].open_ts == epoch("2030-11-01 13:30:00")
    assert cal["2030-11-04"].open_ts == epoch("2030-11-04 14:30:00")   # after the first Sunday of November
    assert cal["2030-11-04"].early_close and not cal["2030-11-01"].early_close
    assert cal["2030-11-04"].close_ts - cal["2030-11-04"].open_ts == 23400
    assert "2030-03-12" not in cal and "2030-03-09" not in cal


def test_sha1_shard_matches_python(spark):
    names = ["AAPL", "BRK.B", "X", "ZZZZ.WS.A"]
    got = {r.t: r.s for r in spark.createDataFrame([(n,) for n in names], "t string")
           .select("t", sha1_mod(F.col("t")).alias("s")).collect()}
    for n in names:
        assert got[n] == int(hashlib.sha1(n.encode()).hexdigest(), 16) % 10 ** 8


def test_datetime_text_parses_only_in_its_exact_form(spark):
    right = {"2030-01-02 14:30:00": epoch("2030-01-02 14:30:00"), "2028-02-29 23:59:59": epoch("2028-02-29 23:59:59")}
    # Made-up damaged text, as vendors deliver it.
    wrong = ["2030-02-30 10:00:00", "2030-01-02 24:00:00", "2030-01-02 10:00:60", "2030-01-02T10:00:00", "2030-1-2 10:00:00",
             "2030-01-02 10:00:00\n", " 2030-01-02 10:00:00", "2030-01-02 10:00:00.5", "2030-01-02", "NaT", "0", "", None]
    df = spark.createDataFrame([(t,) for t in [*right, *wrong]], "t string")
    got = {r.t: r.s for r in df.select("t", F.unix_seconds(parse_utc_datetime(F.col("t"))).alias("s")).collect()}
    assert got == right | dict.fromkeys(wrong)
