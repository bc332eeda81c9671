"""Planning of vendor downloads: targets, high-water marks, windows, batches, shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minuteflow.config import broadcast_if_small, work_root
from minuteflow.functions.hashing import SHARD_MODULUS, sha1_mod
from minuteflow.functions.timefmt import utc_date
from minuteflow.operators.calendar import business_days_only, calendar_from_bounds
from minuteflow.operators.raw import skip_nameless_files, ticker_of_file

# Start of the bar history when a ticker holds no bars yet.
HISTORY_START = "2012-05-16 00:00:00"
WINDOW_DAYS = 120
MICROS_PER_DAY = 86_400_000_000


def ticker_targets(ticker_list: DataFrame) -> DataFrame:
    """Distinct stripped tickers of the ticker list, with the first line holding each."""
    stripped = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    rows = ticker_list.select(stripped.alias("ticker"), "line_no").where(F.col("ticker") != "")
    return rows.groupBy("ticker").agg(F.min("line_no").alias("first_line"))


def high_water_marks(targets: DataFrame, bars: DataFrame, history_start: str = HISTORY_START) -> DataFrame:
    """Per target ticker: first and last bar time held and where an incremental load starts."""
    held = bars.groupBy("ticker").agg(F.min("Datetime").alias("min_datetime"), F.max("Datetime").alias("max_datetime"))
    out = targets.select("ticker").join(held, on="ticker", how="left")
    start = F.to_timestamp(F.lit(history_start + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return out.withColumn("next_start", F.coalesce(F.col("max_datetime"), start))


def backfill_plan(marks: DataFrame, run_time: Column, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Windows k = 0, 1, ...: end = R - k * length, start = end - length, while end > next_start.

    The oldest window may reach before the start; adjacent windows share
    their boundary instant.  A ticker starting at or after R gets no rows.
    """
    length = window_days * MICROS_PER_DAY
    r = F.unix_micros(run_time)
    span = r - F.unix_micros(F.col("next_start"))
    n_windows = F.ceil(span / F.lit(length)).cast("int")
    plan = (marks.where(span > 0)
            .select("ticker", F.explode(F.sequence(F.lit(0), n_windows - 1)).alias("k"), r.alias("_r")))
    end = F.col("_r") - F.col("k").cast("long") * length
    return plan.select("ticker", F.col("k").cast("int").alias("k"),
                       F.timestamp_micros(end - length).alias("window_start"),
                       F.timestamp_micros(end).alias("window_end"))


def latest_file_per_ticker(files: DataFrame) -> DataFrame:
    """Per ticker, the cached file whose name ends latest (ties: later arrival, larger id)."""
    named = skip_nameless_files(files).select(
        ticker_of_file().alias("ticker"), "file_id", "file_name", "fetched_at",
        F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})\.csv$", 1), "yyyy-MM-dd").alias("end_date"))
    best = named.groupBy("ticker").agg(F.max(F.struct("end_date", "fetched_at", "file_id", "file_name")).alias("b"))
    return best.select("ticker", F.col("b.file_id").alias("file_id"), F.col("b.file_name").alias("file_name"),
                       F.col("b.end_date").alias("end_date"))


def global_positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """0-based position of each row in a total order, computed without a single-task sort.

    Rows are range-partitioned on the order and pinned with a checkpoint so
    both passes see the same partitions; each partition numbers its rows and
    adds the row count of all earlier partitions (a table of one row per
    partition, which is what gets broadcast).
    """
    ordered = df.repartitionByRange(*[F.col(c) for c in order_cols]).withColumn("_pid", F.spark_partition_id())
    work_root(df.sparkSession)  # sets the checkpoint folder where the session has none
    ordered = ordered.checkpoint()
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)) - 1)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(F.broadcast(offsets.select("_pid", "_offset")), on="_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")


def file_batches(files: DataFrame, batch_size: int = 25) -> DataFrame:
    """Files (names not starting with '-') in name order, then id, in batches of `batch_size`."""
    named = skip_nameless_files(files).select("file_id", "file_name")
    placed = global_positions(named, ["file_name", "file_id"], "_p")
    return placed.select("file_id", "file_name", F.floor(F.col("_p") / batch_size).cast("int").alias("batch_no"))


def stable_shard(targets: DataFrame, m: int = 4, r: int = 0) -> DataFrame:
    """shard = SHA-1 of the ticker mod 10^8; a loader takes the tickers with shard mod m = r."""
    shard = sha1_mod(F.col("ticker"), SHARD_MODULUS)
    return targets.select("ticker", shard.alias("shard")).withColumn("selected", F.pmod("shard", F.lit(m)) == r)


def not_yet_complete_days(typed_new: DataFrame, table: DataFrame, holidays: DataFrame,
                          max_rows: int = 140) -> DataFrame:
    """(file, ticker, business Date) of new lines whose day the table holds in <= max_rows real bars."""
    pairs = business_days_only(typed_new.select("file_id", "ticker", "Date").distinct(), holidays)
    existing = (table.where(~F.col("interpolate")).groupBy("ticker", "Date")
                .agg(F.count(F.lit(1)).alias("n_existing")))
    out = pairs.join(existing, on=["ticker", "Date"], how="left").withColumn(
        "n_existing", F.coalesce(F.col("n_existing"), F.lit(0).cast("long")))
    return out.where(F.col("n_existing") <= max_rows).select("file_id", "ticker", "Date", "n_existing")


def all_days_present(plan: DataFrame, bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per planned window: business days in it, days the table holds, and completeness."""
    bounds = plan.select("ticker", "k", utc_date(F.unix_seconds("window_start")).alias("start"),
                         utc_date(F.unix_seconds("window_end")).alias("end"))
    days = calendar_from_bounds(bounds, holidays, keep=("ticker", "k")).select("ticker", "k", "Date")
    present = bars.select("ticker", "Date").distinct().withColumn("_held", F.lit(1))
    counted = days.join(present, on=["ticker", "Date"], how="left").groupBy("ticker", "k").agg(
        F.count(F.lit(1)).alias("n_expected"), F.count("_held").alias("n_present"))
    out = plan.select("ticker", "k").join(counted, on=["ticker", "k"], how="left").select(
        "ticker", "k", F.coalesce("n_expected", F.lit(0).cast("long")).alias("n_expected"),
        F.coalesce("n_present", F.lit(0).cast("long")).alias("n_present"))
    return out.withColumn("complete", F.col("n_present") == F.col("n_expected"))


def download_worklist(targets: DataFrame, held: DataFrame, holidays: DataFrame, run_time: Column,
                      window_days: int = WINDOW_DAYS) -> DataFrame:
    """Time ranges to request per ticker: single days if few are missing, else whole windows.

    `held` has the ticker-days in the bar table.  The days wanted are the business days from the first one held by any
    ticker whose session has closed by `run_time`.  A ticker that holds more than nine tenths of them asks for each missing day
    (00:00 to 23:00 UTC); any other asks for those windows, stepping back from `run_time`, that hold a missing day.
    A missing day names its windows by its distance from the run, so no days are compared with ranges.
    """
    day = utc_date(F.unix_seconds(run_time))
    span = held.agg(F.to_date(F.min("Date")).alias("start"), F.max(day).alias("end"))
    wanted = calendar_from_bounds(span, holidays).where(F.col("close_ts") <= F.unix_seconds(run_time)).select("Date")
    # The trading days since the first bar: some thousands at most.
    days = wanted.agg(F.collect_list("Date").alias("days")).select("days").scalar()
    asked = targets.select("ticker", days.alias("days")).select("ticker", F.explode("days").alias("Date"), F.size("days").alias("n"),
                                                                F.array_min("days").alias("first"))
    missing = asked.join(held, ["ticker", "Date"], "left_anti")
    missing = missing.withColumn("n_missing", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    few = 10 * (F.col("n") - F.col("n_missing")) > 9 * F.col("n")
    start = F.to_timestamp("Date")
    single = missing.where(few).select("ticker", F.lit("missing_days").alias("mode"), start.alias("request_start"),
                                       (start + F.expr("INTERVAL 23 HOURS")).alias("request_end"))
    # Windows share their boundary days.  The oldest one starts at or before the first day wanted.
    back = F.datediff(day, F.to_date("Date"))
    step = window_days * 86_400
    last = F.greatest(F.ceil((F.unix_seconds(run_time) - F.unix_seconds(F.to_timestamp("first"))) / step) - 1, F.lit(0))
    k = F.explode(F.array_distinct(F.array(F.floor(back / window_days), F.greatest(F.ceil(back / window_days) - 1, F.lit(0)))))
    windows = missing.where(~few).select("ticker", last.alias("last"), k.alias("k")).where("k <= last").select("ticker", "k").distinct()

    def back_by(windows):
        return F.timestamp_micros(F.unix_micros(run_time) - windows.cast("long") * F.lit(step * 1_000_000))

    return single.union(windows.select("ticker", F.lit("full_reload"), back_by(F.col("k") + 1), back_by(F.col("k"))))


def files_fetched(files: DataFrame, before=None, at_or_after=None) -> DataFrame:
    """File ids fetched before and/or at-or-after given instants (Columns or literals)."""
    out = files
    if before is not None:
        out = out.where(F.col("fetched_at") < before)
    if at_or_after is not None:
        out = out.where(F.col("fetched_at") >= at_or_after)
    return out.select("file_id")


def lines_of_files(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Vendor lines of the given files (semi join; the id list is broadcast when small)."""
    return lines.join(broadcast_if_small(file_ids), on="file_id", how="left_semi")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TICKER_TARGETS_SQL = r"""
SELECT ticker, min(line_no) AS first_line
FROM (SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS ticker, line_no FROM ticker_list)
WHERE ticker <> '' GROUP BY ALL
"""

LATEST_FILE_PER_TICKER_SQL = r"""
SELECT ticker, file_id, file_name, end_date FROM (
  SELECT split_part(file_name, '-', 1) AS ticker, file_id, file_name,
         TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS end_date,
         row_number() OVER (PARTITION BY split_part(file_name, '-', 1)
                            ORDER BY TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE)
                                     DESC NULLS LAST, fetched_at DESC, file_id DESC) AS rk
  FROM vendor_files WHERE NOT starts_with(file_name, '-'))
WHERE rk = 1
"""

FILE_BATCHES_SQL = """
SELECT file_id, file_name, CAST((row_number() OVER (ORDER BY file_name COLLATE "C", file_id) - 1) // 25 AS INTEGER)
         AS batch_no
FROM vendor_files WHERE NOT starts_with(file_name, '-')
"""

STABLE_SHARD_SQL = f"""
WITH targets AS ({TICKER_TARGETS_SQL}),
h AS (SELECT ticker, sha1(ticker) AS hx FROM targets),
digits AS (SELECT ticker, i, CAST(('0x' || substr(hx, i, 1)) AS BIGINT) AS v FROM h, range(1, 41) AS r(i)),
folded AS (
  SELECT ticker, list_reduce(list(v ORDER BY i), lambda a, b: (a * 16 + b) % 100000000, CAST(0 AS BIGINT)) AS shard
  FROM digits GROUP BY ticker)
SELECT ticker, CAST(shard AS BIGINT) AS shard, shard % 4 = 0 AS selected FROM folded
"""
