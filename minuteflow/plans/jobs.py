"""Jobs over one data set folder holding the raw tables as `<name>.parquet`.

Each function takes (spark, base_dir) and returns a DataFrame; jobs that
maintain stored tables write fresh snapshot folders under the session's
`spark.checkpoint.dir` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import apply_recommended, broadcast_if_small, new_location, stored
from minuteflow.functions.timefmt import open_epoch_sql, utc_date_str
from minuteflow.operators import (backfill, calendar, clean, custom, features, lookup, merge, patterns, quality,
                                  raw, refresh, signals, tables)
from minuteflow.operators.snapshots import BarTable
from minuteflow.plans import defaults
from minuteflow.schemas import (BASE_COLUMN, BASED_BAR_SCHEMA, CLEAN_BAR_COLUMNS, CLEAN_BAR_SCHEMA, YEAR_BAR_KEY,
                                YEAR_COLUMN)
from minuteflow.sources.vendor import Tables, read_fetched_csv


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    apply_recommended(spark)
    return Tables(spark, base_dir)


def _clean(t: Tables, lines: DataFrame | None = None, to_store: bool = False) -> DataFrame:
    """The clean bars; those to be stored lie by ticker and year, and have the year and the day's first Open beside them."""
    return clean.clean_bars(t.lines() if lines is None else lines, t.files(), t.holidays(), by_ticker=to_store, based=to_store)


def _lines_of_days(t: Tables, days: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Vendor lines (default: all) of the given ticker-days; as days are cleaned apart, these give their bars."""
    keyed = (t.lines() if lines is None else lines).withColumns({"ticker": raw.ticker_of_file(), "Date": utc_date_str(F.floor("Timestamp"))})
    return keyed.join(broadcast_if_small(days), ["ticker", "Date"], "left_semi").drop("ticker", "Date")


def _dedupe(t: Tables) -> DataFrame:
    return raw.dedupe_bars(t.lines(), t.files())


def ingest(spark: SparkSession, lines: DataFrame, files: DataFrame, holidays: DataFrame, dest: str,
           existing: DataFrame | None = None) -> str:
    """Clean vendor lines into a ticker-partitioned table snapshot at `dest`.

    With `existing` (the current table), only bars whose key it lacks are
    added, so running the same files again adds no rows.  The per-column
    validation report is stored beside the data in `_validation_report`.
    """
    bars = clean.clean_bars(lines, files, holidays, by_ticker=True, based=True)
    if existing is not None:
        bars = merge.insert_only_merge(existing.select(*CLEAN_BAR_COLUMNS), bars)
    tables.write_partitioned(bars, dest, together=existing is None)
    raw.validation_report(lines).coalesce(1).write.mode("errorifexists").parquet(dest + "/_validation_report")
    return dest


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_partitioned(spark, path, CLEAN_BAR_SCHEMA, CLEAN_BAR_COLUMNS)


def _stored_clean(spark: SparkSession, t: Tables) -> str:
    return ingest(spark, t.lines(), t.files(), t.holidays(), tables.new_snapshot(spark, "clean_bars"))


# ---------------------------------------------------------------- ingest and raw bars

def clean_bars(spark, base_dir):
    t = _tables(spark, base_dir)
    return read_bars(spark, _stored_clean(spark, t))


def read_vendor_bars(spark, base_dir):
    return raw.read_vendor_bars(_tables(spark, base_dir).lines())


def bad_datetime_report(spark, base_dir):
    return raw.bad_datetime_report(_tables(spark, base_dir).lines())


def validation_report(spark, base_dir):
    return raw.validation_report(_tables(spark, base_dir).lines())


def dedupe_bars(spark, base_dir):
    return _dedupe(_tables(spark, base_dir))


def trading_calendar(spark, base_dir):
    t = _tables(spark, base_dir)
    return calendar.calendar_from_bounds(calendar.holiday_years_bounds(t.holidays()), t.holidays())


def ticker_metadata(spark, base_dir):
    return quality.ticker_metadata(_tables(spark, base_dir).ticker_meta())


def ticker_targets(spark, base_dir):
    return backfill.ticker_targets(_tables(spark, base_dir).ticker_list())


# ---------------------------------------------------------------- table maintenance

def table_detail(spark, base_dir):
    t = _tables(spark, base_dir)
    return tables.table_detail(spark, _stored_clean(spark, t), CLEAN_BAR_SCHEMA)


def compact_table(spark, base_dir, files_per_partition: int = 1):
    t = _tables(spark, base_dir)
    source = _stored_clean(spark, t)
    dest = tables.compact_table(spark, source, tables.new_snapshot(spark, "clean_bars"), CLEAN_BAR_SCHEMA,
                                files_per_partition)
    return read_bars(spark, dest)


def delete_tickers(spark, base_dir, tickers=None):
    """The stored table without some tickers (default: the busiest one); no kept file is written again."""
    t = _tables(spark, base_dir)
    table = BarTable.create(spark, new_location(spark, "tables/bars"), BASED_BAR_SCHEMA)
    table.replace(None, _clean(t, to_store=True), together=True)
    table.delete_tickers(tickers if tickers is not None else defaults.busiest_ticker(t.lines()))
    return table.read().select(*CLEAN_BAR_COLUMNS)


def _with_forward_max(bars: DataFrame) -> DataFrame:
    """The bars with their forward-maximum columns, from one pass over each day."""
    return features.forward_max_features(bars, keep=bars.columns)


def _later_files(t: Tables) -> DataFrame:
    """Files fetched since the first one that is not part of the backfill."""
    cutoff = t.files().where("fetch_kind <> 'backfill'").agg(F.min("fetched_at").alias("c")).select("c").scalar()
    return backfill.files_fetched(t.files(), at_or_after=cutoff)


def refresh_stored_table(spark, base_dir):
    """The recurring load: later files join the stored feature table, and only the days they touch are computed anew."""
    t = _tables(spark, base_dir)
    later = _later_files(t)

    def with_features(bars: DataFrame) -> DataFrame:
        return features.forward_max_features(bars, keep=bars.columns, ahead=True)

    first = with_features(refresh.versioned_bars(t.lines().join(later, "file_id", "left_anti"), t.files(), t.holidays()))
    table = BarTable.create(spark, new_location(spark, "tables/bars"), first.schema)
    table.replace(None, first, together=True)
    refresh.add_lines(table, backfill.lines_of_files(t.lines(), later), t.files(), t.holidays(), with_features)
    return table.read().select(*CLEAN_BAR_COLUMNS, *[f"max_{size}" for size in features.FORWARD_WINDOWS])


def ingest_csv_folder(spark, folder: str, files: DataFrame, holidays: DataFrame, root: str) -> BarTable:
    """Take a folder of vendor CSV files, `<file id>/<file name>`, into the bar table at `root`.

    The table is made first, with all its columns, where it does not exist yet.  Taking in the same files
    again adds no rows.
    """
    apply_recommended(spark)
    table = BarTable(spark, root)
    if not table.exists():
        table = BarTable.create(spark, root, refresh.VERSIONED_BAR_SCHEMA)
    refresh.add_lines(table, read_fetched_csv(spark, folder), files, holidays)
    return table


def load_report(spark, base_dir):
    """What the latest loads changed in the stored table, per ticker-day, and whether the day became complete."""
    t = _tables(spark, base_dir)
    later = _later_files(t)
    table = BarTable.create(spark, new_location(spark, "tables/bars"), refresh.VERSIONED_BAR_SCHEMA)
    before = table.replace(None, refresh.versioned_bars(t.lines().join(later, "file_id", "left_anti"), t.files(), t.holidays()),
                           together=True)
    lines = backfill.lines_of_files(t.lines(), later)
    after = refresh.add_lines(table, lines, t.files(), t.holidays())
    # Only days with new lines can differ; the changed files hold others too.
    days = broadcast_if_small(refresh.days_of_lines(lines))
    return quality.load_report(*[rows.join(days, ["ticker", "Date"], "left_semi") for rows in table.changed_rows(before, after)])


def _feature_table(t: Tables) -> DataFrame:
    bars = _clean(t, to_store=True)
    # The key check runs inside the merge: the features are computed once, and a duplicate fails the write.
    return merge.update_merge(bars, features.forward_max_features(bars, keep=YEAR_BAR_KEY, apart=[YEAR_COLUMN]),
                              keys=YEAR_BAR_KEY, check="inline")


def update_merge_feature(spark, base_dir):
    t = _tables(spark, base_dir)
    merged = _feature_table(t)
    path = tables.write_partitioned(merged, tables.new_snapshot(spark, "bars_features"), together=True)
    stored = tables.read_partitioned(spark, path)
    return stored.select(*[c for c in merged.columns if c not in (BASE_COLUMN, YEAR_COLUMN)])


def drop_feature_column(spark, base_dir, column: str = "max_200"):
    return tables.drop_column(_with_forward_max(_clean(_tables(spark, base_dir))), column)


def cast_feature_column(spark, base_dir, column: str = "max_10"):
    return tables.cast_column(_with_forward_max(_clean(_tables(spark, base_dir))), column, "float")


def _split_by_cutoff(t: Tables):
    cutoff = defaults.refetch_cutoff(t.files())
    older = backfill.lines_of_files(t.lines(), backfill.files_fetched(t.files(), before=cutoff))
    newer = backfill.lines_of_files(t.lines(), backfill.files_fetched(t.files(), at_or_after=cutoff))
    return older, newer


def insert_only_merge(spark, base_dir):
    t = _tables(spark, base_dir)
    older, newer = _split_by_cutoff(t)
    # Only days with new lines can hold a new bar's key, so the others are not cleaned a second time.
    near = _clean(t, _lines_of_days(t, refresh.days_of_lines(newer), older), to_store=True)
    merged = merge.insert_only_merge(_clean(t, older, to_store=True), _clean(t, newer, to_store=True), YEAR_BAR_KEY, near)
    return read_bars(spark, tables.write_partitioned(merged, tables.new_snapshot(spark, "clean_bars"), together=True))


def upsert_merge(spark, base_dir):
    t = _tables(spark, base_dir)
    older, newer = _split_by_cutoff(t)
    merged = merge.upsert_merge(_clean(t, older, to_store=True), _clean(t, newer, to_store=True), keys=YEAR_BAR_KEY)
    return read_bars(spark, tables.write_partitioned(merged, tables.new_snapshot(spark, "clean_bars"), together=True))


def union_align(spark, base_dir):
    t = _tables(spark, base_dir)
    # Days are cleaned apart, so the lines of each side are enough, and no line is cleaned twice.
    split = defaults.last_trading_date(t.lines(), t.holidays())
    day = utc_date_str(F.floor("Timestamp"))
    return merge.union_align(_with_forward_max(_clean(t, t.lines().where(day < split))), _clean(t, t.lines().where(day >= split)))


def not_yet_complete_days(spark, base_dir):
    t = _tables(spark, base_dir)
    older, newer = _split_by_cutoff(t)
    return backfill.not_yet_complete_days(raw.typed_lines(newer), _clean(t, older), t.holidays())


# ---------------------------------------------------------------- lookups

def date_range_scan(spark, base_dir, lower=None, upper=None):
    return lookup.date_range_scan(_clean(_tables(spark, base_dir)), lower, upper)


def day_ticker_lookup(spark, base_dir):
    t = _tables(spark, base_dir)
    bars = _clean(t)
    ticker = defaults.busiest_ticker(t.lines())
    return lookup.day_ticker_lookup(bars, defaults.last_date_of(bars, ticker), ticker)


def random_day(spark, base_dir, seed: int = 7):
    t = _tables(spark, base_dir)
    return lookup.random_day(_clean(t), defaults.busiest_ticker(t.lines()), seed)


def sample_bars(spark, base_dir, fraction: float = 0.04, seed: int = 11):
    return lookup.sample_bars(_clean(_tables(spark, base_dir)), fraction, seed)


def first_n_rows_per_day(spark, base_dir, n: int = 360):
    return features.first_n_rows_per_day(_clean(_tables(spark, base_dir)), n)


def quality_filtered_bars(spark, base_dir):
    bars = _clean(_tables(spark, base_dir))
    good = quality.day_quality(bars).where("quality").select("ticker", "Date")
    return bars.join(good, on=["ticker", "Date"], how="left_semi").select(*bars.columns)


# ---------------------------------------------------------------- quality analytics

def day_quality(spark, base_dir):
    return quality.day_quality(_clean(_tables(spark, base_dir)))


def ticker_summaries(spark, base_dir, lower=None, upper=None):
    t = _tables(spark, base_dir)
    bars = lookup.date_range_scan(_clean(t), lower, upper)
    return quality.ticker_summaries(quality.day_quality(bars), t.holidays(), t.ticker_meta())


def filtered_ticker_summaries(spark, base_dir, max_gap_share: float = 0.1):
    return quality.filtered_ticker_summaries(ticker_summaries(spark, base_dir), max_gap_share)


def missing_dates(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.missing_dates(_clean(t), t.holidays())


def count_by_ticker_date(spark, base_dir):
    return quality.count_by_ticker_date(_clean(_tables(spark, base_dir)))


def distinct_dates_tickers(spark, base_dir):
    return quality.distinct_dates_tickers(_clean(_tables(spark, base_dir)))


def coverage_mode(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.coverage_mode(_clean(t), t.holidays())


def daily_bars(spark, base_dir):
    """One price bar per ticker and trading day, with the change since the previous day held."""
    t = _tables(spark, base_dir)
    return quality.daily_bars(clean.newest_bars(t.lines(), t.files(), t.holidays()))


def raw_day_gaps(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.raw_day_gaps(_dedupe(t), t.holidays())


def hour_gap_profile(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.hour_gap_profile(_dedupe(t), t.holidays())


def day_pass_legacy(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.day_pass_legacy(_dedupe(t), t.holidays())


def incomplete_days(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.incomplete_days(_dedupe(t), t.holidays())


def opening_data_check(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.opening_data_check(_dedupe(t), t.holidays())


def high_water_marks(spark, base_dir):
    t = _tables(spark, base_dir)
    return backfill.high_water_marks(backfill.ticker_targets(t.ticker_list()), _clean(t))


def backfill_plan(spark, base_dir, window_days: int = backfill.WINDOW_DAYS):
    t = _tables(spark, base_dir)
    marks = backfill.high_water_marks(backfill.ticker_targets(t.ticker_list()), _clean(t))
    return backfill.backfill_plan(marks, defaults.run_time(t.files()), window_days)


def download_worklist(spark, base_dir, run_time=None):
    """The time ranges to request from the vendor, per ticker, to complete the bar table."""
    t = _tables(spark, base_dir)
    held = stored(_clean(t).select("ticker", "Date").distinct(), "ticker-days")
    now = F.lit(run_time).cast("timestamp") if run_time is not None else defaults.run_time(t.files())
    return backfill.download_worklist(backfill.ticker_targets(t.ticker_list()), held, t.holidays(), now)


def all_days_present(spark, base_dir):
    t = _tables(spark, base_dir)
    bars = _clean(t)
    marks = backfill.high_water_marks(backfill.ticker_targets(t.ticker_list()), bars)
    plan = backfill.backfill_plan(marks, defaults.run_time(t.files()))
    return backfill.all_days_present(plan, bars, t.holidays())


def latest_file_per_ticker(spark, base_dir):
    return backfill.latest_file_per_ticker(_tables(spark, base_dir).files())


def file_batches(spark, base_dir, batch_size: int = 25):
    return backfill.file_batches(_tables(spark, base_dir).files(), batch_size)


def stable_shard(spark, base_dir, m: int = 4, r: int = 0):
    return backfill.stable_shard(backfill.ticker_targets(_tables(spark, base_dir).ticker_list()), m, r)


# ---------------------------------------------------------------- features

def forward_max_features(spark, base_dir):
    return features.forward_max_features(_clean(_tables(spark, base_dir)))


def forward_max_hold(spark, base_dir):
    return features.forward_max_hold(_clean(_tables(spark, base_dir)))


def gap_minutes(spark, base_dir):
    return features.gap_minutes(_clean(_tables(spark, base_dir)))


def first_difference(spark, base_dir):
    return features.first_difference(_clean(_tables(spark, base_dir)))


def span_slope(spark, base_dir, column: str = "Close"):
    return features.span_slope(_clean(_tables(spark, base_dir)), column)


def gaussian_smooth(spark, base_dir):
    return features.gaussian_smooth(_clean(_tables(spark, base_dir)))


def gaussian_causal(spark, base_dir, sigma: float = 3):
    return features.gaussian_causal(_clean(_tables(spark, base_dir)), sigma)


def tail_blend(spark, base_dir):
    return features.tail_blend(_clean(_tables(spark, base_dir)))


def day_line_fit(spark, base_dir):
    return features.day_line_fit(_clean(_tables(spark, base_dir)))


def day_shape_stats(spark, base_dir):
    return features.day_shape_stats(_clean(_tables(spark, base_dir)))


def session_segment(spark, base_dir):
    t = _tables(spark, base_dir)
    return features.session_segment(_clean(t), t.holidays())


def good_hours_filter(spark, base_dir):
    t = _tables(spark, base_dir)
    return features.good_hours_filter(_dedupe(t), t.holidays())


def custom_feature_job(spark, base_dir):
    bars = _clean(_tables(spark, base_dir))
    return custom.add_feature(bars, custom.running_vwap, custom.VWAP_SCHEMA,
                              ["ticker", "Date", "Timestamp", "Close_o", "Volume"])


def custom_search_job(spark, base_dir):
    bars = _clean(_tables(spark, base_dir))
    return custom.prefix_search(bars, custom.never_rising_tail, 40, ["ticker", "Date", "Timestamp", "Close"], arrays=True)


# ---------------------------------------------------------------- signals and searches

def monotone_run_flag(spark, base_dir, m: int = 40):
    flagged = signals.monotone_run_flag(_clean(_tables(spark, base_dir)), m)
    return flagged.select("ticker", "Timestamp", "qualified")


def monotone_search(spark, base_dir, m: int = 40):
    return signals.monotone_search(_clean(_tables(spark, base_dir)), m)


def outcome_fixed(spark, base_dir):
    return monotone_hit_outcomes(spark, base_dir).select("ticker", "end", "exit_offset", "min_diff", "exit_diff")


def tail_move(spark, base_dir):
    return monotone_hit_outcomes(spark, base_dir).select("ticker", "end", "tail_move")


def interval_flag(spark, base_dir):
    bars = _clean(_tables(spark, base_dir))
    return signals.interval_flag(bars, signals.monotone_search(bars))


def monotone_hit_outcomes(spark, base_dir, m: int = 40):
    return signals.monotone_outcomes(_clean(_tables(spark, base_dir)), m)


def smoothing_backtest(spark, base_dir):
    """Which smoothing makes the slope rule pay, and how much of the gain is look-ahead?  All tickers, by year."""
    return signals.gains_by_year(signals.smoothing_gains(_clean(_tables(spark, base_dir))))


def rule_intervals(spark, base_dir, inverse: bool = False, skip: int = 0):
    return signals.rule_intervals(_clean(_tables(spark, base_dir)), inverse, skip)


def rule_intervals_v2(spark, base_dir, span: int = 5, inverse: bool = False):
    return signals.rule_intervals_v2(_clean(_tables(spark, base_dir)), span, inverse)


def rule_year_summary(spark, base_dir):
    t = _tables(spark, base_dir)
    return signals.rule_year_summary(_clean(t), defaults.busiest_ticker(t.lines()))


def zigzag_search(spark, base_dir):
    return patterns.zigzag_search(_clean(_tables(spark, base_dir)))


def rising_zigzag_hits(spark, base_dir, years=None):
    return patterns.rising_zigzag_hits(zigzag_search(spark, base_dir), years)


def zigzag_variant_search(spark, base_dir):
    rules = patterns.ZigzagRules(legs=list(patterns.FIVE_LEGS_RISING), sigma=None, detrend=False,
                                 accept_early_end=True)
    return patterns.zigzag_search(_clean(_tables(spark, base_dir)), rules)


def outcome_adaptive(spark, base_dir):
    t = _tables(spark, base_dir)
    hits = stored(patterns.zigzag_search(_clean(t)), "zigzag-hits")
    return patterns.outcome_adaptive(_clean(t, _lines_of_days(t, hits.select("ticker", "Date").distinct())), hits)


def zigzag_hit_outcomes(spark, base_dir):
    return patterns.zigzag_outcomes(_clean(_tables(spark, base_dir)))


def zigzag_backtest(spark, base_dir):
    """Does buying after rising zig-zag shapes pay?  Mean outcomes over all tickers, by year."""
    return patterns.outcomes_by_year(zigzag_hit_outcomes(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) of composed jobs

UPDATE_MERGE_FEATURE_SQL = f"WITH {features.FEATURE_TABLE_CTE}\nSELECT * FROM feature_table"

DROP_FEATURE_COLUMN_SQL = f"WITH {features.FEATURE_TABLE_CTE}\nSELECT * EXCLUDE (max_200) FROM feature_table"

CAST_FEATURE_COLUMN_SQL = (f"WITH {features.FEATURE_TABLE_CTE}\n"
                           "SELECT * REPLACE (CAST(max_10 AS FLOAT) AS max_10) FROM feature_table")

# Split at the table's last Date: older rows carry the features, the last day is plain bars.
UNION_ALIGN_SQL = f"""WITH {features.FEATURE_TABLE_CTE},
split AS (SELECT max("Date") AS d FROM clean_bars)
SELECT * FROM feature_table WHERE "Date" < (SELECT d FROM split)
UNION ALL BY NAME
SELECT * FROM clean_bars WHERE "Date" >= (SELECT d FROM split)
"""

DATE_RANGE_SCAN_SQL = clean.CLEAN_BARS_SQL

QUALITY_FILTERED_BARS_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
good AS (SELECT ticker, "Date" FROM ({quality.DAY_QUALITY_SQL}) WHERE quality)
SELECT c.* FROM clean_bars c
WHERE EXISTS (SELECT 1 FROM good g WHERE g.ticker = c.ticker AND g."Date" = c."Date")
"""

# The ticker with the most vendor lines (ties: smallest name), on its last Date.
DAY_TICKER_LOOKUP_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
busiest AS (SELECT split_part(file_name, '-', 1) AS ticker FROM vendor_bars WHERE NOT starts_with(file_name, '-')
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
last_day AS (SELECT max("Date") AS d FROM clean_bars WHERE ticker = (SELECT ticker FROM busiest))
SELECT * FROM clean_bars
WHERE ticker = (SELECT ticker FROM busiest) AND "Date" = (SELECT d FROM last_day)
ORDER BY Datetime
"""

# Lines split at the cutoff (first arrival of a re-fetch file, else the last arrival), cleaned apart.
_CUTOFF_SPLIT_CTE = f"""cutoff AS (
  SELECT COALESCE((SELECT min(fetched_at) FROM vendor_files WHERE fetch_kind = 'refetch'),
                  (SELECT max(fetched_at) FROM vendor_files)) AS c),
older_lines AS (SELECT * FROM vendor_bars
                WHERE file_id IN (SELECT file_id FROM vendor_files WHERE fetched_at < (SELECT c FROM cutoff))),
newer_lines AS (SELECT * FROM vendor_bars
                WHERE file_id IN (SELECT file_id FROM vendor_files WHERE fetched_at >= (SELECT c FROM cutoff))),
target AS ({clean.clean_bars_over('older_lines')}),
source AS ({clean.clean_bars_over('newer_lines')})"""

INSERT_ONLY_MERGE_SQL = f"""WITH {_CUTOFF_SPLIT_CTE}
SELECT * FROM target
UNION ALL
SELECT * FROM source s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.ticker = s.ticker AND t."Timestamp" = s."Timestamp")
"""

UPSERT_MERGE_SQL = f"""WITH {_CUTOFF_SPLIT_CTE}
SELECT * FROM source
UNION ALL
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.ticker = t.ticker AND s."Timestamp" = t."Timestamp")
"""

NOT_YET_COMPLETE_DAYS_SQL = f"""WITH {_CUTOFF_SPLIT_CTE},
{raw.TYPED_LINES_CTE.strip().replace('FROM vendor_bars', 'FROM newer_lines')},
pairs AS (SELECT DISTINCT file_id, ticker, COALESCE(strftime(dt, '%Y-%m-%d'), '{raw.SENTINEL_DATE}') AS "Date"
          FROM typed_lines),
existing AS (SELECT ticker, "Date", count(*) AS n FROM target WHERE NOT interpolate GROUP BY ALL)
SELECT p.file_id, p.ticker, p."Date", COALESCE(e.n, 0) AS n_existing
FROM pairs p LEFT JOIN existing e ON e.ticker = p.ticker AND e."Date" = p."Date"
WHERE {calendar.business_day_sql('CAST(p."Date" AS DATE)')} AND COALESCE(e.n, 0) <= 140
"""

HIGH_WATER_MARKS_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
targets AS ({backfill.TICKER_TARGETS_SQL.strip()}),
held AS (SELECT ticker, min(Datetime) AS min_datetime, max(Datetime) AS max_datetime FROM clean_bars GROUP BY ticker)
SELECT t.ticker, h.min_datetime, h.max_datetime,
       COALESCE(h.max_datetime, TIMESTAMP '{backfill.HISTORY_START}') AS next_start
FROM targets t LEFT JOIN held h ON h.ticker = t.ticker
"""

COMPACT_TABLE_SQL = clean.CLEAN_BARS_SQL

DELETE_TICKERS_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
busiest AS (SELECT split_part(file_name, '-', 1) AS ticker FROM vendor_bars WHERE NOT starts_with(file_name, '-')
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT * FROM clean_bars WHERE ticker <> (SELECT ticker FROM busiest)
"""

# Run time = the latest requested window end; windows of 120 days step back from it.
BACKFILL_PLAN_SQL = f"""WITH marks AS ({HIGH_WATER_MARKS_SQL.strip()}),
run AS (SELECT epoch_us(max(window_end)) AS r FROM vendor_files),
sized AS (SELECT ticker, (SELECT r FROM run) AS r, epoch_us(next_start) AS s FROM marks),
plan AS (SELECT ticker, r, unnest(range(0, CAST(ceil((r - s) / {backfill.WINDOW_DAYS * backfill.MICROS_PER_DAY})
                                                 AS BIGINT))) AS k
         FROM sized WHERE r > s)
SELECT ticker, CAST(k AS INTEGER) AS k,
       make_timestamp(r - (k + 1) * {backfill.WINDOW_DAYS * backfill.MICROS_PER_DAY}) AS window_start,
       make_timestamp(r - k * {backfill.WINDOW_DAYS * backfill.MICROS_PER_DAY}) AS window_end
FROM plan
"""

ALL_DAYS_PRESENT_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
plan AS ({BACKFILL_PLAN_SQL.strip()}),
days AS (SELECT ticker, k, CAST(d AS DATE) AS d
         FROM (SELECT ticker, k, unnest(generate_series(CAST(window_start AS DATE), CAST(window_end AS DATE),
                                                        INTERVAL 1 DAY)) AS d FROM plan)),
open_days AS (SELECT * FROM days WHERE {calendar.business_day_sql('d')}),
held AS (SELECT DISTINCT ticker, "Date" FROM clean_bars),
counted AS (
  SELECT p.ticker, p.k, count(o.d) AS n_expected, count(h.ticker) AS n_present
  FROM plan p
  LEFT JOIN open_days o ON o.ticker = p.ticker AND o.k = p.k
  LEFT JOIN held h ON h.ticker = o.ticker AND h."Date" = strftime(o.d, '%Y-%m-%d')
  GROUP BY p.ticker, p.k)
SELECT ticker, k, n_expected, n_present, n_expected = n_present AS complete FROM counted
"""

DAILY_BARS_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
regular AS (SELECT *, {open_epoch_sql('CAST("Date" AS DATE)')} AS open_ts FROM clean_bars WHERE NOT interpolate),
days AS (
  SELECT ticker, "Date", arg_min(Open_o, "Timestamp") FILTER (Open_o <> 0) AS "Open",
         max(High_o) FILTER (High_o <> 0) AS High, min(Low_o) FILTER (Low_o <> 0) AS Low,
         arg_max(Close_o, "Timestamp") FILTER (Close_o <> 0) AS "Close",
         CAST(sum(Volume) AS BIGINT) AS Volume, count(*) AS n_bars
  FROM regular WHERE "Timestamp" BETWEEN open_ts AND open_ts + 23400 GROUP BY ticker, "Date"),
with_last AS (SELECT *, lag("Close") OVER (PARTITION BY ticker ORDER BY "Date") AS prev_close FROM days)
SELECT *, 100 * ("Close" - prev_close) / prev_close AS change_pct FROM with_last
"""

# The first load ends where the first file arrives that is not part of the backfill.
LOAD_REPORT_SQL = f"""WITH cutoff AS (SELECT min(fetched_at) AS c FROM vendor_files WHERE fetch_kind <> 'backfill'),
first_lines AS (SELECT * FROM vendor_bars WHERE file_id NOT IN (
  SELECT file_id FROM vendor_files WHERE fetched_at >= (SELECT c FROM cutoff))),
before AS ({clean.clean_bars_over('first_lines')}),
after AS ({clean.CLEAN_BARS_SQL}),
pairs AS (
  SELECT a.ticker, a."Date", b.ticker IS NULL AS added,
         (a.Open_o, a.High_o, a.Low_o, a.Close_o, a.Volume) IS DISTINCT FROM (b.Open_o, b.High_o, b.Low_o, b.Close_o, b.Volume) AS differs
  FROM (SELECT * FROM after WHERE NOT interpolate) a
  LEFT JOIN (SELECT * FROM before WHERE NOT interpolate) b ON a.ticker = b.ticker AND a."Timestamp" = b."Timestamp"),
days AS (SELECT ticker, "Date", count(*) FILTER (added) AS n_added, count(*) FILTER (NOT added AND differs) AS n_revised
         FROM pairs GROUP BY ticker, "Date"),
q_before AS ({quality.DAY_QUALITY_SQL.replace('FROM clean_bars', 'FROM before')}),
q_after AS ({quality.DAY_QUALITY_SQL})
SELECT d.ticker, d."Date", COALESCE(b.item_count, 0) AS n_before, COALESCE(a.item_count, 0) AS n_after, n_added, n_revised,
       b.quality AS quality_before, a.quality AS quality_after
FROM days d LEFT JOIN q_before b ON b.ticker = d.ticker AND b."Date" = d."Date"
LEFT JOIN q_after a ON a.ticker = d.ticker AND a."Date" = d."Date"
WHERE n_added + n_revised > 0
"""

# Windows are laid out one by one and kept where one of their days is missing.
DOWNLOAD_WORKLIST_SQL = f"""WITH {clean.CLEAN_BARS_CTE},
targets AS ({backfill.TICKER_TARGETS_SQL.strip()}),
held AS (SELECT DISTINCT ticker, CAST("Date" AS DATE) AS d FROM clean_bars),
run AS (SELECT max(window_end) AS r FROM vendor_files),
days AS (SELECT d FROM (SELECT CAST(unnest(generate_series((SELECT min(d) FROM held), CAST((SELECT r FROM run) AS DATE),
                                                           INTERVAL 1 DAY)) AS DATE) AS d)
         WHERE {calendar.business_day_sql('d')} AND {open_epoch_sql('d')} + 23400 <= epoch((SELECT r FROM run))),
missing AS (SELECT t.ticker, d.d FROM targets t, days d
            WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.ticker = t.ticker AND h.d = d.d)),
modes AS (SELECT t.ticker, 10 * ((SELECT count(*) FROM days) - count(m.d)) > 9 * (SELECT count(*) FROM days) AS few
          FROM targets t LEFT JOIN missing m ON m.ticker = t.ticker GROUP BY t.ticker),
steps AS (SELECT r - to_days(CAST({backfill.WINDOW_DAYS} * (k + 1) AS INTEGER)) AS s, r - to_days(CAST({backfill.WINDOW_DAYS} * k AS INTEGER)) AS e
          FROM run, range(1000) AS x(k)),
windows AS (SELECT s, e FROM steps WHERE e > (SELECT CAST(min(d) AS TIMESTAMP) FROM days))
SELECT ticker, 'missing_days' AS mode, CAST(d AS TIMESTAMP) AS request_start, CAST(d AS TIMESTAMP) + INTERVAL 23 HOURS AS request_end
FROM missing JOIN modes USING (ticker) WHERE few
UNION ALL
SELECT ticker, 'full_reload', s, e FROM modes, windows
WHERE NOT few AND EXISTS (SELECT 1 FROM missing m WHERE m.ticker = modes.ticker AND m.d BETWEEN CAST(s AS DATE) AND CAST(e AS DATE))
"""
