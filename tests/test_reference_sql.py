"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from minuteflow.operators import backfill, calendar, clean, features, quality, raw, signals
from minuteflow.plans import jobs
from oracle import assert_same_rows

CASES = {
    "read_vendor_bars": raw.READ_VENDOR_BARS_SQL,
    "bad_datetime_report": raw.BAD_DATETIME_REPORT_SQL,
    "validation_report": raw.VALIDATION_REPORT_SQL,
    "dedupe_bars": raw.DEDUPE_BARS_SQL,
    "trading_calendar": calendar.TRADING_CALENDAR_SQL,
    "clean_bars": clean.CLEAN_BARS_SQL,
    "day_quality": quality.DAY_QUALITY_SQL,
    "ticker_summaries": quality.TICKER_SUMMARIES_SQL,
    "filtered_ticker_summaries": quality.FILTERED_TICKER_SUMMARIES_SQL,
    "ticker_metadata": quality.TICKER_METADATA_SQL,
    "count_by_ticker_date": quality.COUNT_BY_TICKER_DATE_SQL,
    "distinct_dates_tickers": quality.DISTINCT_DATES_TICKERS_SQL,
    "missing_dates": quality.MISSING_DATES_SQL,
    "coverage_mode": quality.COVERAGE_MODE_SQL,
    "raw_day_gaps": quality.RAW_DAY_GAPS_SQL,
    "hour_gap_profile": quality.HOUR_GAP_PROFILE_SQL,
    "day_pass_legacy": quality.DAY_PASS_LEGACY_SQL,
    "opening_data_check": quality.OPENING_DATA_CHECK_SQL,
    "incomplete_days": quality.INCOMPLETE_DAYS_SQL,
    "gap_minutes": features.GAP_MINUTES_SQL,
    "first_difference": features.FIRST_DIFFERENCE_SQL,
    "span_slope": features.SPAN_SLOPE_SQL,
    "forward_max_features": features.FORWARD_MAX_FEATURES_SQL,
    "forward_max_hold": features.FORWARD_MAX_HOLD_SQL,
    "session_segment": features.SESSION_SEGMENT_SQL,
    "first_n_rows_per_day": features.FIRST_N_ROWS_PER_DAY_SQL,
    "day_shape_stats": features.DAY_SHAPE_STATS_SQL,
    "day_line_fit": features.DAY_LINE_FIT_SQL,
    "monotone_run_flag": signals.MONOTONE_RUN_FLAG_SQL,
    "monotone_search": signals.MONOTONE_SEARCH_SQL,
    "tail_move": signals.TAIL_MOVE_SQL,
    "outcome_fixed": signals.OUTCOME_FIXED_SQL,
    "interval_flag": signals.INTERVAL_FLAG_SQL,
    "rule_intervals": signals.RULE_INTERVALS_SQL,
    "ticker_targets": backfill.TICKER_TARGETS_SQL,
    "latest_file_per_ticker": backfill.LATEST_FILE_PER_TICKER_SQL,
    "file_batches": backfill.FILE_BATCHES_SQL,
    "stable_shard": backfill.STABLE_SHARD_SQL,
    "monotone_hit_outcomes": signals.MONOTONE_HIT_OUTCOMES_SQL,
    "update_merge_feature": jobs.UPDATE_MERGE_FEATURE_SQL,
    "drop_feature_column": jobs.DROP_FEATURE_COLUMN_SQL,
    "cast_feature_column": jobs.CAST_FEATURE_COLUMN_SQL,
    "union_align": jobs.UNION_ALIGN_SQL,
    "date_range_scan": jobs.DATE_RANGE_SCAN_SQL,
    "quality_filtered_bars": jobs.QUALITY_FILTERED_BARS_SQL,
    "day_ticker_lookup": jobs.DAY_TICKER_LOOKUP_SQL,
    "insert_only_merge": jobs.INSERT_ONLY_MERGE_SQL,
    "upsert_merge": jobs.UPSERT_MERGE_SQL,
    "not_yet_complete_days": jobs.NOT_YET_COMPLETE_DAYS_SQL,
    "high_water_marks": jobs.HIGH_WATER_MARKS_SQL,
    "compact_table": jobs.COMPACT_TABLE_SQL,
    "delete_tickers": jobs.DELETE_TICKERS_SQL,
    "backfill_plan": jobs.BACKFILL_PLAN_SQL,
    "all_days_present": jobs.ALL_DAYS_PRESENT_SQL,
    "good_hours_filter": features.GOOD_HOURS_FILTER_SQL,
    "rule_intervals_v2": signals.RULE_INTERVALS_V2_SQL,
    "rule_year_summary": signals.RULE_YEAR_SUMMARY_SQL,
    "refresh_stored_table": jobs.UPDATE_MERGE_FEATURE_SQL,
    "load_report": jobs.LOAD_REPORT_SQL,
    "daily_bars": jobs.DAILY_BARS_SQL,
    "download_worklist": jobs.DOWNLOAD_WORKLIST_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name])
