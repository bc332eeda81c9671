"""Builders of small input tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from minuteflow.schemas import HOLIDAY_SCHEMA, VENDOR_FILE_SCHEMA, VENDOR_LINE_SCHEMA

UTC = dt.timezone.utc


def epoch(text: str) -> int:
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC).timestamp())


def text_of(ts: float) -> str:
    return dt.datetime.fromtimestamp(int(ts), UTC).strftime("%Y-%m-%d %H:%M:%S")


def lines_df(spark, rows):
    """rows: (file_id, file_name, Index, Timestamp, Open, High, Low, Close, Volume[, Datetime text])."""
    out = []
    for r in rows:
        file_id, name, index, ts, o, h, l, c, v = r[:9]
        text = r[9] if len(r) > 9 else (text_of(ts) if ts is not None else None)
        out.append((file_id, name, index, None if ts is None else float(ts), 0.0, text,
                    o, h, l, c, None if v is None else float(v)))
    return spark.createDataFrame(out, VENDOR_LINE_SCHEMA)


def files_df(spark, rows):
    """rows: (file_id, file_name, fetched_at 'YYYY-MM-DD HH:MM:SS')."""
    out = []
    for file_id, name, fetched in rows:
        t = dt.datetime.strptime(fetched, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        out.append((file_id, name, t, t, t, 1, "backfill"))
    return spark.createDataFrame(out, VENDOR_FILE_SCHEMA)


def holidays_df(spark, rows=()):
    out = [(dt.date.fromisoformat(d), kind, label) for d, kind, label in rows]
    return spark.createDataFrame(out, HOLIDAY_SCHEMA)


def bars_df(spark, series):
    """series: {(ticker, Date): [(Timestamp, Close, Close_o), ...]} -> minimal bar rows."""
    rows = []
    for (ticker, day), values in series.items():
        for ts, close, close_o in values:
            rows.append((ticker, day, int(ts), close, close_o))
    return spark.createDataFrame(rows, "ticker string, Date string, Timestamp long, Close double, Close_o double")
