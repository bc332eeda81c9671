"""Time expressions: strict text parsing, UTC dates and New York session bounds.

All instants are compared as epoch seconds.  Nothing here depends on the
session time zone: text is parsed with an explicit zone and dates come from
epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor datetime text must look exactly like 'YYYY-MM-DD HH:MM:SS'.
STRICT_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Regular session: 09:30 New York, 23,400 seconds long (6.5 hours).
SESSION_OPEN_HOUR = 9
SESSION_OPEN_MINUTE = 30
SESSION_SECONDS = 23400

SECONDS_PER_DAY = 86400


def parse_utc_datetime(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC instant; anything else is null.

    Every line is parsed, so this is a cast, which takes a fraction of the time of a format pattern.
    """
    return F.when(text.rlike(STRICT_DATETIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_date(epoch: Column) -> Column:
    """DateType of an epoch-seconds column, in UTC."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).cast("int"))


def utc_date_str(epoch: Column) -> Column:
    """'YYYY-MM-DD' of an epoch-seconds column, in UTC."""
    return utc_date(epoch).cast("string")


def new_york_utc_offset_hours(day: Column) -> Column:
    """Hours New York lies behind UTC on a date: 4 in daylight time, else 5.

    Daylight time runs from the second Sunday of March to the first Sunday of
    November; the switch happens at 02:00, before any session opens.
    """
    year = F.year(day)
    first_sunday_march = F.next_day(F.date_sub(F.make_date(year, F.lit(3), F.lit(1)), 1), "Sun")
    second_sunday_march = F.date_add(first_sunday_march, 7)
    first_sunday_november = F.next_day(F.date_sub(F.make_date(year, F.lit(11), F.lit(1)), 1), "Sun")
    daylight = (day >= second_sunday_march) & (day < first_sunday_november)
    return F.when(daylight, F.lit(4)).otherwise(F.lit(5))


def session_open_epoch(day: Column, hour: int = SESSION_OPEN_HOUR, minute: int = SESSION_OPEN_MINUTE) -> Column:
    """Epoch seconds of hour:minute New York time on a date (DateType or 'YYYY-MM-DD')."""
    d = F.to_date(day) if not isinstance(day, Column) else F.to_date(day)
    local_seconds = hour * 3600 + minute * 60
    return (F.unix_date(d).cast("long") * SECONDS_PER_DAY
            + F.lit(local_seconds)
            + new_york_utc_offset_hours(d).cast("long") * 3600)


def open_epoch_sql(date_expr: str, local_seconds: int = SESSION_OPEN_HOUR * 3600 + SESSION_OPEN_MINUTE * 60) -> str:
    """DuckDB SQL for the session-open epoch of a DATE expression (US daylight rule)."""
    mar1 = f"make_date(year({date_expr}), 3, 1)"
    nov1 = f"make_date(year({date_expr}), 11, 1)"
    second_sunday_march = f"({mar1} + CAST((7 - isodow({mar1})) % 7 + 7 AS INTEGER))"
    first_sunday_november = f"({nov1} + CAST((7 - isodow({nov1})) % 7 AS INTEGER))"
    offset = (f"CASE WHEN {date_expr} >= {second_sunday_march} AND {date_expr} < {first_sunday_november} "
              f"THEN 4 ELSE 5 END")
    return f"(CAST(({date_expr} - DATE '1970-01-01') AS BIGINT) * 86400 + {local_seconds} + 3600 * {offset})"
