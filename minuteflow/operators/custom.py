"""User-supplied features and interval searches over ticker-days.

A feature is either a column expression over the day's window
(`add_expressions`), which joins the other window passes of the plan, or a
plain pandas function over one sorted ticker-day at a time, many days per
Arrow batch (`daywise.map_days`), whose columns are merged into the bars.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minuteflow.functions.timefmt import utc_date_str
from minuteflow.operators.daywise import map_days
from minuteflow.operators.features import day_window
from minuteflow.operators.merge import update_merge
from minuteflow.schemas import DAY_BAR_KEY

INTERVAL_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("Date", T.StringType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
])


def day_feature(bars: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
                columns=None) -> DataFrame:
    """Run `func` on each ticker-day (sorted by Timestamp); it returns `schema` rows.

    `schema` must hold `ticker` and `Timestamp`, the merge key.
    """
    names = [f.name for f in schema.fields]
    if "ticker" not in names or "Timestamp" not in names:
        raise ValueError("feature schema must hold ticker and Timestamp")
    inputs = bars.select(*columns) if columns else bars

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Timestamp").reset_index(drop=True)
        out = func(pdf)
        return out[names]

    return map_days(inputs, run, schema)


def add_feature(bars: DataFrame, func, schema: T.StructType, columns=None) -> DataFrame:
    """The bar table with the function's columns merged in by (ticker, Timestamp).

    The key check runs inside the merge, so the user function runs once.  The merge also names the day, which
    follows from the Timestamp, so the bars stay where they are.
    """
    feature = day_feature(bars, func, schema, columns).withColumn("Date", utc_date_str(F.col("Timestamp")))
    return update_merge(bars, feature, keys=DAY_BAR_KEY, check="inline")


def add_expressions(bars: DataFrame, **features: Callable[[WindowSpec], Column]) -> DataFrame:
    """The bar table with one column per feature, each a column expression over the day's window.

    Every feature gets the window of its bar's ticker-day in Timestamp order and may narrow it with `rowsBetween`.
    All of them, and the library's own features, are computed in one pass over the sorted day:

        add_expressions(bars, move=lambda day: F.col("Close") - F.lag("Close", 5).over(day))
    """
    return bars.select("*", *[make(day_window()).alias(name) for name, make in features.items()])


def prefix_search(bars: DataFrame, predicate: Callable[..., bool], span: int = 40, columns=None, arrays: bool = False) -> DataFrame:
    """Intervals where `predicate` holds on the day's growing prefixes.

    The predicate sees the first span + 1, span + 2, ... rows of the day.  When it holds for the first
    c rows, the interval from the Timestamp of row c - span to that of row c is reported, and the
    search goes on with prefixes longer by span + 1.

    The rows come as a pandas frame or, with `arrays`, as a dict of numpy arrays by column.  As there is a call for
    nearly every bar, making the frames costs far more than most predicates.
    """
    inputs = bars.select(*columns) if columns else bars

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        day = pdf.sort_values("Timestamp").reset_index(drop=True)
        values = {name: day[name].to_numpy() for name in day.columns}

        def prefix(c: int):
            return {name: x[:c] for name, x in values.items()} if arrays else day.iloc[:c]

        def holding(shortest: int):
            return next((c for c in range(shortest, len(day)) if predicate(prefix(c))), None)

        ends, c = [], holding(span + 1)
        while c is not None:
            ends.append(c)
            c = holding(c + span + 1)
        times = day["Timestamp"].to_numpy(np.int64)
        return pd.DataFrame({"ticker": day["ticker"].iloc[0], "Date": day["Date"].iloc[0],
                             "start": times[[e - span for e in ends]], "end": times[ends]}, index=range(len(ends)))

    return map_days(inputs, run, INTERVAL_SCHEMA)


def running_vwap(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example feature: volume-weighted average original close since the day's first bar."""
    volume = pdf["Volume"].astype("float64")
    traded = (pdf["Close_o"] * volume).cumsum()
    total = volume.cumsum()
    out = pdf[["ticker", "Timestamp"]].copy()
    out["vwap"] = (traded / total.where(total > 0)).astype("float64")
    return out


VWAP_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("Timestamp", T.LongType()),
                            T.StructField("vwap", T.DoubleType())])


def never_rising_tail(rows: dict[str, np.ndarray], span: int = 40) -> bool:
    """Example predicate over arrays: the last `span` closes are known and never rise."""
    tail = rows["Close"][-span:]
    # The first comparison settles most calls; a missing close (NaN) fails every comparison.
    return len(tail) == span and bool(tail[-1] <= tail[0]) and bool((tail[1:] <= tail[:-1]).all())
