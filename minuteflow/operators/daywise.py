"""Run a pandas function over every ticker-day, many days per Arrow batch.

`groupBy(ticker, Date).applyInPandas` ships each day to Python as its own
Arrow message and calls the function once per message; with days of a few
hundred bars that per-call cost dominates.  Here rows are clustered by
(ticker, Date) (`repartition` on the same keys is dropped by the planner
when the input is already partitioned that way, as the clean bar table is),
sorted within partitions, and streamed through `mapInPandas` in ordinary
Arrow batches.  Each batch is cut at day boundaries; the day that runs past
the batch end is carried into the next batch, so the function always sees
whole days and Python holds at most one batch plus one day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from minuteflow.config import ship_package


def _day_starts(pdf: pd.DataFrame, keys) -> list[int]:
    """Row positions where a new day (key change) begins, plus the end position."""
    changed = pd.Series(False, index=pdf.index)
    for k in keys:
        col = pdf[k]
        changed |= col.ne(col.shift()) & ~(col.isna() & col.shift().isna())
    starts = list(changed.to_numpy().nonzero()[0])
    if not starts or starts[0] != 0:
        starts.insert(0, 0)
    return starts + [len(pdf)]


def _run_days(fn, pdf: pd.DataFrame, keys, columns) -> pd.DataFrame | None:
    bounds = _day_starts(pdf, keys)
    outs = [fn(pdf.iloc[a:b].reset_index(drop=True)) for a, b in zip(bounds[:-1], bounds[1:])]
    outs = [o for o in outs if o is not None and len(o)]
    if not outs:
        return None
    return pd.concat(outs, ignore_index=True)[columns]


def map_days(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema,
             keys=("ticker", "Date"), order=("Timestamp",)) -> DataFrame:
    """fn(one ticker-day as pandas, sorted by `order`) -> rows of `schema`, for every day of `df`."""
    spark = df.sparkSession
    ship_package(spark)
    keys, order = list(keys), list(order)
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    columns = struct.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            bounds = _day_starts(pdf, keys)
            cut = bounds[-2]
            carry = pdf.iloc[cut:].reset_index(drop=True)
            if cut > 0:
                out = _run_days(fn, pdf.iloc[:cut].reset_index(drop=True), keys, columns)
                if out is not None:
                    yield out
        if carry is not None and len(carry):
            out = _run_days(fn, carry, keys, columns)
            if out is not None:
                yield out

    clustered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return clustered.mapInPandas(run, struct)
