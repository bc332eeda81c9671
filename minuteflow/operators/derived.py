"""Columns of stored tables that follow from others.

The percent prices of a bar follow from its prices and the day's first Open, its Datetime from the Timestamp, and a
forward maximum from the highest value ahead.  As numbers with long fractions they would take most of a table's
room, so they are left out of the files and made again, to the last bit, as rows are read.  A row that lacks the
values they follow from is stored as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minuteflow.schemas import BASE_COLUMN, PRICE_COLUMNS


def percent_of_base(price: str, base: Column) -> Column:
    """The price as a change from the day's first Open in percent; null where that is 0 or unknown."""
    return F.when(base != 0, F.lit(100.0) * (F.col(f"{price}_o") - base) / base)


def _rules(columns) -> dict[str, tuple[str, Column]]:
    """Per column that follows from others: the column it can't be made without, and how it is made."""
    rules = {}
    if BASE_COLUMN in columns:
        made = {p: percent_of_base(p, F.col(BASE_COLUMN)) for p in PRICE_COLUMNS} | {"Datetime": F.timestamp_seconds("Timestamp")}
        rules = {c: (BASE_COLUMN, how) for c, how in made.items() if c in columns}
    for c in columns:
        ahead = re.sub("^max_", "ahead_", c)
        if ahead != c and ahead in columns:
            rules[c] = (ahead, F.col(ahead) - F.col("Close"))
    return rules


def packed(rows: DataFrame) -> DataFrame:
    """The rows as they are stored: null in columns that follow from others."""
    rules = _rules(rows.columns)
    return rows.select(*[F.when(F.col(rules[c][0]).isNull(), F.col(c)).alias(c) if c in rules else c for c in rows.columns])


def unpacked(rows: DataFrame) -> DataFrame:
    """The whole rows again."""
    rules = _rules(rows.columns)
    first = [c for c in rules if not c.startswith("max_")]  # the others need the Close
    for some in (first, [c for c in rules if c not in first]):
        rows = rows.select(*[F.coalesce(F.col(c), rules[c][1]).alias(c) if c in some else c for c in rows.columns])
    return rows
