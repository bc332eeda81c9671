"""Shared text helpers: column expressions for words, and vectorised word hashing for Arrow batches.

A word is a maximal run of characters other than space and the control characters
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import new_location

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_array(text: Column) -> Column:
    """Array of the words of a text; empty for null and for text without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def spaced_words(text: Column) -> Column:
    """Array of the words of a text, each with the white space before it."""
    return F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(word_array(text)).cast("long")


def stored(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write a table to a new folder of the shared work area and read it back.

    This cuts the lineage and survives lost executors.
    """
    path = new_location(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            m = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, m, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, m, 1 << 64))])


POWERS = Powers()


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums whose differences identify substrings; use with `substring_hash`."""
    POWERS.reach(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS.up[: len(data)], out=out[1:])
    return out


def substring_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end] for arrays of positions."""
    return mix((prefix[end] - prefix[start]) * POWERS.down[start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column end to end, and the n+1 row offsets; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def pieces(batches: Iterable[pa.RecordBatch], size: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` holds at most about `size` bytes, or a single row."""
    for batch in batches:
        _, rows = utf8(batch.column("text"))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(rows, rows[i] + size, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def word_hashes(column: pa.Array, lower: bool = False, plain: bool = False,
                step: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every row, and the n+1 offsets of rows in that array.

    `lower` folds A-Z to a-z; `plain` lets ASCII punctuation end words like a space.  Works through the bytes in steps, so memory beyond the
    batch itself stays bounded (by the longest word, if that is longer than a step).
    """
    data, rows = utf8(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    if plain:
        solid = (data >= 128) | _ALNUM[data]
    first = np.zeros(len(data) + 1, bool)
    first[rows] = True
    starts = np.flatnonzero(solid & (first[:-1] | np.concatenate([[True], ~solid[:-1]])))
    ends = np.flatnonzero(solid & (first[1:] | np.concatenate([~solid[1:], [True]]))) + 1
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + step, side="right")))
        a = starts[i]
        out[i:j] = substring_hash(prefix_hash(data[a : ends[j - 1]]), starts[i:j] - a, ends[i:j] - a)
        i = j
    return out, np.searchsorted(starts, rows)
