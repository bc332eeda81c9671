"""Stretches of text that repeat with a fixed period: found, measured and collapsed to one period.

A run is a stretch of words in which words `period` apart are equal, at least four periods and six words
long, that neither neighbouring word extends; its period is the smallest one that fits.

Long periods are found on several scales.  On the scale `w`, for periods from `w` up to `2 w`, every stretch of
`w` words gets a hash, and positions that are the minimum of some short window are sampled.  Windows one
period apart hold the same words inside a run, so the samples repeat at the distance of the period: pairs of
samples with equal hashes are the seeds, and each seed is extended to both sides.  Periods too short for that are
found by comparing the text with itself at every short lag.  Both ways are exact, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minuteflow.config import ship_package
from minuteflow.llm.text import POWERS, mix, pieces, prefix_hash, substring_hash, utf8

PERIODS = 4
LEAST_WORDS = 6
SHORTEST_SCALE = 8

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """`pick` (minimum or maximum) over every window of `width`, a power of two, by doubling."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _short_periods(words: np.ndarray):
    for lag in range(1, SHORTEST_SCALE):
        same = np.zeros(len(words) - lag + 2, np.int8) if len(words) > lag else np.zeros(2, np.int8)
        same[1:-1] = words[lag:] == words[:-lag]
        edges = np.flatnonzero(np.diff(same))
        start, length = edges[::2], edges[1::2] - edges[::2] + lag
        yield start, length, np.full(len(start), lag)


def _seeds(prefix: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags (from `scale` up to twice of it) at which sampled stretches of words are equal."""
    grams = mix((prefix[scale:] - prefix[:-scale]) * POWERS.down[: len(prefix) - scale])
    window = scale // 8
    if len(grams) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowest = np.pad(_sliding(np.minimum, grams, window), window - 1)
    at = np.flatnonzero(_sliding(np.maximum, lowest, window) == grams)
    at = at[np.argsort(grams[at], kind="stable")]
    gram = grams[at]
    # Samples that follow each other closely belong to a run of a shorter period: only the first of them counts.
    # Those left are at least half a scale apart, so a partner closer than two scales is among the next three.
    first = np.ones(len(at), bool)
    first[1:] = (gram[1:] != gram[:-1]) | (at[1:] - at[:-1] >= scale // 2)
    at, gram = at[first], gram[first]
    found = []
    for k in (1, 2, 3):
        lag = at[k:] - at[:-k]
        fits = (gram[k:] == gram[:-k]) & (lag >= scale) & (lag < 2 * scale)
        found.append((at[:-k][fits], lag[fits]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _extend(prefix: np.ndarray, at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest stretch around `at` whose words are equal at distance `lag`."""
    last = len(prefix) - 1
    right, left = np.zeros_like(at), np.zeros_like(at)
    step = 1 << last.bit_length()
    while step:
        a = at + right
        fits = np.flatnonzero(a + lag + step <= last)
        b = a[fits]
        same = substring_hash(prefix, b, b + step) == substring_hash(prefix, b + lag[fits], b + lag[fits] + step)
        right[fits[same]] += step
        a = at - left
        fits = np.flatnonzero(a >= step)
        b = a[fits]
        same = substring_hash(prefix, b - step, b) == substring_hash(prefix, b + lag[fits] - step, b + lag[fits])
        left[fits[same]] += step
        step //= 2
    return at - left, left + lag + right


def runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start, then length.

    `longest` bounds the length of a run, where the caller knows a bound.
    """
    found = list(_short_periods(words))
    longest = len(words) if longest is None else longest
    if PERIODS * SHORTEST_SCALE <= longest:
        prefix = prefix_hash(mix(words.astype(np.uint64) + np.uint64(1)))
        scale = SHORTEST_SCALE
        while PERIODS * scale <= longest:
            at, lag = _seeds(prefix, scale)
            found.append((*_extend(prefix, at, lag), lag))
            scale *= 2
    start, length, period = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))
    long = length >= np.maximum(LEAST_WORDS, PERIODS * period)
    table = np.unique(np.stack([start[long], length[long], period[long]], 1), axis=0)
    # A multiple of the period fits the same stretch: the smallest one names it.
    new = np.ones(len(table), bool)
    new[1:] = (table[1:, :2] != table[:-1, :2]).any(1)
    return table[new]


def _batch_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of every text, and every text with its runs collapsed, for one column of texts."""
    data, rows = utf8(texts)
    # bytes.split() parts words at space and the control characters from tab to carriage return.
    split = [data[a:b].tobytes().split() for a, b in zip(rows[:-1], rows[1:])]
    counts = np.array([len(w) for w in split], np.int64)
    starts = np.concatenate([[0], np.cumsum(counts + 1)])
    number: dict = {}
    # A number of its own after each text keeps runs from reaching into the next one.
    words = np.fromiter((number.setdefault(w, len(number)) for i, text in enumerate(split) for w in (*text, i)),
                        np.int64, int(starts[-1]))
    table = runs(words, int(counts.max(initial=0)))
    order = np.lexsort((table[:, 2], table[:, 0]))
    start, length, period = table[order].T
    owner = np.searchsorted(starts, start, side="right") - 1
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    kept = np.cumsum(cover) == 0
    collapsed = []
    for i, text in enumerate(split):
        keep = kept[starts[i] : starts[i] + len(text)]
        collapsed.append(b" ".join(text if keep.all() else [text[j] for j in np.flatnonzero(keep)]))
    offsets = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
    fields = [pa.array(x) for x in (start - starts[owner], length, period)]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return lists, pa.array(collapsed, pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (array of start, length, period in words, by start, then period) and collapsed text of every row.

    The collapsed text holds the words that are in no run or in the first period of the runs that hold them, joined by
    single spaces.  Each row stands for itself, also when ids repeat or are null.  A null text, an empty one and one of
    white space have no runs and an empty collapsed text.  Other columns are ignored.  Texts are read whole; memory
    grows with the longest single text.
    """
    ship_package(docs.sparkSession)

    def found(batches):
        for batch in pieces(batches, 2 << 20):
            lists, collapsed = _batch_runs(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, collapsed],
                                             ["doc_id", "runs", "collapsed"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(found, schema)


def summarise(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run (ties: smallest start, then period) gives start, length, period and exponent_milli, the number of
    periods in thousandths; all four are null without a run.
    """
    found = find_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("a"), r["start"].alias("b"),
                                                              r["period"].alias("c"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    lines = F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("best.b").alias("start"), (-F.col("best.a")).alias("length"),
                    F.col("best.c").alias("period"), F.expr("(-1000 * best.a) div best.c").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
