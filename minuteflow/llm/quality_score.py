"""Quality scores from document statistics, by kernel ridge regression with random Fourier features.

A text is described by a few statistics: how long it is, which kinds of characters it holds, how long its words and
lines are and how many of them repeat.  Cosines of random projections of these statistics approximate a Gaussian
kernel, so that a linear model on them can follow curved borders.  Its ridge weights solve normal equations whose
sums each partition makes over its own rows.  Leaving out one part's sums gives a model that has not seen that part;
the scores of those models are mapped to probabilities by isotonic regression.

Training reads a bounded sample of labelled rows (`max_rows`, chosen by a hash of the id); scoring reads every text whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.text import pieces, stored, utf8, word_hashes

MAX_ROWS = 24_000
FEATURES = 384
PARTS = 8
WIDTH = 4.0
RIDGE = 10.0
THRESHOLD = 0.5

# Kinds of characters counted apart, as bytes; letters beyond ASCII count by their bytes.  Space and line feed come last.
KINDS = [b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:'\"-()",
         b"!?", b"#*$%&@^~=+", b"|<>{}[]\\/_`", b" ", b"\n"]
STATISTICS = len(KINDS) + 6


class Model(NamedTuple):
    """Centre and spread of the statistics, ridge weights, and the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    base: float
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray


def held_out(doc_id):
    """True for rows kept from training: crc32 of the id as text leaves 1 modulo 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _repeated(values: np.ndarray) -> float:
    """Share of values that occurred earlier."""
    return 1.0 - len(np.unique(values)) / len(values) if len(values) else 0.0


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, all of similar size; a null text counts as empty."""
    data, rows = utf8(texts)
    size = np.diff(rows)
    owner = np.repeat(np.arange(len(size)), size)
    kind = np.full(256, len(KINDS))
    for i, members in enumerate(KINDS):
        kind[list(members)] = i
    width = len(KINDS) + 1
    counts = np.bincount(owner * width + kind[data], minlength=len(size) * width).reshape(-1, width)[:, :-1]
    words, starts = word_hashes(texts)
    n_words = np.diff(starts)
    extra = np.array([[_repeated(words[a:b]), _repeated(words[a : b - 1] * np.uint64(3) + words[a + 1 : b]) if b > a else 0.0]
                      for a, b in zip(starts[:-1], starts[1:])]).reshape(-1, 2)
    solid = size - counts[:, -2:].sum(1)
    return np.column_stack([
        counts / np.maximum(size, 1)[:, None], np.log1p(n_words), np.log1p(solid / np.maximum(n_words, 1)),
        np.log1p(n_words / (counts[:, -1] + 1)), extra, size > 0])


def _cosines(x: np.ndarray) -> np.ndarray:
    """Random Fourier features; the projections follow from a fixed seed."""
    rng = np.random.default_rng(7)
    turn = rng.normal(0.0, 1.0 / WIDTH, (STATISTICS, FEATURES))
    return np.sqrt(2.0 / FEATURES) * np.cos(x @ turn + rng.uniform(0, 2 * np.pi, FEATURES))


def _lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model | None:
    """Train on at most `max_rows` labelled rows that are not held out; None if there are none.

    Rows with a null id or label teach nothing.  Of contradicting labels of one id, the higher counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def describe(batches):
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("label"), _lists(statistics(batch.column("text")))],
                                             ["part", "label", "x"])

    # At most max_rows ids, so the broadcast is bounded, and so is all that follows.
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)).cast("int")
    rows = stored(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(part.alias("part"), F.col("label").cast("double").alias("label"), "text")
                  .mapInArrow(describe, "part int, label double, x array<double>"), "quality-statistics")
    scale = rows.agg(F.avg("label").alias("base"), F.array(*[F.avg(F.col("x")[i]) for i in range(STATISTICS)]).alias("centre"),
                     F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(STATISTICS)]).alias("spread")).first()
    if scale.base is None:
        return None
    centre, spread = np.array(scale.centre), np.maximum(scale.spread, 0.05)

    def sums(batches):
        total = {}
        for batch in batches:
            z, y = _cosines((_matrix(batch.column("x")) - centre) / spread), batch.column("label").to_numpy() - scale.base
            of = batch.column("part").to_numpy()
            for p in np.unique(of):
                here = z[of == p]
                total[int(p)] = total.get(int(p), 0.0) + np.column_stack([here.T @ here, here.T @ y[of == p]])
        for p, table in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), _lists(table.reshape(1, -1))], ["part", "sums"])

    parts = np.zeros((PARTS, FEATURES, FEATURES + 1))
    for row in rows.repartition(PARTS, "part").mapInArrow(sums, "part int, sums array<double>").toLocalIterator():
        parts[row.part] += np.reshape(row.sums, (FEATURES, FEATURES + 1))
    everything = parts.sum(0)

    def solve(table):
        return np.linalg.solve(table[:, :-1] + RIDGE * np.eye(FEATURES), table[:, -1])

    apart = np.stack([solve(everything - p) for p in parts])

    def unseen(batches):
        for batch in batches:
            z = _cosines((_matrix(batch.column("x")) - centre) / spread)
            yield pa.RecordBatch.from_arrays([pa.array((z * apart[batch.column("part").to_numpy()]).sum(1)), batch.column("label")],
                                             ["score", "label"])

    curve = IsotonicRegression(featuresCol="score", labelCol="label").fit(rows.mapInArrow(unseen, "score double, label double"))
    return Model(centre, spread, scale.base, solve(everything), curve.boundaries.toArray(), curve.predictions.toArray())


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a null text counts as empty, and without a model all score 0.5.

    Each row stands for itself, also when ids repeat or are null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    def scores(batches):
        model = sent.value
        for batch in pieces(batches):
            if model is None:
                chance = np.full(batch.num_rows, 0.5)
            else:
                raw = _cosines((statistics(batch.column("text")) - model.centre) / model.spread) @ model.weights
                # The calibration curve has level stretches; a small share of the raw score keeps their order.
                chance = 0.98 * np.interp(raw, model.scores, model.chances) + 0.02 * np.clip(model.base + raw, 0.0, 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return (score(docs, fit(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
