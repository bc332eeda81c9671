"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip pairs.

The model is trained online with the FTRL-proximal rule: every weight has its own learning
rate, and an L1 penalty keeps most weights at exactly zero, so that the model is a short list
of (bucket, weight) pairs that is cheap to send to every task.  Training reads a bounded
sample of labelled rows (`max_rows`, chosen by a hash of the id); scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.text import mix, pieces, word_hashes

BITS = 22
MAX_ROWS = 24_000
THRESHOLD = 0.7


def held_out(doc_id):
    """True for rows kept from training: crc32 of the id as text leaves 1 modulo 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature buckets of each text: words, neighbouring pairs and pairs one word apart."""
    words, rows = word_hashes(column, lower=True, plain=True)
    shift = np.uint64(64 - BITS)
    one = (mix(words) >> shift).astype(np.int32)
    two = (mix(words[:-1] * np.uint64(3) + words[1:]) >> shift).astype(np.int32)
    skip = (mix(words[:-2] * np.uint64(5) + words[2:] + np.uint64(1)) >> shift).astype(np.int32)
    for a, b in zip(rows[:-1], rows[1:]):
        yield np.unique(np.concatenate([one[a:b], two[a : max(a, b - 1)], skip[a : max(a, b - 2)]]))


def train(rows: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 4.0, l2: float = 1.0) -> tuple[float, np.ndarray, np.ndarray]:
    """FTRL-proximal over (buckets, label) rows: the intercept, and the non-zero weights by bucket."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    for _ in range(epochs):
        for buckets, label in rows:
            at = np.append(buckets, size)
            zi, ni = z[at], n[at]
            free = np.full(len(at), l1)
            free[-1] = 0.0
            w = np.where(np.abs(zi) <= free, 0.0, -(zi - np.sign(zi) * free) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    free = np.full(size + 1, l1)
    free[-1] = 0.0
    w = np.where(np.abs(z) <= free, 0.0, -(z - np.sign(z) * free) / ((beta + np.sqrt(n)) / alpha + l2))
    kept = np.flatnonzero(w[:-1])
    return float(w[-1]), kept.astype(np.int32), w[kept]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> tuple[float, np.ndarray, np.ndarray]:
    """Train on at most `max_rows` labelled rows that are not held out.

    Rows with a null id or label teach nothing.  Of contradicting labels of one id, the higher counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def features(batches):
        for batch in pieces(batches):
            found = list(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "label", "buckets"])

    # At most max_rows ids, so the broadcast is bounded.
    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("label").cast("int").alias("label"), "text")
             .mapInArrow(features, "doc_id long, label int, buckets array<int>"))

    def learn(batches):
        rows = []
        for batch in batches:
            ids, labels_, lists = batch.column("doc_id").to_pylist(), batch.column("label").to_pylist(), batch.column("buckets")
            flat, cut = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            rows += [(mix(np.array([i], np.int64).view(np.uint64))[0], flat[a:b], y)
                     for i, y, a, b in zip(ids, labels_, cut[:-1], cut[1:])]
        rows.sort(key=lambda r: (int(r[0]), len(r[1])))
        bias, at, w = train([r[1:] for r in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([bias]), pa.array([at], pa.list_(pa.int32())), pa.array([w], pa.list_(pa.float64()))],
            ["bias", "at", "w"])

    model = table.repartition(1).mapInArrow(learn, "bias double, at array<int>, w array<double>").first()
    return model.bias, np.array(model.at, np.int32), np.array(model.w, np.float64)


def score(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a null or empty text gets the score of a text without words."""
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    def scores(batches):
        bias, at, w = sent.value
        dense = np.zeros(1 << BITS, np.float32)
        dense[at] = w
        for batch in pieces(batches):
            logit = np.array([dense[f].sum(dtype=np.float64) for f in text_features(batch.column("text"))]) + bias
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1.0 / (1.0 + np.exp(-np.clip(logit, -35, 35))), pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return (score(docs, fit(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose text scores below the threshold, with all their columns."""
    model = fit(docs, labels)
    low = score(docs, model).where(F.col("score") >= THRESHOLD).select("doc_id").distinct()
    return docs.join(low, "doc_id", "left_anti").select(*docs.columns)
