"""Approximate nearest neighbours by largest inner product, with cross-polytope hashing.

Vectors of similar length form a band.  They are scaled by the longest one of their band and given one
more coordinate that makes them unit vectors, so the largest inner product becomes the smallest angle,
and a few long vectors do not push all others together.  Queries probe all bands alike.  The longest
vectors of all, which have large inner products at wide angles too, are compared with every query.  Each hash table turns them by a random
rotation, built from three rounds of random signs and a fast Hadamard transform, and files every
vector under the signed axis it lies nearest to.  A query probes its nearest axes in every table,
and all candidates found are ranked by their exact inner product in double precision.

Neighbouring axes of a table form a sector.  A vector moves once per table and a query once per sector,
where its probed axes are told from its vector again, so little is shuffled however many axes a query
probes.  Sectors that hold many vectors are split into parts, and many queries into blocks, so no task
holds an unbounded number of either.  Queries that find fewer neighbours than asked for are searched
again on all axes, which is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.text import stored

TABLES = 2
PROBE_SHARE = 2  # a query probes one in so many axes of every table
NEIGHBOURS = 20
BAND = 1.1  # longest to shortest vector of a band
LONG_SHARE = 20  # at most one in so many vectors is compared with every query
SECTORS = 4  # per table
PARTS = 16  # into which all filed vectors are split at least
PART_ROWS = 1_000_000  # vectors of one part
BLOCK_ROWS = 200_000  # queries held by a task
PAIRS = 1 << 22  # scores held at once
HELD_RESULTS = 2_000_000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number `table` of the rows of x, padded to a power of two."""
    size = 1 << (x.shape[1] - 1).bit_length()
    rng = np.random.default_rng(table)
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.concatenate([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def axes(x: np.ndarray, table: int, n: int) -> np.ndarray:
    """The n nearest signed axes of every row, nearest first."""
    turned = rotate(x, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argmax(both, axis=1)[:, None] if n == 1 else np.argsort(-both, axis=1, kind="stable")[:, :n]


def usable(vector):
    """True for vectors with a direction: not null, no null or non-finite component, not all zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best different neighbours of every query, ties to the smaller id."""
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
    query, found, score = query[fresh], found[fresh], score[fresh]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], found[top], score[top]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def _units(x: np.ndarray, longest: np.ndarray | None) -> np.ndarray:
    """Unit vectors with one more coordinate: 0 for queries, what `longest` (one per row) leaves for all others."""
    norm = (x * x).sum(axis=1, keepdims=True)
    if longest is None:
        return np.hstack([x / np.sqrt(norm), np.zeros_like(norm)])
    return np.hstack([x / longest, np.sqrt(np.maximum(0, 1 - norm / longest**2))])


def band_lengths(vectors: DataFrame) -> tuple[dict[int, float], int]:
    """The longest vector of every band, and the first of the bands that are compared with every query."""
    # Finite lengths fall into fewer than 15,000 bands, whatever the data.
    bands = sorted(vectors.groupBy("band").agg(F.max("norm").alias("norm"), F.count(F.lit(1)).alias("n")).collect(), reverse=True)
    left, first = sum(b.n for b in bands) // LONG_SHARE, bands[0].band + 1 if bands else 0
    for b in bands:
        left -= b.n
        if left < 0:
            break
        first = b.band
    return {b.band: b.norm or 1.0 for b in bands}, first


def _candidates(vectors: DataFrame, queries: DataFrame, lengths: tuple[dict[int, float], int], tables: int, width: int, probes: int, k: int) -> DataFrame:
    """query_id, vec_id, score: each task's k best candidates per query; probes = all axes makes it exact."""
    wide = 2 * width // SECTORS
    longest, first_long = lengths
    vector = f"vector {vectors.schema['vector'].dataType.simpleString()}"

    def file(batches):
        for batch in batches:
            band = batch.column("band").to_numpy()
            long = band >= first_long
            unit = _units(_matrix(batch.column("vector")), np.array([longest[b] for b in band.tolist()])[:, None])
            for table in range(tables):
                at = axes(unit, table, 1)[:, 0]
                # Long vectors are filed once, under an axis of their own that every query probes.
                sector = table * SECTORS + np.where(long, np.arange(len(at)) % SECTORS, at // wide)
                filed = pa.RecordBatch.from_arrays(
                    [pa.array(sector.astype(np.int32)), pa.array(np.where(long, 2 * width, at).astype(np.int32)),
                     batch.column("id"), batch.column("vector")], ["sector", "axis", "id", "vector"])
                yield filed if table == 0 else filed.filter(pa.array(~long))

    filed = vectors.mapInArrow(file, f"sector int, axis int, id long, {vector}")
    # One row per sector, whatever the data.
    counts = {r.sector: r["count"] for r in filed.groupBy("sector").count().collect()}
    most = min(PART_ROWS, max(1, -(-sum(counts.values()) // PARTS)))
    parts = F.array(*[F.lit(-(-counts.get(i, 1) // most)) for i in range(tables * SECTORS)])
    blocks = -(-queries.count() // BLOCK_ROWS)
    # Copies of a vector have ids of their own, so they spread over the parts of their sector.
    filed = (filed.withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts, F.col("sector"))).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))))))
    asked = (queries.withColumn("sector", F.explode(F.sequence(F.lit(0), F.lit(tables * SECTORS - 1))))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.get(parts, F.col("sector")) - 1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("int")).withColumn("axis", F.lit(-1)))

    def search(batches):
        cell, held, kept, size = None, [], [], 0
        ids = matrix = hits = None
        for batch in batches:
            names = [batch.column(c).to_numpy() for c in ("sector", "part", "block", "axis")]
            number, x = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            cut = np.flatnonzero(np.any([np.diff(n) != 0 for n in names], axis=0)) + 1
            for a, b in zip([0, *cut], [*cut, len(number)]):
                if a == b:
                    continue
                *here, axis = (int(n[a]) for n in names)
                if here != cell:
                    cell, held, ids = here, [], None
                if axis < 0:
                    held.append((number[a:b], x[a:b]))
                    continue
                if not held:
                    continue
                if ids is None:
                    ids, matrix = (np.concatenate(v) for v in zip(*held))
                    hits = np.zeros((2 * width + 1, len(ids)), bool)
                    hits[2 * width] = True
                    for i in range(0, len(ids), 10_000):
                        probed = axes(_units(matrix[i : i + 10_000], None), here[0] // SECTORS, probes)
                        hits[probed, np.arange(i, i + len(probed))[:, None]] = True
                asking = np.flatnonzero(hits[axis])
                step = max(1, PAIRS // (b - a))
                for i in range(0, len(asking), step):
                    q, qx = ids[asking[i : i + step]], matrix[asking[i : i + step]]
                    close = qx @ x[a:b].T
                    if close.shape[1] > k + 1:
                        least = np.partition(close, -k - 1, axis=1)[:, -k - 1]
                        row, col = np.nonzero(close >= least[:, None] - 1e-9 * np.abs(least[:, None]))
                    else:
                        row, col = (v.reshape(-1) for v in np.indices(close.shape))
                    other = q[row] != number[a + col]
                    row, col = row[other], col[other]
                    # Products are summed row by row, so equal vectors get equal scores.
                    exact = np.concatenate([(qx[row[j : j + 65536]] * x[a + col[j : j + 65536]]).sum(axis=1)
                                            for j in range(0, len(row), 65536)] or [np.zeros(0)])
                    kept.append(_best(q[row], number[a + col], exact, k))
                    size += len(kept[-1][0])
                    if size > HELD_RESULTS:
                        kept = [_best(*(np.concatenate(v) for v in zip(*kept)), k)]
                        size = len(kept[0][0])
                        if size > HELD_RESULTS // 2:
                            yield pa.RecordBatch.from_arrays([pa.array(v) for v in kept[0]], ["query_id", "vec_id", "score"])
                            kept, size = [], 0
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in _best(*(np.concatenate(v) for v in zip(*kept)), k)],
                                             ["query_id", "vec_id", "score"])

    cells = ["sector", "part", "block"]
    return (filed.unionByName(asked).repartition(*cells).sortWithinPartitions(*cells, "axis")
            .mapInArrow(search, "query_id long, vec_id long, score double"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other rows of every row of `vectors` (vec_id, embedding) that meets `is_query`.

    Returns query_id, rank (from 1), vec_id and score.  Rows without a direction (see `usable`) and
    rows with another number of components than most take no part; no rows, no result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    usual = good.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    size = usual.dims if usual else 1
    good = good.where(F.size("vector") == size)
    bounded = F.greatest(F.lit(1e-300), F.least(F.lit(1e300), "norm"))
    banded = good.withColumn("norm", norm).withColumn("band", F.floor(F.log(bounded) / float(np.log(BAND))).cast("int"))
    lengths = band_lengths(banded)
    banded = banded.drop("norm")
    width = 1 << size.bit_length()
    asked = good.where(is_query(F.col("id")))
    found = stored(spark, _ranked(_candidates(banded, asked, lengths, TABLES, width, max(1, 2 * width // PROBE_SHARE), k), k), "neighbours")
    enough = found.where(F.col("rank") == k).select("query_id")
    rest = asked.join(enough, asked.id == enough.query_id, "left_anti")
    if rest.isEmpty():
        return found
    return (found.join(enough, "query_id", "left_semi")
            .unionByName(_ranked(_candidates(banded, rest, lengths, 1, width, 2 * width, k), k)))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose vec_id is divisible by 20."""
    return search(spark.read.parquet(f"{base_dir}/embeddings.parquet"), lambda vec_id: vec_id % 20 == 0)
