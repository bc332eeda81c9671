"""Removal of long repeated passages by fingerprints of text positions sampled by content.

A byte goes when some string of 100 bytes that covers it also starts earlier: in a document with a
smaller id, or earlier in the same one.  A full suffix array would sort every position of the corpus.
Here each 100-byte string is represented by one position inside it, the one whose next 32 bytes hash
lowest, so equal strings are represented at equal places.  Positions are told apart in three steps:

1. Positions are sorted by the rank of their first 32 bytes.  Unique ones leave.
2. The others are ranked by the pair of that rank and the rank of the whole stretch their strings span.
   A position that is not the first of its pair repeats, and so do all its strings.
3. Where one first rank leads to several pairs, a repeat begins or ends inside the stretch.  The first
   position of each pair is ranked once more, by each of its 100-byte strings.

Ranks are 64-bit hashes, which spares a global sort per round.  Every task forwards only the first
position of each rank it sees, so a passage found in a third of all texts does not gather in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.text import POWERS, mix, prefix_hash, stored, substring_hash, utf8

LENGTH = 100
SEED = 32
STEP = 1 << 17
PLACE = "rank long, pair long, doc_id long, start long, n int, done boolean"


def sampled_positions(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Representatives of all LENGTH-byte strings of texts that lie end to end in `data` (offsets `rows`).

    Returns arrays: rank, rank of the whole stretch, row, first start in the row, number of strings.
    """
    out = []
    lengths = np.diff(rows)
    document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for a in range(0, len(data) - LENGTH + 1, STEP):
        part = data[a : a + STEP + LENGTH - 1]
        prefix = prefix_hash(part)
        seeds = len(part) - SEED + 1
        low = mix((prefix[SEED:] - prefix[:seeds]) * POWERS.down[:seeds])
        value, place, size, reach = low, np.arange(seeds, dtype=np.int32), 1, LENGTH - SEED + 1
        while size < reach:
            step = min(size, reach - size)
            later = value[step:] < value[:-step]
            value = np.where(later, value[step:], value[:-step])
            place = np.where(later, place[step:], place[:-step])
            size += step
        whole = document[a : a + len(place)] == document[a + LENGTH - 1 : a + LENGTH - 1 + len(place)]
        change = np.concatenate([[True], (place[1:] != place[:-1]) | (whole[1:] != whole[:-1]), [True]])
        change[1:-1] |= document[a + 1 : a + len(place)] != document[a : a + len(place) - 1]
        cut = np.flatnonzero(change)
        first, last = cut[:-1][whole[cut[:-1]]], cut[1:][whole[cut[:-1]]]
        spot = place[first]
        pair = substring_hash(prefix, first, last - 1 + LENGTH) + (spot - first).astype(np.uint64)
        out.append((low[spot], pair, document[a + first], a + first - rows[document[a + first]], (last - first).astype(np.int32)))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*out))


def _forward(rank, pair, doc, start, n) -> pa.RecordBatch:
    """Rows of PLACE in which all but the first position of each (rank, pair) are marked done.

    Done positions are known to repeat; they get ranks that spread them over all tasks.
    """
    order = np.lexsort((start, doc, pair, rank))
    rank, pair, doc, start, n = (x[order] for x in (rank, pair, doc, start, n))
    done = np.zeros(len(rank), bool)
    done[1:] = (rank[1:] == rank[:-1]) & (pair[1:] == pair[:-1])
    rank = np.where(done, rank + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), rank)
    return pa.RecordBatch.from_arrays(
        [pa.array(rank.view(np.int64)), pa.array(np.where(done, np.uint64(0), pair).view(np.int64)), pa.array(doc), pa.array(start),
         pa.array(n), pa.array(done)], ["rank", "pair", "doc_id", "start", "n", "done"])


def _ranked(positions: DataFrame) -> DataFrame:
    """Sort positions by rank, pair and place; tell repeats from those that need another round.

    Returns doc_id, start, n, again: `again` is false for repeats and true for the first position of a
    pair whose rank leads to other pairs as well.  Keeps one row in memory between batches.
    """
    def run(batches):
        last, count, waiting = None, 0, None
        for batch in batches:
            rank, pair, doc, start, n = (batch.column(c).to_numpy() for c in ("rank", "pair", "doc_id", "start", "n"))
            done = batch.column("done").to_numpy(zero_copy_only=False)
            rows = [(doc[done], start[done], n[done], np.zeros(done.sum(), bool))]
            rank, pair, doc, start, n = (x[~done] for x in (rank, pair, doc, start, n))
            if len(rank):
                carried = last is not None and rank[0] == last[0]
                new_rank = np.concatenate([[not carried], rank[1:] != rank[:-1]])
                new_pair = new_rank | np.concatenate([[not carried or pair[0] != last[1]], pair[1:] != pair[:-1]])
                run_of = np.cumsum(new_rank) - (0 if carried else 1)
                pairs = np.bincount(run_of, new_pair).astype(np.int64)
                if carried:
                    pairs[0] += count
                    if pairs[0] > 1 and waiting is not None:
                        rows.append(waiting)
                        waiting = None
                else:
                    waiting = None
                again = new_pair & (pairs[run_of] > 1)
                keep = ~new_pair | again
                rows.append((doc[keep], start[keep], n[keep], again[keep]))
                last, count = (rank[-1], pair[-1]), pairs[-1]
                if count == 1 and (len(pairs) > 1 or not carried):
                    i = np.flatnonzero(new_rank)[-1]
                    waiting = (doc[i : i + 1], start[i : i + 1], n[i : i + 1], np.ones(1, bool))
                elif count > 1:
                    waiting = None
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["doc_id", "start", "n", "again"])

    return (positions.repartition("rank").sortWithinPartitions("rank", "pair", "doc_id", "start")
            .mapInArrow(run, "doc_id long, start long, n int, again boolean"))


def _places(found: DataFrame) -> DataFrame:
    """Per doc_id, its positions as one list of start * 128 + n; as many as the text is long, at most."""
    return found.groupBy("doc_id").agg(F.collect_list(F.col("start") * 128 + F.col("n")).alias("places"))


def _row_places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts, and flat places with their offsets."""
    data, rows = utf8(batch.column("text"))
    places = batch.column("places")
    count = places.value_lengths().fill_null(0).to_numpy()
    return data, rows, places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(count)])


def find_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, start, n: the LENGTH-byte strings at start .. start+n-1 of that text also start earlier."""
    spark = docs.sparkSession

    def sample(batches):
        for batch in batches:
            rank, pair, row, start, n = sampled_positions(*utf8(batch.column("text")))
            yield _forward(rank, pair, batch.column("doc_id").to_numpy()[row], start.astype(np.int64), n)

    def strings(batches):
        for batch in batches:
            data, rows, places, cut = _row_places(batch)
            row = np.repeat(np.arange(len(rows) - 1), np.diff(cut))
            n = places % 128
            owner = np.repeat(row, n)
            start = np.repeat(places // 128 - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = start + rows[owner]
            order = np.argsort(at, kind="stable")
            at, owner, start = at[order], owner[order], start[order]
            rank, i = np.empty(len(at), np.uint64), 0
            while i < len(at):
                j = int(np.searchsorted(at, at[i] + STEP))
                prefix = prefix_hash(data[at[i] : at[j - 1] + LENGTH])
                rank[i:j] = substring_hash(prefix, at[i:j] - at[i], at[i:j] - at[i] + LENGTH)
                i = j
            yield _forward(rank, np.zeros(len(rank), np.uint64), batch.column("doc_id").to_numpy()[owner], start,
                           np.ones(len(rank), np.int32))

    found = stored(spark, _ranked(docs.mapInArrow(sample, PLACE)), "repeats")
    last = docs.join(_places(found.where("again")), "doc_id").mapInArrow(strings, PLACE)
    return found.where("not again").drop("again").unionByName(_ranked(last).where("not again").drop("again"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What removal leaves of every text (doc_id, text), taken as UTF-8 bytes; a null text is empty.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the bytes).
    Repeats are judged on the input, not on what is left.  Rows without a doc_id have no place in the
    order and are left out.  Rows that share a doc_id are documents of their own, in the order of their texts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    most = docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    if most > 1:  # then ids are spread to make room for a number within each
        number = F.row_number().over(W.partitionBy("doc_id").orderBy("text")) - 1
        docs = docs.select((F.col("doc_id") * most + number).alias("doc_id"), "text")

    def cut_out(batches):
        for batch in batches:
            data, rows, places, cut = _row_places(batch)
            out = []
            for a, b, i, j in zip(rows[:-1], rows[1:], cut[:-1], cut[1:]):
                text = data[a:b]
                if i == j:
                    out.append((b - a, 0, 0, text.tobytes()))
                    continue
                edge = np.zeros(b - a + 1, np.int32)
                np.add.at(edge, places[i:j] // 128, 1)
                np.add.at(edge, places[i:j] // 128 + places[i:j] % 128 + LENGTH - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((b - a, int(gone.sum()), spans, text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array([r[k] for r in out], pa.int64()) for k in range(3)],
                 pa.array([hashlib.sha256(r[3]).hexdigest() for r in out], pa.string()), pa.array([r[3] for r in out], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.join(_places(find_repeats(docs)), "doc_id", "left").mapInArrow(
        cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumn(
        "doc_id", F.expr(f"(doc_id - pmod(doc_id, {most})) div {most}"))


def remove_document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes and digest of every document after removal of its repeated passages."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
