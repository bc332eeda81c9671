"""Best-fit packing of documents into training sequences of fixed length, under conflict constraints.

Documents are dealt to shards of bounded size, and every shard is packed by itself: pieces in
falling size each go to the open bin with the least room that still fits and does not conflict.  A
bin carries two bit maps of what it holds.  The first marks sources: a source owns `CROWD` times as
many bits as a full bin would hold of its documents on average, and its documents take them in turn, so
no source crowds a bin far beyond its share.  The second marks groups of near-duplicates with more than
one text in the shard, each by a bit of its own, so copies and near copies never meet in one sequence.

Only texts of one shard can share a bin, so near-duplicates are sought inside shards, from a mark of 256 bits that
travels with each size.  Texts whose marks are close enough for four fifths of their word runs to be equal are kept apart;
that may also hold for a few that are somewhat less alike.

Packing shuffles only sizes, marks and keys.  `pack_texts` then brings every piece's text to its place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.near_duplicates import MARK_BITS, close_bits, close_pairs, set_mark, set_node, token_sets
from minuteflow.llm.text import SPACES, pieces, spaced_words, stored, word_array, word_hashes

CAPACITY = 4096
SHARD_DOCS = 20_000
CROWD = 4
RUN_WORDS = 5
ALIKE_PERCENT = 80
BAND_BITS = 10  # marks of near-duplicates agree on some whole band, but for one pair in tens of thousands


def pack_bins(sizes: list[int], sources: list[int], clusters: list[int], capacity: int = CAPACITY) -> list[int]:
    """Bin number of every piece, for pieces given in falling order of size.

    `sources` and `clusters` are bit numbers; -1 conflicts with nothing.  Open bins are kept by their room.  A number
    with one bit per room value marks which rooms exist, so the next larger room is found at once;
    the search goes on to larger rooms until a bin without a conflict turns up.
    """
    rooms: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity + 1)]
    present, result, opened = 0, [], 0
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = (1 << n if n >= 0 else 0 for n in (source, cluster))
        rest, room, found = present >> size, size, None
        while rest:
            step = (rest & -rest).bit_length() - 1
            room += step
            found = next((k for k in rooms[room] if not (k[0] & source_bit or k[1] & cluster_bit)), None)
            if found:
                break
            rest >>= step + 1
            room += 1
        if found:
            bins = rooms[room][found]
            number = bins.pop()
            if not bins:
                del rooms[room][found]
                if not rooms[room]:
                    present &= ~(1 << room)
        else:
            number, room, found = opened, capacity, (0, 0)
            opened += 1
        left = room - size
        if left:
            rooms[left].setdefault((found[0] | source_bit, found[1] | cluster_bit), []).append(number)
            present |= 1 << left
        result.append(number)
    return result


def source_bits(sources: pd.Series, sizes: pd.Series, capacity: int) -> pd.Series:
    """A bit number for every piece; -1 if all are of one source."""
    if sources.nunique() < 2:
        return pd.Series(-1, sources.index)
    counts = sources.value_counts().sort_index()
    slots = -(-CROWD * capacity * counts // int(sizes.sum()))
    return sources.map(slots.cumsum() - slots) + sources.groupby(sources).cumcount() % sources.map(slots)


def cluster_bits(clusters: pd.Series) -> pd.Series:
    """A bit number for every cluster with several pieces, -1 for pieces that are alone in theirs."""
    several = clusters[clusters.duplicated(keep=False)]
    return pd.Series(pd.factorize(several)[0], several.index).reindex(clusters.index, fill_value=-1)


def near_copies(nodes: np.ndarray, marks: list[bytes | None]) -> np.ndarray:
    """A number for each text, equal for texts joined by near-duplicates; -1 for texts without words.

    `nodes` tells equal sets of word runs apart.  Marks are compared where they agree on a whole band of their bits.
    """
    at = np.flatnonzero([m is not None for m in marks])
    _, one, same = np.unique(nodes[at], return_index=True, return_inverse=True)
    mark = np.frombuffer(b"".join(marks[i] for i in at[one]), np.uint8).reshape(len(one), -1)
    root = np.arange(len(one))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    bits = np.unpackbits(mark, axis=1)[:, : MARK_BITS // BAND_BITS * BAND_BITS].reshape(len(one), MARK_BITS // BAND_BITS, BAND_BITS)
    bands = (bits * (1 << np.arange(BAND_BITS))).sum(axis=2)
    whole = mark.view(np.uint64)
    for band in bands.T:
        order = np.argsort(band, kind="stable")
        for a, b in close_pairs(band[order], order, whole[order], close_bits(ALIKE_PERCENT)):
            for x, y in zip(a.tolist(), b.tolist()):
                x, y = top(x), top(y)
                root[max(x, y)] = min(x, y)
    out = np.full(len(nodes), -1)
    out[at] = np.array([top(i) for i in range(len(one))], np.int64)[same]
    return out


def _marked(docs: DataFrame) -> DataFrame:
    """The columns of `docs` but for text, with its number of words and the node and mark of its word runs."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in pieces(batches):
            text = batch.column("text")
            sets = list(token_sets(text, RUN_WORDS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(word_hashes(text)[1])),
                 pa.array([set_node(s) if len(s) else 0 for s in sets], pa.int64()),
                 pa.array([set_mark(s) if len(s) else None for s in sets], pa.binary())], [*kept, "size", "node", "mark"])

    types = ", ".join(f"{c} {t}" for c, t in docs.dtypes if c != "text")
    return docs.mapInArrow(run, f"{types}, size long, node long, mark binary")


def _text_key() -> Column:
    """128 bits that stand for a row's id and text."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("b"))


def pack(docs: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None) -> DataFrame:
    """Where every document goes: doc_id, piece, first_word, n_words, bin_id, bin_start.

    A text longer than a bin fills whole bins of its own; its remainder is packed like a short text.
    piece counts from 0, first_word is the piece's place in the text and bin_start its place in the
    bin.  Null and empty texts need no room: one row with n_words 0 and a null bin.  Needs the
    columns doc_id, source and text; a null source is a source of its own.  Rows with the same
    `cluster`, a column of whole numbers, never share a bin.  Without it, near-duplicates don't: texts
    whose runs of five words are at least 80 percent alike, case of A-Z aside.
    """
    return _places(docs, capacity, cluster).drop("copy", "key_a", "key_b")


def pack_texts(docs: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None) -> DataFrame:
    """The places of `pack`, with the text of every piece and a number for each row that repeats an id.

    copy counts from 1, longer texts first, so a copy cut short comes after the whole ones.  Texts keep
    the white space between and before their words; a null text stays null.
    """
    def cut(words: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(words) - 1) / capacity).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(words, i * capacity + 1, F.lit(capacity)), ""))

    text = F.rtrim("text", F.lit(SPACES))
    # A text of up to twice as many characters has no more words than a bin.
    pieces = F.when(F.length("text") <= 2 * capacity, F.array(text)).otherwise(
        F.flatten(F.transform(F.array(spaced_words(text)), cut)))
    # Rows with the same id and text share one row here, so none is multiplied.
    texts = (docs.select(_text_key().alias("key"), F.posexplode(pieces).alias("piece", "text"))
             .groupBy(F.struct("key.a", "key.b", "piece").alias("at")).agg(F.first("text").alias("text")))
    places = _places(docs, capacity, cluster).withColumn("at", F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "piece"))
    return places.join(texts, "at").select("doc_id", "copy", "piece", "first_word", "n_words", "bin_id", "bin_start", "text")


def _places(docs: DataFrame, capacity: int, cluster: Column | None) -> DataFrame:
    """The columns of `pack`, the copy number and the two halves of the text key."""
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64(F.struct("source")).alias("source"), _text_key()["a"].alias("key_a"),
                        _text_key()["b"].alias("key_b"), (F.lit(None) if cluster is None else cluster).cast("long").alias("cluster"), "text")
    if cluster is None:
        sized = _marked(keyed)
    else:
        sized = keyed.select("*", F.size(word_array(F.col("text"))).cast("long").alias("size"), F.lit(0).cast("long").alias("node"),
                             F.lit(None).cast("binary").alias("mark")).drop("text")
    # The texts are read once; everything below works on sizes and marks.
    sized = stored(docs.sparkSession, sized, "sizes")
    shards = max(1, -(-sized.count() // SHARD_DOCS))
    placed = sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(shards)))
    by_marks = cluster is None

    def shard_bins(rows: pd.DataFrame) -> pd.DataFrame:
        alone = pd.Series(-1 - np.arange(len(rows)), rows.index)
        groups = pd.Series(near_copies(rows.node.to_numpy(), rows.mark.tolist()), rows.index) if by_marks else rows.cluster
        rows = rows.assign(cluster=groups.where(groups.notna() & (groups >= 0) if by_marks else groups.notna(), alone))
        # Rows with the same id are all in one shard.
        by_id = rows.sort_values(["doc_id", "size", "key_a"], ascending=[True, False, True]).groupby("doc_id", dropna=False)
        rows = rows.assign(copy=by_id.cumcount() + 1)
        whole = rows["size"] // capacity
        rest = rows[(rows["size"] % capacity > 0) | (rows["size"] == 0)]
        rest = rest.assign(piece=rest["size"] // capacity, n_words=rest["size"] % capacity)
        full = rows.loc[rows.index.repeat(whole)]
        full = full.assign(piece=full.groupby(level=0).cumcount(), n_words=capacity)
        rest = rest.sort_values(["n_words", "doc_id"], ascending=[False, True])
        some = rest[rest.n_words > 0]
        bins = pack_bins(some.n_words.tolist(), source_bits(some.source, some.n_words, capacity).tolist(),
                         cluster_bits(some.cluster).tolist(), capacity)
        some = some.assign(bin=bins)
        some["bin_start"] = some.groupby("bin").n_words.cumsum() - some.n_words
        full = full.assign(bin=range(len(set(bins)), len(set(bins)) + len(full)), bin_start=0)
        out = pd.concat([some, full, rest[rest.n_words == 0].assign(bin=None, bin_start=None)])
        name = f"{rows.shard.iloc[0]}-"
        return pd.DataFrame({
            "doc_id": out.doc_id, "piece": out.piece, "first_word": out.piece * capacity, "n_words": out.n_words,
            "bin_id": [None if pd.isna(b) else name + str(int(b)) for b in out.bin], "bin_start": out.bin_start.astype("Int64"),
            "copy": out["copy"], "key_a": out.key_a, "key_b": out.key_b})

    return placed.groupBy("shard").applyInPandas(
        shard_bins, "doc_id long, piece int, first_word long, n_words int, bin_id string, bin_start long, copy int, key_a long, key_b long")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequence and place for every piece of every document."""
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"))
