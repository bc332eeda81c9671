"""Near-duplicate texts by exact Jaccard similarity of word shingles, found with token-combination prefixes.

A text is the set of hashes of its word runs ("tokens"), and hash order is the global token order.
Two sets above the threshold must share a token among the first few of each (the prefix).  Rare
tokens are indexed singly.  A frequent token says little, so a text with one in its prefix extends
the prefix and is indexed by pairs of neighbouring tokens: the extension is long enough that two
similar sets must agree on some whole pair.  Among the texts that meet under a key, those with close
marks (256 bits, one per random order of the tokens) belong together, and just enough candidate links are
kept to join them: never more than there are texts under the key.  A text whose mark is all but that of an
earlier one is left out of further comparisons, as whatever is similar to it is close to the earlier one
too.  What candidate links join is a candidate group.  Inside candidate groups all similarities are
computed exactly.

Texts with equal sets are one node from the start, so large groups of copies cost no more than one
text.  A candidate group too large for one task is cut into blocks, and each pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.graph import components
from minuteflow.llm.text import mix, pieces, stored, word_hashes

FREQUENT = 64  # texts per token bucket from which a token counts as frequent
CLASS_BITS = 20
BLOCK_TOKENS = 2_000_000
SAME_BITS = 1  # texts whose marks differ by so few bits stand for each other
MARK_BITS = 256
ORDERS = (mix(np.arange(1, MARK_BITS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
MARK_STEP = 1024  # tokens marked at a time, so that the work stays in the processor's cache
PAIRS_HELD = 1 << 20


def token_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of `width` words of every text, A-Z folded to a-z.

    A text with fewer words is one run; a text without words has no tokens.
    """
    words, rows = word_hashes(column, lower=True)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
    runs = mix(runs)
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            part = np.zeros(1, np.uint64)
            for w in words[a:b]:
                part = part * np.uint64(0x9E3779B97F4A7C15) + w
            yield mix(part + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(np.concatenate(arrays or [np.zeros(0, np.uint64)]))))


def _unlists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and the n+1 offsets of a list column."""
    return (column.flatten().to_numpy().view(np.uint64),
            np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64))


def set_node(tokens: np.ndarray) -> int:
    """Hash of a whole non-empty set."""
    return int(_signed(mix(np.add.reduce(mix(tokens), keepdims=True) + np.uint64(len(tokens))))[0])


def set_mark(tokens: np.ndarray) -> bytes:
    """MARK_BITS bits of a non-empty set, each one bit of the token that comes first in another order."""
    short = tokens.astype(np.uint32)
    first = np.full(MARK_BITS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(short), MARK_STEP):
        np.minimum(first, (short[i : i + MARK_STEP, None] * ORDERS).min(axis=0), out=first)
    return np.packbits((mix(first.astype(np.uint64)) >> np.uint64(63)).astype(np.uint8)).tobytes()


def _marks(column: pa.Array) -> np.ndarray:
    """Marks as rows of 64-bit numbers; zeros for null."""
    whole = column.fill_null(bytes(MARK_BITS // 8)).to_pylist()
    return np.frombuffer(b"".join(whole), np.uint64).reshape(-1, MARK_BITS // 64)


def _packed(marks: np.ndarray) -> pa.Array:
    """The reverse of `_marks`."""
    kind = pa.binary(MARK_BITS // 8)
    return pa.Array.from_buffers(kind, len(marks), [None, pa.py_buffer(np.ascontiguousarray(marks))]).cast(pa.binary())


def sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, node (hash of the whole set, null if empty), mark and the set's extended prefix."""
    def run(batches):
        for batch in pieces(batches):
            sizes, nodes, marks, heads = [], [], [], []
            for s in token_sets(batch.column("text"), width):
                # At most this many tokens of the set are missing from a set it is linked with.
                missing = len(s) * (100 - percent) // percent
                sizes.append(len(s))
                nodes.append(set_node(s) if len(s) else None)
                marks.append(set_mark(s) if len(s) else None)
                heads.append(s[: 2 * missing + 2])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(marks, pa.binary()), _lists(heads)], ["doc_id", "n_shingles", "node", "mark", "head"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, mark binary, head array<long>")


def _frequent_buckets(sketches: DataFrame, percent: int) -> np.ndarray:
    """For each of 2**CLASS_BITS token buckets, whether over FREQUENT different sets have a prefix token there."""
    def run(batches):
        counts = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            flat, cut = _unlists(batch.column("head"))
            for a, n in zip(cut[:-1], batch.column("n_shingles").to_numpy()):
                counts[(mix(flat[a : a + _prefix(n, percent)]) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)] += 1
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["bucket", "n"])

    rows = (sketches.select("n_shingles", "head").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    typical = F.expr("percentile_approx(n, 0.5)")
    # A fixed number of buckets, so what reaches the driver is bounded: one bit each.
    middle = rows.agg(typical).first()[0] or 0
    found = np.zeros(1 << CLASS_BITS, bool)
    found[rows.where(F.col("n") > FREQUENT + 2 * middle).select("bucket").toPandas()["bucket"].to_numpy(np.int64)] = True
    return np.packbits(found)


def _prefix(n: int, percent: int) -> int:
    """How many first tokens of a set of n must hold one shared with any set it is linked with."""
    return n - -(-n * percent // 100) + 1


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs (a, b) in sorted order."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[fresh], b[fresh]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the marks a and b differ, row by row."""
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)


def close_bits(percent: int) -> int:
    """By how many bits the marks of two linked texts can differ: six standard deviations over the mean.

    Each text can be stood for by another once in its batch, and one of the two once more under the key;
    each time adds SAME_BITS.
    """
    mean = MARK_BITS * (100 - percent) / 200
    return int(np.ceil(mean + 6 * np.sqrt(mean * (1 - mean / MARK_BITS)))) + 3 * SAME_BITS


def _leads(key: np.ndarray) -> np.ndarray:
    """For every place in a sorted array, the first place with the same value."""
    start = np.concatenate([[True], key[1:] != key[:-1]])
    return np.maximum.accumulate(np.where(start, np.arange(len(key)), 0))


def close_pairs(key: np.ndarray, node: np.ndarray, mark: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that join all nodes under equal keys whose marks differ by at most `limit` bits; `key` is sorted.

    In every round each key's first node is compared with the others and leaves, along with those it stands for.
    Nodes joined so far share a label, and each label is joined to another only once, so a key gives fewer pairs
    than it has nodes.
    """
    found, size = [], 0
    label = np.arange(len(key))
    becomes = label.copy()
    while len(key) > 1:
        lead = _leads(key)
        apart = _apart(mark, mark[lead])
        other = lead != np.arange(len(key))
        close = np.flatnonzero(other & (apart <= limit) & (label != label[lead]))
        old, at = np.unique(label[close], return_index=True)
        close = close[at]
        found.append((node[close], node[lead[close]]))
        size += len(close)
        if size > PAIRS_HELD:
            yield _distinct(*(np.concatenate(x) for x in zip(*found)))
            found, size = [], 0
        becomes[old] = label[lead[close]]
        label = becomes[label]
        stay = other & (apart > SAME_BITS)
        key, node, mark, label = key[stay], node[stay], mark[stay], label[stay]
    if size:
        yield _distinct(*(np.concatenate(x) for x in zip(*found)))


def _meetings(sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate links (a, b) between nodes that share an index key and have close marks."""
    spark = sketches.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_buckets(sketches, percent))

    def keys(batches):
        often = np.unpackbits(frequent.value).astype(bool)
        for batch in batches:
            flat, cut = _unlists(batch.column("head"))
            found, owners, seen = [], [], set()
            names = zip(*[batch.column(c).to_pylist() for c in ("n_shingles", "node")])
            for row, (a, b, (n, node)) in enumerate(zip(cut[:-1], cut[1:], names)):
                # Sets too small to miss a token are linked only with their equals, which share a node.
                if node is None or node in seen or n * (100 - percent) // percent == 0:
                    continue
                seen.add(node)
                first = flat[a : a + _prefix(n, percent)]
                common = often[(mix(first) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]
                own = first[~common]
                if common.any():
                    head = flat[a : min(b, a + 2 * (n * (100 - percent) // percent) + 2)]
                    own = np.concatenate([own, mix(head[:-1] * np.uint64(3) + head[1:])])
                found.append(own)
                owners.append(np.full(len(own), row, np.int64))
            if not found:
                continue
            key, row = _signed(np.concatenate(found)), np.concatenate(owners)
            nodes, marks = batch.column("node").fill_null(0).to_numpy(), _marks(batch.column("mark"))
            order = np.argsort(key, kind="stable")
            key, row = key[order], row[order]
            lead = row[_leads(key)]
            # Whom a key's first node stands for is linked to it here; only the others travel under the key,
            # text by text, since equal nodes in a row compress well.
            same = (lead != row) & (_apart(marks[row], marks[lead]) <= SAME_BITS)
            a, b = _distinct(nodes[row[same]], nodes[lead[same]])
            back = np.argsort(row[~same], kind="stable")
            key, row = key[~same][back], row[~same][back]
            # A row is either a link already found (node, other) or a text under its key (node, mark).
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a ^ (b << 1), key])), pa.array(np.concatenate([a, nodes[row]])),
                 pa.concat_arrays([pa.array(b), pa.nulls(len(row), pa.int64())]),
                 pa.concat_arrays([pa.nulls(len(a), pa.binary()), _packed(marks[row])])], ["key", "node", "other", "mark"])

    def pairs(batches):
        pack = lambda a, b: pa.record_batch({"a": a, "b": b})
        held: list[tuple[np.ndarray, ...]] = []  # rows of the last key seen, which may go on in the next batch
        for batch in batches:
            linked = batch.filter(batch.column("other").is_valid())
            yield pack(linked.column("node"), linked.column("other"))
            batch = batch.filter(batch.column("other").is_null())
            if not batch.num_rows:
                continue
            key, node, mark = batch.column("key").to_numpy(), batch.column("node").to_numpy(), _marks(batch.column("mark"))
            last = int(np.searchsorted(key, key[-1]))
            if last or (held and held[0][0][0] != key[0]):
                held.append((key[:last], node[:last], mark[:last]))
                for found in close_pairs(*(np.concatenate(x) for x in zip(*held)), close_bits(percent)):
                    yield pack(*found)
                held = []
            held.append((key[last:], node[last:], mark[last:]))
        if held:
            for found in close_pairs(*(np.concatenate(x) for x in zip(*held)), close_bits(percent)):
                yield pack(*found)

    return (sketches.select("n_shingles", "node", "mark", "head").mapInArrow(keys, "key long, node long, other long, mark binary")
            .repartition("key").sortWithinPartitions("key", "node").mapInArrow(pairs, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar(size_a: np.ndarray, size_b: int, shared: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size_a + size_b - shared)


def group_links(tokens: np.ndarray, cut: np.ndarray, percent: int) -> np.ndarray:
    """For every set of a group, the number of the first set of its component under exact similarity.

    Sets lie end to end in `tokens`, set i from cut[i] to cut[i+1].  An inverted index gives each set's
    shared tokens with all others in one count.
    """
    sizes = np.diff(cut)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(tokens, kind="stable")
    ranked = tokens[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(ranked)))
    entry = np.empty(len(tokens), np.int64)
    entry[order] = np.cumsum(fresh) - 1
    post = owner[order]
    root = np.arange(len(sizes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(sizes)):
        e = entry[cut[i] : cut[i + 1]]
        e = e[length[e] > 1]
        n = length[e]
        if not len(e):
            continue
        places = np.repeat(begin[e] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        shared = np.bincount(post[places], minlength=len(sizes))
        for j in np.flatnonzero(_similar(sizes, sizes[i], shared, percent) & (np.arange(len(sizes)) > i)):
            x, y = top(i), top(j)
            if x != y:
                root[max(x, y)] = min(x, y)
    return np.array([top(i) for i in range(len(sizes))], np.int64)


def _verified(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join the nodes of each exact component; `members` has doc_id, node, n_shingles, component."""
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_TOKENS).cast("int").alias("blocks"))
    # Blocks i and j meet in task group (i, j); a group of one block is one task group.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    mates = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda j: F.struct(F.least(j, F.col("block")).alias("i"), F.greatest(j, F.col("block")).alias("j")))
    placed = (members.join(blocks, "component").withColumn("block", block)
              .select("doc_id", "node", "component", mates.alias("mates")))

    def sets(batches):
        for batch in pieces(batches):
            found = list(token_sets(batch.column("text"), width))
            # Another text may have the same doc_id.
            own = [i for i, (s, node) in enumerate(zip(found, batch.column("node").to_pylist())) if len(s) and set_node(s) == node]
            batch = batch.take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "component", "mates")), _lists([found[i] for i in own])],
                ["node", "component", "mates", "tokens"])

    def link(batches):
        held: list[tuple[int, np.ndarray]] = []
        key = None

        def close() -> pa.RecordBatch:
            root = group_links(np.concatenate([t for _, t in held]), np.concatenate([[0], np.cumsum([len(t) for _, t in held])]), percent)
            nodes = np.array([n for n, _ in held])
            own = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], ["a", "b"])

        for batch in batches:
            flat, cut = _unlists(batch.column("tokens"))
            names = zip(*[batch.column(c).to_pylist() for c in ("component", "i", "j", "node")])
            for (component, i, j, node), a, b in zip(names, cut[:-1], cut[1:]):
                if (component, i, j) != key:
                    if len(held) > 1:
                        yield close()
                    key, held = (component, i, j), []
                held.append((node, flat[a:b].copy()))
        if len(held) > 1:
            yield close()

    return (docs.select("doc_id", "text").join(placed, "doc_id").select("node", "component", "mates", "text")
            .mapInArrow(sets, "node long, component long, mates array<struct<i:int,j:int>>, tokens array<long>")
            .select("node", "component", F.explode("mates").alias("at"), "tokens")
            .select("node", "component", "at.i", "at.j", "tokens")
            .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) for rows (doc_id, text).

    Two texts are linked when the Jaccard similarity of their sets of `width`-word runs is at least
    `percent` / 100.  Texts without words, and null texts, have n_shingles 0 and are linked with nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches = stored(spark, sketch(docs, width, percent), "sketches")
    sets = (sketches.where(F.col("node").isNotNull()).groupBy("node")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    sets = stored(spark, sets, "sets")
    members = sets.join(components(_meetings(sketches, percent)), "node")
    exact = components(_verified(docs, members, width, percent))
    named = (sketches.select("doc_id", "n_shingles", "node").join(exact, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = (sets.select("node", F.col("doc_id").alias("first")).join(exact, "node")
             .groupBy("component").agg(F.min("first").alias("first")))
    # A set of its own takes its first text's id; only linked sets need the component's.
    return (named.join(least, "component", "left").join(sets.select("node", F.col("doc_id").alias("own")), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "own", "doc_id").alias("component_id")))


def join_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 90 percent alike."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=3, percent=90)


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the smallest doc_id stays."""
    gone = near_duplicates(docs, width, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
