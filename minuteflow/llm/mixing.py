"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Every source's target is divided into equal blocks of its own, so that a small source has as many
as a large one.  The source's shards win blocks by the highest quotients size / (2k + 1), which
rounds every shard's share to whole blocks without bias.  What a shard cannot take, being full, goes
to the source's other shards, so each source reaches its target to the word.  Within a shard the
documents lie end to end in a seeded order, and the shard's quota is read off from the start of that
line, going round again when the quota exceeds the shard.  So a hot source is spread over all its shards, no
document is taken more often than `MAX_REPEATS` times, and equal input gives an equal mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from minuteflow.llm.text import spaced_words, stored, word_count

MAX_REPEATS = 3
SHARDS = 64
BLOCKS_PER_SHARD = 16  # on average
SEED = 20


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target for rows (source, size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ...  Targets share the total
    size by weight; none exceeds `MAX_REPEATS` times its source, and the excess goes to the others
    by weight.  Sorted by the ratio of that limit to the weight, the limited sources come first, so
    running sums tell which ones are limited and what one unit of weight is worth to the rest.
    The windows here see one row per source.
    """
    order = W.orderBy(F.col("source").isNull(), "source")
    by_ratio = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = W.partitionBy(F.lit(0))
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
           .withColumn("cap", F.col("source_size") * MAX_REPEATS))
    before = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(W.currentRow, W.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    # The value of a unit of weight rises while sources are limited and falls after the last of them.
    return (per.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def apportion(votes: DataFrame, within: list[str], each: list[str], vote: str, total: Column) -> DataFrame:
    """Sainte-Laguë seats of every row of `votes`, among the rows that share the columns `within`.

    `total` is the number of seats of the group.  A row's quotients are vote / 1, 3, 5, ...; the
    group's highest `total` quotients win.  Seats are votes over a common divisor, rounded, so n rows
    win at least votes / divisor - n / 2 seats together; that bounds the divisor and a row's seats.
    """
    group = W.partitionBy(*[F.col(c) for c in within]) if within else W.partitionBy(F.lit(0))
    most = F.col(vote) * (F.col("_total") + F.count(F.lit(1)).over(group) / 2) / F.sum(vote).over(group) + 0.5
    ranked = group.orderBy(F.desc("_quotient"), *[F.col(c) for c in each])
    quotients = (votes.where(F.col(vote) > 0).withColumn("_total", total)
                 .withColumn("_most", F.ceil(most).cast("int"))
                 .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_most"))))
                 .withColumn("_quotient", F.col(vote) / (F.col("_k") * 2 + 1)))
    return (quotients.withColumn("_rank", F.row_number().over(ranked))
            .where(F.col("_rank") <= F.col("_total"))
            .groupBy(*dict.fromkeys(within + each)).agg(F.count(F.lit(1)).alias("seats")))


def fill_up(shards: DataFrame) -> DataFrame:
    """origin, shard, shard_size, quota, with quotas raised until every origin has the words `wanted`.

    The missing words go to the shards by the room they have left below `MAX_REPEATS` times their size.
    Running sums are rounded, not the parts, so nothing is lost and no shard gets more than its room.
    """
    group = W.partitionBy("origin")
    until = group.orderBy("shard").rowsBetween(W.unboundedPreceding, 0)
    room = F.col("shard_size") * MAX_REPEATS - F.col("quota")
    share = "cast(missing as decimal(18, 0)) * cast({} as decimal(18, 0)) div greatest(all_room, 1)"
    return (shards.withColumn("room", room)
            .withColumn("missing", F.col("wanted") - F.sum("quota").over(group))
            .withColumn("all_room", F.sum("room").over(group))
            .withColumn("room_until", F.sum("room").over(until))
            .withColumn("quota", F.col("quota") + F.expr(share.format("room_until")) - F.expr(share.format("(room_until - room)")))
            .select("origin", "shard", "shard_size", "quota"))


def mix(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, source, text): size, source_size, target and taken, in words.

    Null and empty texts have size 0 and nothing is taken from them.  A null source is a source of
    its own.  taken counts repeats; only the last document of a shard's quota can be taken in part.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Within a struct, a null source is an ordinary value that joins match.
    sized = (sized.withColumn("key", F.xxhash64(F.lit(SEED), "doc_id"))
             .withColumn("shard", F.pmod("key", F.lit(SHARDS)).cast("int"))
             .withColumn("origin", F.struct("source")))
    # The texts are read once; everything below works on their sizes.
    sized = stored(docs.sparkSession, sized, "sizes")
    targets = source_targets(sized).withColumn("origin", F.struct("source"))
    wanted = F.when(F.col("source_size") > 0, F.greatest(F.lit(1), F.round("target"))).otherwise(0).cast("long")
    shares = (targets.select("origin", wanted.alias("wanted"))
              .withColumn("blocks", F.least("wanted", F.lit(SHARDS * BLOCKS_PER_SHARD))))
    shards = sized.groupBy("origin", "shard").agg(F.sum("size").alias("shard_size")).join(shares, "origin")
    won = apportion(shards, ["origin"], ["shard"], "shard_size", F.col("blocks"))
    quotas = fill_up(shards.join(won, ["origin", "shard"], "left").withColumn("quota", F.least(
        F.expr("coalesce(seats, 0) * wanted div greatest(blocks, 1)"), F.col("shard_size") * MAX_REPEATS)))
    line = W.partitionBy("origin", "shard").orderBy("key", "doc_id")
    rest = F.col("quota") % F.greatest(F.col("shard_size"), F.lit(1))
    rounds = F.floor(F.col("quota") / F.greatest(F.col("shard_size"), F.lit(1)))
    return (sized.withColumn("until", F.sum("size").over(line.rowsBetween(W.unboundedPreceding, 0)))
            .join(quotas, ["origin", "shard"])
            .join(targets.select("origin", "source_size", "target"), "origin")
            .select("doc_id", "size", "source_size", "target",
                    (rounds * F.col("size") + F.least(F.greatest(rest - F.col("until") + F.col("size"), F.lit(0)),
                                                      F.col("size"))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as rows of `docs`: each document once per time it is taken, the last time perhaps cut.

    A cut text ends after the last word taken; all other columns are repeated as they are.
    """
    times = F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    part = F.col("_mix.taken") - (F.col("_mix.time") - 1) * F.col("_mix.size")
    text = F.when(part >= F.col("_mix.size"), F.col("text")).otherwise(
        F.array_join(F.slice(spaced_words(F.col("text")), F.lit(1), F.greatest(part, F.lit(1)).cast("int")), ""))
    # Rows that repeat an id and a size are taken alike; a struct matches null ids too.
    taken = (mix(docs).where("taken > 0").groupBy(F.struct("doc_id", "size").alias("_row")).agg(F.max("taken").alias("taken"))
             .withColumn("size", F.col("_row.size"))
             .select("_row", F.explode(F.transform(
                 F.sequence(F.lit(1), times), lambda i: F.struct("taken", "size", i.alias("time")))).alias("_mix")))
    return (docs.withColumn("_row", F.struct("doc_id", word_count(F.col("text")).alias("size"))).join(taken, "_row")
            .withColumn("text", text).select(*docs.columns))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
