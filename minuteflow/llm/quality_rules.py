"""Line-first cleaning: drop bad lines, then reject documents that lost too much text.

Every line of a text is judged alone by four rules (sentence punctuation, navigation,
boilerplate, noise); lines that a sentence runs through count as one.  Lines that fail are removed.  A document is kept when it passes the base
checks on its words and the remaining lines still hold at least half of its non-space characters.
Everything runs on built-in array functions over one row at a time, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.llm.text import SPACES, word_array

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>»·•"
# Marks that running text has and lists of words lack, in the usual scripts.
SENTENCE_MARKS = "[.,;:!?…。，、；：！？।॥؟،؛۔։።]"
# A line break inside a sentence: after a letter or comma, and before a small letter or one of a script without capitals.
LINE_END = r"\n(?:(?![\p{Ll}\p{Lo}])|(?<![\p{L}\p{M}\p{N},;:-]\n))"
# Phrases of licence notes, consent notes and calls to action; words that are also topics count only in such phrases.
BOILERPLATE = (r"(?i)(?<!\p{L})(?:all rights reserved|licensed under|released under the|under the terms of|copyright (?:©|\(c\)|\d{4})|"
               r"(?:accept|allow|uses?|using|our) (?:all )?cookies|(?:enable|disabled?|requires?) javascript|privacy policy|"
               r"terms of (?:use|service)|(?:un)?subscribe (?:now|today|from|to (?:our|the))|(?:our|free|weekly) newsletters?|"
               r"sign (?:up|in)|log ?in|click here|read more|lorem ipsum)(?!\p{L})")
PHRASE_REACH = 120  # characters of a line that one such phrase speaks for
MIN_KEPT_SHARE = 0.5
WINDOW = 5


def _count(text: Column, chars: str) -> Column:
    """How many characters of `text` are among `chars`."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def solid_chars(text: Column) -> Column:
    """Code points of a text outside white space."""
    return F.length(F.translate(text, SPACES, ""))


def good_line(line: Column, chars: Column | None = None) -> Column:
    """True for a line that passes all four rules; a line without words is neither good nor kept.

    `chars` is the line's number of characters outside white space, where it is known.

    A line is boilerplate when its phrases speak for all of it, so a long text on one line may hold a few.
    """
    chars = solid_chars(line) if chars is None else chars
    long_line = chars > 30
    unpunctuated = long_line & ~line.rlike(SENTENCE_MARKS)
    navigation = _count(line, SEPARATORS) >= F.greatest(F.lit(2), chars / 12)
    noise = (_count(line, SYMBOLS) * 10 >= chars) | (long_line & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"))
    return (chars > 0) & ~unpunctuated & ~navigation & ~noise & (F.regexp_count(line, F.lit(BOILERPLATE)) * PHRASE_REACH < F.length(line))


def run_hashes(n_words: Column) -> Column:
    """Hash of every run of five words, from the column `word_hashes`."""
    return F.transform(F.sequence(F.lit(1), n_words - (WINDOW - 1)), lambda i: F.xxhash64(
        *[F.element_at(F.col("word_hashes"), i + k) for k in range(WINDOW)]))


def measure(docs: DataFrame) -> DataFrame:
    """Base measures of every row, with all its columns kept under `row`.

    Repeated runs are found by sorting the places of all runs by hash, so that equal runs
    are neighbours; only texts that have any are sorted.
    Null texts and texts without words measure 0 everywhere.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: solid_chars(x) > 0)
    base = (docs.select(F.struct("*").alias("row"))
            .select("row", word_array(F.col("row.text")).alias("words"))
            .select("row", F.size("words").alias("n_words"), F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"))
            .select("row", "n_words", F.when(F.col("n_words") >= WINDOW, run_hashes(F.col("n_words")))
                    .otherwise(F.array().cast("array<bigint>")).alias("runs"))
            .select("row", "n_words", "runs", (F.size(F.array_distinct("runs")) < F.size("runs")).alias("repeats"),
                    lines.alias("lines")))
    by_hash = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter("by_hash", lambda x, i: (
        F.get(F.col("by_hash"), i - 1)["h"].eqNullSafe(x["h"]) | F.get(F.col("by_hash"), i + 1)["h"].eqNullSafe(x["h"])))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return (base
            .withColumn("by_hash", F.when(F.col("repeats"), by_hash))
            .withColumn("places", F.sort_array(F.transform(twice, lambda x: x["i"])))
            .select("row", F.col("n_words").cast("long").alias("n_words"),
                    solid_chars(text).cast("long").alias("word_chars"),
                    _count(text, SYMBOLS).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.when(F.col("repeats"), covered).otherwise(0).cast("long").alias("n_repeat_words"),
                    F.split(text, LINE_END).alias("lines")))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, the cleaned text and the verdict for every row; needs columns doc_id and text.

    base_failed: under 10 words, or more than a fifth of the words lie in repeated five-word runs.
    kept: base_failed is false and the good lines hold at least half of the non-space characters.
    """
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    good_chars = F.aggregate("good", F.lit(0), lambda n, x: n + x["chars"])
    return (measure(docs)
            .withColumn("sized", F.transform("lines", lambda x: F.struct(x.alias("line"), solid_chars(x).alias("chars"))))
            .withColumn("good", F.filter("sized", lambda x: good_line(x["line"], x["chars"])))
            .select(F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (good_chars >= F.col("word_chars") * MIN_KEPT_SHARE)).alias("kept"),
                    F.array_join(F.transform("good", lambda x: x["line"]), "\n").alias("clean_text")))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document, without the cleaned text."""
    return judge(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")).drop("clean_text")
