"""From raw documents to packed training sequences.

`run` applies the stages in order to the `documents` table: toxic documents go, one document of every
group of near-duplicates stays, personal data get pseudonyms, sources are mixed to their target
weights, and the mix is packed into sequences.  The result holds the texts as packed, with pseudonyms,
so no stage's work is lost by going back to the raw documents.  Each stage's result is stored before the next one
reads it, so a lost executor costs a stage's own work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.llm import mixing, near_duplicates, packing, pseudonyms, text, toxicity


def _counted(docs: DataFrame) -> DataFrame:
    """n_chars brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _counted(pseudonyms.pseudonymise(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _counted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    # Near-duplicates are gone, so only the copies that the mix made of a document are alike.
    return packing.pack_texts(docs, cluster=F.col("doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of all documents under `base_dir`: every piece's text and place."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = text.stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
