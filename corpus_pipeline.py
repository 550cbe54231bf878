"""From raw documents to training tokens, stage by stage.

Each stage takes a session, the documents that the stage before it left, and
the corpus folder, and returns a DataFrame.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.byte_pairs import encode_texts
from cartwise.llm.exact_dedup import drop_copies
from cartwise.llm.mixing import take_mix
from cartwise.llm.near_duplicates import keep_one_of_each_class
from cartwise.llm.quality import quality_scores
from cartwise.llm.queries import SOURCE_WEIGHTS, ranks_path, read
from cartwise.llm.storage import materialize

REJECT_BELOW = 0.5


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier holds for junk."""
    scores = quality_scores(docs, read(spark, sf_dir, "labels"))
    junk = scores.where(F.col("score") < REJECT_BELOW).select(F.col("doc_id").alias("__junk_id"))
    return docs.join(junk, docs["doc_id"] == junk["__junk_id"], "left_anti")


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return take_mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; a document that the mix repeats is encoded each time."""
    return encode_texts(docs, ranks_path()).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality classifier", reject_junk),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared folder before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
