"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``labels`` and
``pages`` as Parquet, reads whole tables and returns one row per document or
page.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.byte_pairs import encoder_for, share_ranks, slices
from cartwise.llm.exact_dedup import copy_groups
from cartwise.llm.fingerprints import as_text, fingerprint_edits
from cartwise.llm.licenses import license_coverage
from cartwise.llm.line_runs import repeated_line_runs
from cartwise.llm.mixing import mix_sources
from cartwise.llm.near_duplicates import near_duplicate_classes
from cartwise.llm.quality import quality_scores
from cartwise.llm.repeated_passages import remove_repeated_passages
from cartwise.llm.toxicity import toxicity_scores
from cartwise.llm.url_rules import judge_urls

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.5
GOOD_FROM = 0.7
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_remainder(modulus: int) -> F.Column:
    """The remainder of the CRC-32 of doc_id as text, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def ranks_path() -> str:
    """The token ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to judge the scores."""
    labels = read(spark, folder, "labels").where(id_remainder(5) != 0)
    return toxicity_scores(read(spark, folder, "documents"), labels).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_edits(read(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoded bytes."""
    shared = share_ranks(spark, ranks_path())

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column(1).to_pylist():
                    tokens = encoder.encode(text or "")
                    listed = encoder.listed(tokens).encode()
                    rows.append((len(tokens), hashlib.sha256(listed).hexdigest(), hashlib.sha256(encoder.decode(tokens)).hexdigest()))
                counts, ids, decoded = zip(*rows, strict=True)
                yield pa.record_batch(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = read(spark, folder, "documents").select("doc_id", "text")
    return rows.mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5, 2, 1 takes."""
    return mix_sources(read(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to judge the scores."""
    labels = read(spark, folder, "labels").where(id_remainder(4) != 2)
    return quality_scores(read(spark, folder, "documents"), labels).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def line_run_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that stand in an earlier place of the corpus."""
    return repeated_line_runs(read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts of every document, and which one stays."""
    return copy_groups(read(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notice that every document holds, and how much of it."""
    return license_coverage(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: five-word runs, similarity 0.8 or more."""
    return near_duplicate_classes(read(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages of 35 or more words that repeat, and a digest of the rest."""
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"] + 1).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
