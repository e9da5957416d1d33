"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last keep the columns of ``documents``.
``source_dir`` holds ``<table>.parquet`` for documents, labels and benchmark. Null and empty texts
are clean, but count as copies of each other, so one of them stays. Documents with different texts are
told apart even if they share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, personal_data, pieces, simhash, toxicity
from ledgerloom.llm.labelled import learning_rows
from ledgerloom.session import fresh_work_dir


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learnt from the labelled ones, rejects."""
    labelled = learning_rows(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"), "toxic")
    return toxicity.drop_toxic(docs, toxicity.train(labelled))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, _read(spark, source_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring the character counts up to date."""
    weights = personal_data.train(docs)
    texts = docs.withColumn("text", personal_data.redact(F.col("text"), weights))
    return texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else texts


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document under merge-dropout."""
    coded = docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), pieces.default_model(), key=F.col("doc_id")).alias("pieces"))
    return coded.withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the encoded corpus."""
    docs = _read(spark, source_dir, "documents")
    folder = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
