"""Prepares a corpus for training: each stage reads what the one before it wrote.

``run(spark, root)`` takes ``<root>/documents.parquet`` through all stages. A
stage takes the documents and ``root``, where ``labels`` and ``benchmark`` lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.decontamination import find_passages
from marketframe.llm.near_duplicates import near_duplicates
from marketframe.llm.personal_data import masked, with_personal_data
from marketframe.llm.quality import judge_quality
from marketframe.llm.sentence_pieces import decode, encode
from marketframe.session import work_path


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is usual for their language."""
    kept = judge_quality(docs, spark.read.parquet(f"{root}/labels.parquet")).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return docs.join(find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id"), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = with_personal_data(docs, out_col="_spans").withColumn("text", masked(F.col("text"), F.col("_spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their token ids, their number, and whether they decode to the text."""
    tokens = decode(encode(docs))
    return tokens.select(*docs.columns, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("sentence pieces", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenized corpus. Each stage's result is written below the checkpoint folder and read again."""
    docs, path = spark.read.parquet(f"{root}/documents.parquet"), work_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    return docs
