"""Corpus jobs of ``(spark, root)``, where ``root`` holds the tables as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.archives import transactions, write_archives
from marketframe.llm.decontamination import find_passages
from marketframe.llm.embedding_duplicates import embedding_duplicates
from marketframe.llm.language import language_dictionaries, predict_language
from marketframe.llm.near_duplicates import near_duplicates
from marketframe.llm.personal_data import KINDS, with_personal_data
from marketframe.llm.quality import judge_quality
from marketframe.llm.sentence_pieces import decode, encode
from marketframe.llm.text_scores import score_texts
from marketframe.llm.url_filters import judge_urls
from marketframe.session import work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _part(id_col: str, parts: int):
    """The part, from 0 on, that an id falls into."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, encoded into pieces and decoded again."""
    tokens = decode(encode(_table(spark, root, "documents").select("doc_id", "text")))
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of all documents under a model of trusted text, and which of them to keep."""
    return judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, root, "documents").withColumn("held_out", _part("doc_id", 5) == 0)
    learned = language_dictionaries(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", predict_language(F.col("text"), learned).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by five-word shingles at a similarity of 0.75."""
    return near_duplicates(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back as one row per capture."""
    path = work_path(spark, "archives")
    write_archives(_table(spark, root, "pages"), path)
    first = F.regexp_extract("refers_to", r"capture:(-?\d+):", 1).try_cast("long")
    return transactions(spark, path).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", first.alias("refers_to"), "intact")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts by kind and digests of what fixed patterns find, and all spans."""
    found = with_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["seed"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed("spans").alias("spans"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under models learned from six sevenths of them."""
    docs = _table(spark, root, "documents")
    scores = score_texts(docs, _part("doc_id", 7) != 2)
    return scores.withColumn("held_out", _part("doc_id", 7) == 2)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, at a cosine of 0.98."""
    return embedding_duplicates(_table(spark, root, "embeddings"))


# Hosts with all their subdomains, and the paths that start so.
PAGE_RULES = """
    SELECT * FROM VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                         ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return judge_urls(_table(spark, root, "pages").select("page_id", "url"), spark.sql(PAGE_RULES)) \
        .select("page_id", "host", "path", "rule", "verdict")
