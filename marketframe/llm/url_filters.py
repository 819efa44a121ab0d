"""Allowing and blocking web addresses by a list of hosts and paths.

A listed entry covers its host with all subdomains, and all paths that start with its path. The entries that could
cover an address are its host's endings joined with its path's beginnings. A blocked Bloom filter of the list, one
64-bit word per block, lets few others pass; an exact join with the list removes those. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BLOCKS = 1 << 20


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query, fragment or end, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the query, fragment or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(host: Column, path: Column) -> Column:
    """The four bits, or fewer, that an entry sets in its word."""
    value = F.xxhash64(host, path, F.lit("bits"))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, 6 * i).bitwiseAND(63).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks)).cast("int")


def bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter's words, from ``entries(host, path)``."""
    set_words = entries.groupBy(_block(F.col("host"), F.col("path"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("host"), F.col("path"))).alias("word"))
    every = entries.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    words = every.join(set_words, "block", "left").select(F.struct("block", F.coalesce("word", F.lit(0).cast("long")).alias("word")).alias("w"))
    return words.agg(F.transform(F.array_sort(F.collect_list("w")), lambda w: w["word"]).alias("words"))


def judge_urls(pages: DataFrame, entries: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``entries(host, path, verdict)`` is the list, with hosts in lower case. Of several entries that cover an address the
    longest one wins, of equally long ones that with the longer host, and of repeated ones the verdict that sorts last.
    ``rule`` is the entry as text; an address that none covers has a null ``rule`` and the verdict ``default``, and so
    have null addresses and those without ``://``, whose host and path are empty. Columns of these names are replaced.
    The filter has a word for every four entries, at most ``MAX_BLOCKS``; a longer list only sends more rows to the join.
    """
    entries = entries.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = entries.agg(F.count("*").alias("n"), F.collect_set(F.length("host")).alias("hosts"),
                         F.collect_set(F.length("path")).alias("paths")).first()
    blocks = min(MAX_BLOCKS, listed["n"] // 4 + 1)
    urls = pages.withColumn("host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    # Only endings and beginnings as long as a listed one can be listed.
    lengths = lambda name: F.array(*map(F.lit, sorted(listed[name]))).cast("array<int>")
    ending = F.filter(F.transform(lengths("hosts"), lambda n: F.when(
        (n == F.length("host")) | (F.substring("host", F.length("host") - n, F.lit(1)) == ".") & (n < F.length("host")), F.right("host", n))), F.isnotnull)
    beginning = F.transform(F.filter(lengths("paths"), lambda n: n <= F.length("path")), lambda n: F.left("path", n))
    parts = urls.select("host", "path").distinct().withColumn("_h", F.explode(ending)).withColumn("_p", F.explode(beginning))
    word, bits = F.get(bloom_filter(entries, blocks).scalar(), _block(F.col("_h"), F.col("_p"), blocks)), _bits(F.col("_h"), F.col("_p"))
    possible = parts.where(word.bitwiseAND(bits) == bits)
    length = F.length("_h") + F.length("_p")
    rules = possible.join(entries.toDF("_h", "_p", "_verdict"), ["_h", "_p"]).groupBy("host", "path").agg(
        F.max(F.struct(length.alias("length"), F.length("_h").alias("host_length"), F.concat("_h", "_p").alias("rule"), "_verdict")).alias("_best"))
    return urls.drop("rule", "verdict").join(rules, ["host", "path"], "left").select(
        *(c for c in urls.drop("rule", "verdict").columns), F.col("_best.rule").alias("rule"), F.coalesce("_best._verdict", F.lit(default)).alias("verdict"))
