"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature holds 64 lanes of 14 bits. Two sets with Jaccard similarity J agree
in a lane with probability J, so at J = 0.75 they differ in 16 lanes on
average and in more than ``MAX_DIFFERENT`` = 31 with probability below 0.00003.
Signatures are cut into 16 chunks of four lanes. By the pigeonhole principle, two
signatures that differ in at most 31 lanes differ in at most one lane of some
chunk; each chunk is therefore indexed under its four ways of leaving one lane
out, and every such pair meets under at least one key.

Documents that meet are confirmed on their full shingle sets:

1. Documents with equal sets are represented by the smallest id.
2. Under each key, neighbours in signature order are compared. This joins most
   members of a large group through few comparisons.
3. Under keys that still hold more than one component, all pairs across
   components whose signatures are in range are compared, in blocks of bounded
   size, so that no link is lost. Only links that join components leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from marketframe.llm.graph import components
from marketframe.llm.words import mix, shingle_set
from marketframe.session import reuse

CHUNKS, LANES, BITS = 16, 4, 14
MAX_DIFFERENT = 2 * CHUNKS - 1
_SHIFTS = np.arange(LANES, dtype=np.uint64) * np.uint64(BITS + 1)
_FULL = sum(((1 << BITS) - 1) << (i * (BITS + 1)) for i in range(LANES))
_FLAGS = sum(1 << (i * (BITS + 1) + BITS) for i in range(LANES))
_SEEDS = mix(np.arange(1, 2 * CHUNKS * LANES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
BLOCK_ROWS = 10_000
BLOCK_SHINGLES = 4_000_000
MAP_BITS = 26


def signature(shingles: np.ndarray) -> np.ndarray:
    """The chunks of a set's MinHash signature, each with four 14-bit lanes."""
    scale, shift = (_SEEDS[0::2] | np.uint64(1))[:, None], _SEEDS[1::2][:, None]
    low = np.full(CHUNKS * LANES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        x = (shingles[None, at:at + 4096] * scale) ^ shift
        x ^= x >> np.uint64(29)
        low = np.minimum(low, (x * np.uint64(0xBF58476D1CE4E5B9)).min(axis=1))
    lanes = (low >> np.uint64(7)) & np.uint64((1 << BITS) - 1)
    return (lanes.reshape(CHUNKS, LANES) << _SHIFTS).sum(axis=1, dtype=np.uint64).astype(np.int64)


def _texts(column: pa.Array):
    return (x.as_py() or b"" for x in column.cast(pa.large_binary()))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, digest_a, digest_b, chunks)`` per document.

    The digests are two order-free sums over the shingle set, equal for equal sets.
    """
    def build(batches):
        for batch in batches:
            sets = [shingle_set(text, size) for text in _texts(batch.column(1))]
            digest = lambda f: pa.array([int(f(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), digest(lambda s: s), digest(mix),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "chunks"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        build, "doc_id long, n_shingles long, digest_a long, digest_b long, chunks array<long>")


def _index_keys(batches):
    """For each document, a row per chunk and lane left out; ``rank`` orders rows by the next chunk."""
    keep = np.array([_FULL & ~(((1 << BITS) - 1) << (i * (BITS + 1))) for i in range(LANES)], dtype=np.uint64)
    slots = np.arange(CHUNKS * LANES, dtype=np.uint64).reshape(1, CHUNKS, LANES)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        chunks = batch.column(1).flatten().to_numpy().astype(np.uint64).reshape(n, CHUNKS)
        keys = mix(mix(chunks[:, :, None] & keep[None, None, :]) + slots)
        rank = np.repeat(np.roll(chunks, -1, axis=1)[:, :, None], LANES, axis=2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), pa.array(rank.reshape(-1).view(np.int64)),
             pa.array(np.repeat(batch.column(0).to_numpy(), CHUNKS * LANES)),
             pa.array(np.broadcast_to(slots, keys.shape).reshape(-1).astype(np.int32))],
            ["key", "rank", "doc_id", "slot"])


def lanes_apart(a: str, b: str):
    """SQL for the number of lanes in which two signatures differ."""
    return " + ".join(f"bit_count((({a}[{i}] ^ {b}[{i}]) + {_FULL}L) & {_FLAGS}L)" for i in range(CHUNKS))


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of one sorted set with others."""
    flat = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    return np.add.reduceat((one[at] == flat).astype(np.int64), np.cumsum([0] + [len(o) for o in others[:-1]]))


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of each id in a map of fixed size, which tells most other ids apart."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MAP_BITS))
    rows = ids.select((place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))").alias("bit")) \
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits


def _shingle_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(doc_id, shingles)`` of the documents in ``ids`` and a few more, the set as packed sorted 64-bit hashes.

    A bitmap picks the documents, so that texts are not shuffled.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_marked(ids))

    def build(batches):
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits.value[place >> 6] >> (place & 63)) & 1 == 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t, size).tobytes() for t in _texts(batch.column(1))],
                                           pa.binary())], ["doc_id", "shingles"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(1 << MAP_BITS))).mapInArrow(
        build, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets reach the similarity."""
    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                s, t = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = int(_overlaps(s, [t])[0])
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(
        check, "a long, b long")


def _in_blocks(rows: DataFrame, load: str, limit: int) -> GroupedData:
    """Rows grouped so that keys stay together and no group's ``load`` is far over ``limit``.

    Small keys share a group. The rows of a large key are dealt into parts, and
    every two of its parts make a group, so that all its pairs still meet.
    """
    groups = math.ceil((rows.agg(F.sum(load)).first()[0] or 0) / limit) or 1
    parts = rows.groupBy("key").agg(F.ceil(F.sum(load) / limit).cast("int").alias("parts"))
    dealt = (rows.join(parts, "key").withColumn("part", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("first", F.least("part", "with")).withColumn("last", F.greatest("part", "with")))
    return dealt.groupBy(F.pmod("key", F.lit(groups)), F.when(F.col("parts") > 1, F.col("key")), "first", "last")


def _meetings(group: pd.DataFrame):
    """For each row, the later rows it has to be compared with, as long as their components differ.

    Yields the row, the others, and the component labels of its key, which the
    caller may merge. A pair that meets under several keys comes under the first of them.
    """
    group.sort_values("key", inplace=True, ignore_index=True)
    chunks = np.array(group["chunks"].tolist()).astype(np.uint64)
    lanes = ((chunks[:, :, None] >> _SHIFTS) & np.uint64((1 << BITS) - 1)).astype(np.uint16).reshape(len(group), -1)
    part, first, last = group["part"].to_numpy(), int(group["first"].iloc[0]), int(group["last"].iloc[0])
    key, slots, labels = group["key"].to_numpy(), group["slot"].to_numpy(), group["component_id"].to_numpy().copy()
    edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True]))).tolist()
    for start, end in zip(edges, edges[1:]):
        slot, label = int(slots[start]), labels[start:end]
        for i in range(start, end - 1):
            fits = label[i + 1 - start:] != label[i - start]
            if first != last:
                fits &= part[i + 1:end] != part[i]
            rest = i + 1 + np.flatnonzero(fits)
            apart = lanes[rest] != lanes[i]
            near = np.count_nonzero(apart, axis=1) <= MAX_DIFFERENT
            if not near.any():
                continue
            rest, apart = rest[near], apart[near].reshape(-1, CHUNKS, LANES)
            wrong = apart.sum(axis=2)
            chunk = (wrong <= 1).argmax(axis=1)
            rows = np.arange(len(rest))
            rest = rest[chunk * LANES + apart[rows, chunk].argmax(axis=1) == slot]
            if len(rest):
                yield i, rest, start, label


def _compared(group: pd.DataFrame) -> pd.DataFrame:
    """The rows that have to be compared with any other."""
    some = np.zeros(len(group), bool)
    for i, rest, *_ in _meetings(group):
        some[i] = some[rest] = True
    return group.loc[some, ["key", "slot", "doc_id", "component_id", "n_shingles", "chunks"]]


def _join_components(percent: int):
    """Compares documents of different components under each key and returns the links that join them."""
    def check(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for i, rest, start, label in _meetings(group):
            sets = [np.frombuffer(group["shingles"].iat[j], np.uint64) for j in (i, *rest)]
            both, own = _overlaps(sets[0], sets[1:]), group["component_id"]
            sizes = np.array([len(x) for x in sets[1:]]) + len(sets[0])
            for j in rest[100 * both >= percent * (sizes - both)]:
                if label[i - start] != label[j - start]:
                    found.append((own.iat[i], own.iat[j]))
                    label[label == label[j - start]] = label[i - start]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return check


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, size: int = 5) -> DataFrame:
    """Groups documents whose ``size``-word shingle sets have a similarity of ``percent`` or more.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row per document:
    ``component_id`` is the smallest id reachable through links and ``kept``
    marks that document. Words are runs of anything but ASCII white space, with
    A-Z in lower case. A text with fewer than ``size`` words has its whole
    sequence as its only shingle. Null, empty and blank texts have no shingles
    and link with nothing. Other columns of ``docs`` are ignored. The signature
    threshold is laid out for similarities of 75 percent and more.
    """
    if percent < 75:
        raise ValueError("signatures are laid out for similarities of 75 percent and more")
    prints = reuse(fingerprints(docs, id_col, text_col, size))
    alike = ["n_shingles", "digest_a", "digest_b"]
    firsts = prints.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id"))
    chosen = reuse(prints.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", "chunks"))

    by_key = Window.partitionBy("key").orderBy("rank", "doc_id")
    shared = reuse(
        chosen.select("doc_id", "chunks").mapInArrow(_index_keys, "key long, rank long, doc_id long, slot int")
        .select("key", "slot", "doc_id", F.lag("doc_id").over(by_key).alias("before"),
                F.lead("doc_id").over(by_key).alias("after"))
        .where("before is not null or after is not null"))

    signed = lambda side: chosen.select(F.col("doc_id").alias(side), F.col("chunks").alias(f"chunks_{side}"))
    pairs = (shared.where("before is not null")
             .select(F.least("before", "doc_id").alias("a"), F.greatest("before", "doc_id").alias("b")).distinct()
             .join(signed("a"), "a").join(signed("b"), "b")
             .where(f"{lanes_apart('chunks_a', 'chunks_b')} <= {MAX_DIFFERENT}").select("a", "b"))
    pairs = reuse(pairs)
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), id_col, text_col, size)
    known = reuse(components(_confirmed(pairs, reuse(sets), percent)))

    placed = shared.select("key", "slot", "doc_id").join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi")) \
        .where("lo < hi").select("key")
    open_rows = reuse(placed.join(mixed, "key", "left_semi").join(chosen, "doc_id"))
    compared = reuse(_in_blocks(open_rows.withColumn("one", F.lit(1)), "one", BLOCK_ROWS).applyInPandas(
        _compared, "key long, slot int, doc_id long, component_id long, n_shingles long, chunks array<long>"))
    compared = compared.dropDuplicates(["key", "doc_id"])
    sets = reuse(_shingle_sets(docs, compared.select("doc_id"), id_col, text_col, size))
    more = _in_blocks(compared.join(sets, "doc_id"), "n_shingles", BLOCK_SHINGLES).applyInPandas(
        _join_components(percent), "a long, b long")
    joined = components(more).select(F.col("id").alias("component_id"), F.col("component_id").alias("final_id"))

    grouped = (known.join(joined, "component_id", "full_outer")
               .select(F.coalesce("id", "component_id").alias("first_id"),
                       F.coalesce("final_id", "component_id").alias("final_id")))
    of_sets = firsts.join(grouped, "first_id", "left").withColumn("final_id", F.coalesce("final_id", "first_id"))
    return (prints.join(of_sets, alike, "left")
            .select("doc_id", "n_shingles", F.coalesce("final_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
