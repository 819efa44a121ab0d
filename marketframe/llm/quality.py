"""Text quality by perplexity under a word model of trusted text.

The model is an interpolated modified Kneser-Ney model of pairs of neighbouring words. Its counts are dealt over
shards, and so are the pairs of all texts, which meet their counts there. What a word costs after one it
was never seen behind follows from the two words alone; every task holds these figures, and a shard only adds what is gained
by pairs that were seen. The most frequent pairs are held by every task as well, so that few have to travel.

Words are told apart by 22 bits of a hash, which bounds what a task holds. Rare words may share
their counts with others.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.membership import rows_among
from marketframe.llm.words import mix, word_hashes
from marketframe.session import reuse, sparing

WORDS = 1 << 22
FREQUENT = 1 << 20  # pairs that every task holds, at most
SHARD = 1 << 24  # learned words per shard, beyond the first shards
BLOCK = 1 << 19
PARTS = 16
_COUNTS = "shard int, pairs binary, times binary"


def _pack(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on, compressed."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1) if len(values) else b""


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data) if data else b"", np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _steps(ordered: np.ndarray) -> bytes:
    return _pack(np.diff(ordered, prepend=ordered.dtype.type(0)))


def _blocks(batches):
    """Some rows at a time, with the number of pairs in each text and all pairs; 0 stands before and after a text."""
    rows, found, size = [], [], 0

    def block():
        return pa.Table.from_batches(rows), np.fromiter(map(len, found), np.int64), np.concatenate(found)

    for batch in batches:
        begin = 0
        for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
            words = np.zeros(1, np.int64) if (value := text.as_py()) is None else np.pad((word_hashes(value) % np.uint64(WORDS - 1)).astype(np.int64) + 1, 1)
            found.append(words[:-1] * WORDS + words[1:])
            size += len(found[-1])
            if size > BLOCK:
                rows.append(batch.slice(begin, i + 1 - begin))
                yield block()
                begin, rows, found, size = i + 1, [], [], 0
        if begin < len(batch):
            rows.append(batch.slice(begin))
    if rows:
        yield block()


def _dealt(pairs: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs, ordered by shard, and where each shard's begin."""
    shard = (mix(pairs.view(np.uint64)) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs, times = pairs[order], times[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(times, first) if len(first) else times


def _count(shards: int):
    def count(batches):
        for _, _, pairs in _blocks(batches):
            pairs, times = np.unique(pairs, return_counts=True)
            order, at = _dealt(pairs, shards)
            own = [order[a:b] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_pydict({"shard": pa.array(range(shards), pa.int32()), "pairs": [_steps(pairs[o]) for o in own],
                                              "times": [_pack(times[o].astype(np.uint32)) for o in own]})
    return count


def _merge(table: pa.Table) -> pa.Table:
    """One row for all counts of a shard."""
    pairs = np.concatenate([np.cumsum(_unpack(x, np.int64)) for x in table["pairs"].to_pylist()])
    pairs, times = _summed(pairs, np.concatenate([_unpack(x, np.uint32) for x in table["times"].to_pylist()]))
    return pa.table({"shard": table["shard"][:1], "pairs": [_steps(pairs)], "times": [_pack(times.astype(np.uint32))]})


def _counted(batches):
    for batch in batches:
        for pairs, times in zip(batch.column("pairs"), batch.column("times")):
            yield np.cumsum(_unpack(pairs.as_py(), np.int64)), _unpack(times.as_py(), np.uint32)


def _figures(batches):
    """Vectors to be added up: how often each word stands first in a pair, before how many words once, twice and more
    often, behind how many words it was seen, and how many pairs were seen how often."""
    sums, seen = np.zeros((5, WORDS), np.uint32), np.zeros(1 << 16, np.uint32)
    for pairs, times in _counted(batches):
        before = pairs // WORDS
        np.add.at(sums[0], before, times)
        for row, words in enumerate((before[times == 1], before[times == 2], before[times > 2], pairs % WORDS), 1):
            np.add.at(sums[row], words, np.uint32(1))
        seen += np.bincount(np.minimum(times, len(seen) - 1), minlength=len(seen)).astype(np.uint32)
    for name, vector in enumerate((*sums, seen) if seen.any() else ()):
        yield pa.RecordBatch.from_pydict({"name": pa.array([name] * PARTS, pa.int32()), "part": pa.array(range(PARTS), pa.int32()),
                                          "sums": [_pack(x) for x in np.split(vector, PARTS)]})


def _added(table: pa.Table) -> pa.Table:
    return table.slice(0, 1).set_column(2, "sums", [[_pack(sum(_unpack(x.as_py(), np.uint32).astype(np.int64) for x in table["sums"]))]])


def _behind(batches):
    """How many words were seen behind 0, 1, 2, 3, 4 and more others."""
    for batch in batches:
        for sums in batch.column("sums"):
            yield pa.RecordBatch.from_pydict({"few": [np.bincount(np.minimum(_unpack(sums.as_py(), np.int64), 5), minlength=6)]})


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from how many there are of each count."""
    n = np.maximum(np.append(seen, np.zeros(5))[:5], 1)
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), i) for i in (1, 2, 3))])


class WordPairs:
    """Log2 probabilities of words, what each word leaves to words not seen after it, and gains of the frequent pairs.

    They stay packed until a task first asks for them, so whoever only passes them on needs little memory.
    """

    def __init__(self, discounts: np.ndarray, parts: dict[str, list[bytes]], frequent: list[tuple[bytes, bytes]]):
        self.discounts, self.parts, self.frequent = discounts, parts, frequent

    def _vector(self, name: str) -> np.ndarray:
        out = np.empty((PARTS, WORDS // PARTS), np.float32)
        for row, part in zip(out, self.parts[name]):
            row[:] = _unpack(part, np.float32)
        return out.reshape(-1)

    @cached_property
    def alone(self) -> np.ndarray:
        return self._vector("alone")

    @cached_property
    def taken(self) -> np.ndarray:
        return self._vector("taken")

    @cached_property
    def rest(self) -> np.ndarray:
        return self._vector("rest")

    @cached_property
    def held(self) -> tuple[np.ndarray, np.ndarray]:
        """The frequent pairs in order, and their gains."""
        counted = [(np.cumsum(_unpack(pairs, np.int64)), _unpack(times, np.uint32)) for pairs, times in self.frequent]
        pairs, gained = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.float32)), *((p, self.gains(p, t)) for p, t in counted)))
        order = np.argsort(pairs)
        return pairs[order], gained[order]

    def gains(self, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """By how many bits each pair is likelier than if it had never been seen."""
        left = times - self.discounts[np.minimum(times, 3)]
        return np.log2(1 + left * np.exp2(-(self.taken[pairs // WORDS] + self.alone[pairs % WORDS]).astype(np.float64))).astype(np.float32)


def _word_figures(discounts: np.ndarray, behind_seen: np.ndarray, kinds: int):
    """Makes what ``WordPairs`` holds of one part of the words from their sums."""
    d, few_less = discounts.astype(np.float32), _discounts(behind_seen).astype(np.float32)
    mean = np.float32(behind_seen @ few_less[np.minimum(np.arange(len(behind_seen)), 3)].astype(np.float64) / WORDS)

    def figures(table: pa.Table) -> pa.Table:
        sums = dict(zip(table["name"].to_pylist(), (_unpack(x.as_py(), np.int64).astype(np.float32) for x in table["sums"])))
        total, once, twice, more, behind = (sums[name] for name in range(5))
        less = few_less[np.minimum(behind, 3).astype(np.uint8)]
        taken = np.log2(np.where(total > 0, once * d[1] + twice * d[2] + more * d[3], np.float32(1)))
        return pa.table({"part": table["part"][:1], "alone": [_pack(np.log2((behind - less + mean) / np.float32(kinds)))],
                         "taken": [_pack(taken)], "rest": [_pack(taken - np.log2(np.maximum(total, np.float32(1))))]})
    return figures


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key lies among ordered ones, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _label(pairs: np.ndarray) -> np.ndarray:
    """32 bits that tell the pairs of one shard apart."""
    return (mix(pairs.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def train(trusted: DataFrame) -> tuple[DataFrame, int, WordPairs]:
    """Counts of all pairs in the column ``text`` by shard, the number of shards, and what every task has to hold."""
    words = trusted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"] // 6
    shards = 12 + words // SHARD
    with sparing(trusted.sparkSession):
        counts = reuse(trusted.mapInArrow(_count(shards), _COUNTS).groupBy("shard").applyInArrow(_merge, _COUNTS))
    sums = reuse(counts.mapInArrow(_figures, "name int, part int, sums binary").groupBy("name", "part").applyInArrow(_added, "name int, part int, sums binary"))
    seen = np.concatenate([np.zeros(0, np.int64), *(_unpack(r["sums"], np.int64) for r in sums.where("name = 5").orderBy("part").collect())])
    if not seen.any():
        plain = {"alone": -np.log2(WORDS), "taken": 0, "rest": 0}
        return counts, shards, WordPairs(_discounts(seen), {name: [_pack(np.full(WORDS // PARTS, x, np.float32))] * PARTS for name, x in plain.items()}, [])
    few = np.sum([r["few"] for r in sums.where("name = 4").mapInArrow(_behind, "few array<long>").collect()], 0)
    found = sums.where("name < 5").groupBy("part").applyInArrow(
        _word_figures(_discounts(seen), few, int(seen.sum())), "part int, alone binary, taken binary, rest binary").orderBy("part").collect()
    least = int(np.argmax(np.append(np.cumsum(seen[::-1])[::-1], 0) <= FREQUENT))

    def frequent(batches):
        for pairs, times in _counted(batches):
            yield pa.RecordBatch.from_pydict({"pairs": [_steps(pairs[times >= least])], "times": [_pack(times[times >= least])]})

    held = [tuple(r) for r in counts.mapInArrow(frequent, "pairs binary, times binary").collect()]
    return counts, shards, WordPairs(_discounts(seen), {name: [r[name] for r in found] for name in ("alone", "taken", "rest")}, held)


def _ask(shards: int, model: Broadcast):
    """A row with the texts of each block and their bits so far, and one per shard with the pairs that may gain there."""
    def ask(batches):
        task, number = TaskContext.get().partitionId(), 0
        for rows, sizes, pairs in _blocks(batches):
            m, text = model.value, np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            frequent, gained = m.held
            at, near = _found(frequent, pairs)
            bits = -(m.rest[pairs // WORDS] + m.alone[pairs % WORDS])
            bits[near] -= gained[at[near]]
            total = np.bincount(text, bits, len(sizes))
            text, pairs = text[~near], pairs[~near]
            order, begin = _dealt(pairs, shards)
            label, text = _label(pairs)[order], text[order]
            own = [slice(a, b) for a, b in zip(begin, begin[1:]) if b > a]
            shard = [s for s, (a, b) in enumerate(zip(begin, begin[1:])) if b > a]
            docs = rows["doc"].combine_chunks()
            yield pa.RecordBatch.from_arrays([
                pa.array([number % shards, *shard], pa.int32()), pa.array([(task << 32) + number] * (1 + len(own)), pa.int64()),
                pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), pa.nulls(len(own), pa.list_(docs.type))]),
                pa.array([_pack(sizes), *(_steps(text[o]) for o in own)], pa.binary()),
                pa.array([_pack(total), *(_pack(label[o]) for o in own)], pa.binary())], ["shard", "block", "docs", "pairs", "times"])
            number += 1
    return ask


def _answer(model: Broadcast):
    """Passes blocks on, with what their texts gain by the pairs of each shard; the counts of a shard come first."""
    def answer(batches):
        held, labels, gains = None, np.zeros(0, np.uint32), np.zeros(0, np.float32)
        for batch in batches:
            for i in range(len(batch)):
                shard, block, docs, first, second = (column[i] for column in batch.columns)
                if not block.is_valid:
                    pairs = np.cumsum(_unpack(first.as_py(), np.int64))
                    labels, gains, held = _label(pairs), model.value.gains(pairs, _unpack(second.as_py(), np.uint32)), shard
                    order = np.argsort(labels)
                    labels, gains = labels[order], gains[order]
                elif docs.is_valid:
                    yield batch.slice(i, 1).select(["block", "docs", "pairs", "times"])
                elif held == shard:
                    at, seen = _found(labels, _unpack(second.as_py(), np.uint32))
                    text = np.cumsum(_unpack(first.as_py(), np.uint32), dtype=np.uint32)
                    sums = np.bincount(text[seen], gains[at[seen]]).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([batch.column("block").slice(i, 1), batch.column("docs").slice(i, 1), pa.array([b""]), pa.array([_pack(sums)])],
                                                     ["block", "docs", "pairs", "times"])
    return answer


def _total(table: pa.Table) -> pa.Table:
    """The texts of a block, with their number of words and their bits."""
    own = table.filter(table["docs"].is_valid())
    bits = _unpack(own["times"][0].as_py(), np.float64).copy()
    for gained in table.filter(table["docs"].is_null())["times"]:
        gained = _unpack(gained.as_py(), np.float32)
        bits[:len(gained)] -= gained
    return pa.table({"doc": own["docs"].combine_chunks().flatten(), "words": _unpack(own["pairs"][0].as_py(), np.int64), "bits": bits})


def text_bits(texts: DataFrame, counts: DataFrame, shards: int, model: WordPairs) -> DataFrame:
    """``(doc, words, bits)`` for each row of ``(doc, text)``: its number of words and end, 0 for null, and the bits they take."""
    held, kind = texts.sparkSession.sparkContext.broadcast(model), texts.schema["doc"].dataType.simpleString()
    row = f"block long, docs array<{kind}>, pairs binary, times binary"
    asked = texts.mapInArrow(_ask(shards, held), f"shard int, {row}")
    known = counts.select("shard", F.lit(None).cast("long").alias("block"), F.lit(None).cast(f"array<{kind}>").alias("docs"), "pairs", "times")
    answered = known.union(asked).repartition("shard").sortWithinPartitions("shard", F.col("block").isNotNull()).mapInArrow(_answer(held), row)
    with sparing(texts.sparkSession):
        found = reuse(answered.groupBy("block").applyInArrow(_total, f"doc {kind}, words long, bits double"))
    held.destroy()
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = 0.998, steady: int = 20) -> DataFrame:
    """``(doc_id, lang, perplexity, threshold, kept)`` for every document.

    The model learns from three quarters of the documents whose ``quality`` in ``labels`` is 1; the others show how
    likely good text is that it hasn't seen. A text is kept if its perplexity per word is at most the ``quantile`` of these in
    its language; languages without any, and null, use that of all languages. ``steady`` words of ordinary text
    steady the perplexity of short ones. Null and empty texts have no perplexity and aren't kept. Without
    any trusted text to compare with, all others are kept. Repeated rows are judged alike.
    """
    trusted = labels.where("quality = 1").select(F.col("doc_id").alias("_trusted")).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.nullif(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
    apart = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = train(rows_among(texts, "doc_id", trusted).where(F.col("text").isNotNull() & ~apart).select("text"))
    bits = text_bits(texts.select(F.struct("doc_id", "lang", apart.alias("apart")).alias("doc"), "text"), *model).select("doc.*", "words", "bits")
    unseen = bits.where("apart and words > 0").join(trusted, F.col("doc_id") == F.col("_trusted"), "left_semi")
    usual = unseen.agg(F.sum("bits") / F.sum("words")).first()[0] or 0.0
    perplexity = F.when(F.col("words") > 0, F.pow(2.0, (F.col("bits") + steady * usual) / (F.col("words") + steady))).alias("perplexity")
    scored, known = bits.select("doc_id", "lang", perplexity), unseen.select("lang", perplexity)
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    # One language may hold most texts: each has 64 copies of its limit, and its texts are dealt over them.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    by_lang = (known.where("lang is not null").groupBy("lang").agg(limit.alias("own"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long")))))
    overall = known.agg(limit.alias("overall")).first()["overall"]
    threshold = F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf")))
    return (scored.withColumn("part", part).join(by_lang, ["lang", "part"], "left").withColumn("threshold", threshold)
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept")))
