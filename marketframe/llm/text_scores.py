"""Log probabilities of whole texts under language models learned from a corpus.

Each word is scored after the two words before it. If the three were never seen together,
its probability is what their context leaves to other words times that after one word, and then that of
the word alone. Words that were never learned are one class of unknown words.

All n-grams are kept. They are dealt by their context over shards whose number
grows with the corpus, so each task holds the trie of a bounded part; texts meet the
tries there, and only what a trie hasn't seen goes on to the shards of shorter n-grams.

Frequent words travel as their rank by frequency, others as 64-bit hashes. Columns are packed
byte by byte, so that the high bytes of ranks and repeated ids take hardly any room.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.ngram_trie import Trie
from marketframe.llm.words import mix, word_hashes
from marketframe.session import reuse, sparing

FREQUENT = 500_000  # ranked words at most
SHARD = 2_000_000
BLOCK = 500_000
# Hashes of words have the highest bit set, which ranks never have.
HASH, START, END = np.uint64(1 << 63), np.uint64(0), np.uint64(0xC3196EF05A8D47B2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TYPES = {"docs": np.int64, "earlier": np.uint64, "before": np.uint64, "word": np.uint64, "times": np.uint32, "score": np.float64}
_DEALT = "shard int, learned boolean, " + ", ".join(f"{name} binary" for name in _TYPES)
_VALUES = "doc_id long, word long, asked long, times long, known long, base double, score double"


def _blocks(batches, limit: int = BLOCK):
    """Texts as ``(ids, learned, first, words)``: the hashed words of many texts with end marks, and where each text begins."""
    ids, learned, found, size = [], [], [], 0

    def block():
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.repeat(np.array(ids, np.int64), sizes), np.repeat(np.array(learned, bool), sizes), np.cumsum(sizes) - sizes, np.concatenate(found)

    for batch in batches:
        for doc, text, learn in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist()):
            ids.append(doc)
            learned.append(learn)
            found.append(np.append(word_hashes(text.as_py() or b"") | HASH, END))
            size += len(found[-1])
            if size > limit:
                yield block()
                ids, learned, found, size = [], [], [], 0
    if ids:
        yield block()


def _before(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What stands before each word of its text."""
    out = np.concatenate((words[:1], words[:-1]))
    out[first] = START
    return out


def _distinct(order: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of rows that differ from the row before them in the given order, and how many equal rows each stands for."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        ordered = column[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(first, append=len(order))


def _low(words: np.ndarray, bits: int) -> np.ndarray:
    """The last bits of each word, which tell frequent words apart from 20 bits on."""
    return words & np.uint64((1 << bits) - 1)


class Words:
    """Ranks of frequent words, from 1 on, and their counts by rank."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        # A last word above all others ends every search.
        self.words, self.ranks, self.counts = np.append(words[order], ~np.uint64(0)), np.append(order + 1, 0).astype(np.uint32), np.append(0, counts)
        self.begin = np.searchsorted(self.words, HASH | np.arange(1 << 20, dtype=np.uint64) << np.uint64(43)).astype(np.int32)

    def coded(self, words: np.ndarray) -> np.ndarray:
        """The rank of each frequent word; other words stay hashes."""
        at = self.begin[(words ^ HASH) >> np.uint64(43)]
        below = np.flatnonzero(self.words[at] < words)
        while len(below):
            at[below] += 1
            below = below[self.words[at[below]] < words[below]]
        rank = self.ranks[at]
        return np.where((self.words[at] == words) & (rank > 0), rank, words)

    def count(self, coded: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for others."""
        return self.counts[np.where(coded < HASH, coded, 0).astype(np.int64)]


def _pack(values: np.ndarray, kind: type) -> bytes:
    """All first bytes of the values, then all second ones and so on, compressed."""
    data = np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize)
    return zstandard.compress(np.ascontiguousarray(data.T).ravel(), 1) if len(data) else b""


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data) if data else b"", np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    """Rows of packed columns; missing ones are empty."""
    return pa.RecordBatch.from_arrays(
        [pa.array([r["shard"] for r in rows], pa.int32()), pa.array([r["learned"] for r in rows], pa.bool_()),
         *(pa.array([_pack(r[name], kind) if name in r else b"" for r in rows], pa.binary()) for name, kind in _TYPES.items())],
        ["shard", "learned", *_TYPES])


def _deal(shards: int, learned: bool, by: np.ndarray, **columns: np.ndarray) -> list[dict]:
    """A row for each shard, with the entries whose context ``by`` belongs there."""
    shard = (mix(by) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    found, at = np.unique(shard[order], return_index=True)
    parts = {name: np.split(column[order], at[1:]) for name, column in columns.items()}
    return [{"shard": int(s), "learned": learned} | {name: part[i] for name, part in parts.items()} for i, s in enumerate(found)]


def _word_counts(batches):
    for _, _, _, words in _blocks(batches):
        word, n = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _short(words: np.ndarray) -> np.ndarray:
    """Ranks, and 40 bits of each hash: enough to tell the rare words of one context apart."""
    return np.where(words < HASH, words, HASH | words & np.uint64((1 << 40) - 1))


def _context(earlier: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(_short(earlier) * _FACTOR + _short(before))


def _label(words: np.ndarray) -> np.ndarray:
    """32 bits that tell the words after one pair of words apart."""
    return mix(words).astype(np.uint32)


def _triples(shards: int, frequent: Broadcast):
    """Every word after two others, in texts that are learned and in the others."""
    def deal(batches):
        for ids, learned, first, words in _blocks(batches):
            words = frequent.value.coded(words)
            one = _before(words, first)
            two = _before(one, first)
            # Equal contexts side by side pack well; equal words of a text that others part stay apart and are added up later.
            at, times = _distinct(np.argsort(one << np.uint64(42) | _low(two, 21) << np.uint64(21) | _low(words, 21), kind="stable"), words, one, two, ids, learned)
            for own in (True, False):
                k, n = at[learned[at] == own], times[learned[at] == own]
                if len(k):
                    short = _short if own else lambda x: x  # other texts may need the whole hashes for shorter n-grams
                    yield _rows(_deal(shards, own, _context(two[k], one[k]), docs=ids[k], earlier=_short(two[k]), before=short(one[k]), word=short(words[k]), times=n))
    return deal


def _pairs(shards: int, frequent: Broadcast):
    """Counts of every learned word after one other."""
    def deal(batches):
        for _, _, first, words in _blocks(batches, 2 * BLOCK):
            words = frequent.value.coded(words)
            one = _before(words, first)
            at, times = _distinct(np.argsort(one << np.uint64(40) | _low(words, 40)), words, one)
            yield _rows(_deal(shards, True, one[at], before=one[at], word=_short(words[at]), times=times))
    return deal


def _column(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, _TYPES[name]), *(_unpack(x, _TYPES[name]) for x in table.column(name).to_pylist())])


def _sums(docs: np.ndarray, values: np.ndarray) -> dict:
    found, at = np.unique(docs, return_inverse=True)
    return {"shard": -1, "learned": False, "docs": found, "score": np.bincount(at, weights=values, minlength=len(found))}


def _score_triples(shards: int):
    def score(table: pa.Table) -> pa.Table:
        mask = table.column("learned")
        own, other = table.filter(mask), table.filter(pa.compute.invert(mask))
        times = _column(own, "times")
        trie = Trie(_context(_column(own, "earlier"), _column(own, "before")), _label(_column(own, "word")), times)
        docs, word, one, again = (_column(other, name) for name in ("docs", "word", "before", "times"))
        seen, value = trie.score(_context(_column(other, "earlier"), one), _label(_short(word)))
        left = ~seen
        sums = _sums(np.concatenate((_column(own, "docs"), docs)), np.concatenate((trie.log_p[trie.at] * times, value * again)))
        return pa.Table.from_batches([_rows([sums, *_deal(shards, False, one[left], docs=docs[left], before=one[left], word=word[left], times=again[left])])])
    return score


def _score_pairs(table: pa.Table) -> pa.Table:
    mask = table.column("learned")
    own, other = table.filter(mask), table.filter(pa.compute.invert(mask))
    trie = Trie(*(_column(own, name) for name in ("before", "word", "times")))
    docs, word, times = (_column(other, name) for name in ("docs", "word", "times"))
    seen, value = trie.score(_column(other, "before"), _short(word))
    left = {"shard": -1, "learned": False, "docs": docs[~seen], "word": word[~seen], "times": times[~seen]}
    return pa.Table.from_batches([_rows([_sums(docs, value * times), left])])


def _values(docs, **columns) -> pa.RecordBatch:
    """Rows of ``_VALUES``; a missing word is null, other missing columns are 0."""
    kinds = {"word": pa.int64(), "asked": pa.int64(), "times": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), *(
        pa.array(columns[name]).cast(kind) if name in columns else pa.nulls(len(docs), kind) if name == "word" else pa.array(np.zeros(len(docs)), pa.float64()).cast(kind)
        for name, kind in kinds.items())], ["doc_id", *kinds])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every text under models learned from the rows where ``learn`` holds.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``. A
    text's tokens are its words, with A-Z in lower case, and an end mark; null counts as empty.
    ``base_score`` is its log10 probability under add-one word counts and ``score`` under the
    model of words in context, where unknown words have the share of tokens seen once (Good-Turing). If nothing is learned, no
    token is known. Rows with equal ids are scored together, as parts of one document; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    learned = texts.where("learn")
    vocabulary = reuse(learned.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).first()
    n, v = size["n"], size["v"]
    unknown = (size["once"] + 1) / (n + 2)
    shards = n // SHARD + 1
    # Words are ranked down to the lowest count that leaves at most FREQUENT of them; counts from 4096 on only in powers of two.
    level = F.when(F.col("n") < 4096, F.col("n")).otherwise(F.expr("shiftleft(1L, length(bin(n)) - 1)"))
    levels = vocabulary.groupBy(level.alias("least")).count().orderBy(F.desc("least")).collect()
    limit = min((row["least"] for row, many in zip(levels, np.cumsum([row["count"] for row in levels])) if many <= FREQUENT), default=n + 1)
    rows = vocabulary.where(F.col("n") >= limit).toPandas().sort_values(["n", "word"], ascending=[False, True])
    frequent = docs.sparkSession.sparkContext.broadcast(Words(rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)))

    def alone(batches):
        """A row with the sums over a text's frequent words, and one for each of its other words."""
        for ids, _, _, words in _blocks(batches):
            at, times = _distinct(np.argsort(words, kind="stable"), words, ids)
            ids, word = ids[at], frequent.value.coded(words[at])
            seen = frequent.value.count(word)
            near = seen > 0
            doc, of = np.unique(ids, return_inverse=True)
            total = lambda x: np.bincount(of[near], weights=x[near], minlength=len(doc))
            asked = total(times).astype(np.int64)
            yield _values(doc, asked=asked, known=asked, base=total(times * np.log10((seen + 1) / (n + v + 1))))
            yield _values(ids[~near], word=word[~near].view(np.int64), asked=times[~near])

    def flat(batches):
        """Sums of texts, and words left to be scored alone unless they are frequent."""
        for batch in batches:
            for row in batch.select(["docs", "word", "times", "score"]).to_pylist():
                doc, word, times, score = (_unpack(row[k], _TYPES[k]) for k in ("docs", "word", "times", "score"))
                if not len(word):
                    yield _values(doc, score=score)
                    continue
                seen = frequent.value.count(word)
                near = seen > 0
                yield _values(doc[near], score=times[near] * np.log10((1 - unknown) * seen[near] / max(n, 1)))
                yield _values(doc[~near], word=word[~near].view(np.int64), times=times[~near])

    with sparing(docs.sparkSession):
        triples = reuse(texts.mapInArrow(_triples(shards, frequent), _DEALT).groupBy("shard").applyInArrow(_score_triples(shards), _DEALT))
        pairs = reuse(learned.mapInArrow(_pairs(shards, frequent), _DEALT).union(triples.where("shard >= 0")).groupBy("shard").applyInArrow(_score_pairs, _DEALT))
    parts = texts.mapInArrow(alone, _VALUES).union(triples.where("shard < 0").union(pairs).mapInArrow(flat, _VALUES))
    # Sums have no word; a hash of their text, which is never that of a word, spreads them.
    parts = parts.withColumn("word", F.coalesce("word", F.expr("xxhash64(doc_id) & 9223372036854775807")))
    rare, found = F.col("word") < 0, F.col("n").isNotNull()
    return parts.join(vocabulary.where(F.col("n") < limit), "word", "left").select(
        "doc_id", "asked", F.when(rare, F.when(found, F.col("asked")).otherwise(0)).otherwise(F.col("known")).alias("known"),
        F.when(rare, F.col("asked") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(n + v + 1)))).otherwise(F.col("base")).alias("base"),
        F.when(rare, F.col("times") * F.when(found, F.log10(F.col("n") * ((1 - unknown) / max(n, 1)))).otherwise(math.log10(unknown)))
        .otherwise(F.col("score")).alias("score")).groupBy("doc_id").agg(
        F.sum("asked").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))
