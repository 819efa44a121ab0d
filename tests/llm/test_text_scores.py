import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import text_scores as module
from marketframe.llm.ngram_trie import Trie
from marketframe.llm.text_scores import score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def _docs():
    """Made-up texts with frequent, rare and unseen words, and odd rows."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(500)]
    texts = [" ".join(vocabulary[min(int(rng.expovariate(0.02)), 499)] for _ in range(rng.randrange(80))) for _ in range(300)]
    return list(enumerate(texts + [None, "", " \t", "ONLY Here\x0bzz", "a " * 50_000, "x y"]))


def test_base_score_equals_plain_counts(spark, monkeypatch):
    docs = _docs()
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, word int")
    seen = Counter(t for i, text in docs if i % 7 != 2 for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    for frequent in (1_000_000, 100):
        monkeypatch.setattr(module, "FREQUENT", frequent)
        rows = {r["doc_id"]: r for r in score_texts(table, F.col("doc_id") % 7 != 2).collect()}
        assert len(rows) == len(docs)
        for i, text in docs:
            found, row = tokens(text), rows[i]
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(found), sum(seen[t] > 0 for t in found), n)
            assert math.isclose(row["base_score"], sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in found), rel_tol=1e-9)
            assert row["score"] < 0


def test_held_out_text_is_likelier_than_under_plain_counts(spark):
    # Made-up words of few syllables: most new ones are spelled like known ones.
    rng = random.Random(10)
    word = lambda: "".join(rng.choices(["the", "an", "ti", "on", "re", "lo", "ma", "ish"], k=rng.randrange(1, 6)))
    table = spark.createDataFrame([(i, " ".join(word() for _ in range(40))) for i in range(400)], "doc_id long, text string")
    row = score_texts(table, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2").agg(F.sum("score").alias("own"), F.sum("base_score").alias("base")).first()
    assert row["own"] > row["base"]


def test_nothing_learned_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    row, = score_texts(table, F.lit(False)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (6, 0, 0)
    assert score_texts(table.limit(0), F.lit(True)).collect() == []


def _plain_score(docs, learned, text):
    """The model of words in context, from plain counts."""
    grams = {k: Counter() for k in (1, 2, 3)}
    after = {2: {}, 3: {}}
    padded = lambda t: ["<", "<", *tokens(t)]
    for i, t in docs:
        words = padded(t)
        for at in range(2, len(words)) if learned(i) else ():
            for k in grams:
                grams[k][tuple(words[at - k + 1:at + 1])] += 1
    for k in after:
        for gram, n in grams[k].items():
            after[k].setdefault(gram[:-1], []).append(n)
    n = grams[1].total()
    unknown = (sum(x == 1 for x in grams[1].values()) + 1) / (n + 2)

    def p(gram):
        if len(gram) == 1:
            return (1 - unknown) * grams[1][gram] / n if gram in grams[1] else unknown
        seen = after[len(gram)].get(gram[:-1])
        if not seen:
            return p(gram[1:])
        return (grams[len(gram)][gram] or len(seen) * p(gram[1:])) / (sum(seen) + len(seen))

    words = padded(text)
    return sum(math.log10(p(tuple(words[at - 2:at + 1]))) for at in range(2, len(words)))


def test_score_equals_plain_trigram_model_over_any_shards(spark, monkeypatch):
    docs = [(i, t) for i, t in _docs() if i % 4 == 2 or i > 290]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for shard, frequent in ((3_000_000, 1_000_000), (10_000, 100)):
        monkeypatch.setattr(module, "SHARD", shard)
        monkeypatch.setattr(module, "FREQUENT", frequent)
        rows = {r["doc_id"]: r["score"] for r in score_texts(table, F.col("doc_id") % 7 != 2).collect()}
        for i, text in docs[::9] + docs[-8:]:
            assert math.isclose(rows[i], _plain_score(docs, lambda d: d % 7 != 2, text), rel_tol=1e-9)


def test_shuffled_words_are_less_likely(spark):
    # Made-up sentences; the last text has the words of the one before it in another order.
    rng = random.Random(3)
    parts = ["the old man", "a small boat", "sailed over", "the calm sea", "before dawn", "with his dog"]
    texts = [" ".join(rng.choices(parts, k=12)) for _ in range(200)]
    texts.append(" ".join(rng.sample(texts[-1].split(), len(texts[-1].split()))))
    rows = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") < 199).collect()}
    assert math.isclose(rows[199]["base_score"], rows[200]["base_score"])
    assert rows[200]["score"] < rows[199]["score"] - 5


def test_trie_finds_every_gram_and_sums_to_one():
    rng = np.random.default_rng(1)
    context, word = rng.integers(0, 300, 4000).astype(np.uint64), rng.integers(0, 40, 4000).astype(np.uint64)
    trie = Trie(context, word, np.ones(4000))
    seen, value = trie.score(context, word)
    assert seen.all() and np.array_equal(value, trie.log_p[trie.at])
    assert not trie.score(context, word + np.uint64(40))[0].any()
    for c in np.unique(context):
        seen, value = trie.score(np.full(41, c), np.arange(41, dtype=np.uint64))
        assert math.isclose((10 ** value[seen]).sum() + 10 ** value[40], 1)
    assert [x.tolist() for x in trie.score(np.array([999], np.uint64), word[:1])] == [[False], [0.0]]


def test_frequent_words_are_found_among_words_with_close_hashes():
    top, rng = 1 << 63, np.random.default_rng(2)
    words = np.unique(np.concatenate([rng.integers(0, top, 3000), np.arange(50), top - 1 - np.arange(50)]).astype(np.uint64) | module.HASH)
    known = rng.permutation(words)[:2000]
    for frequent in (known, known[:0]):
        ranks = {w: i for i, w in enumerate(frequent.tolist(), 1)}
        assert module.Words(frequent, np.ones(len(frequent), np.int64)).coded(words).tolist() == [ranks.get(w, w) for w in words.tolist()]


def test_packed_rows_are_handed_out_few_at_once(spark, monkeypatch):
    plain = module._triples

    def watched(*args):
        deal = plain(*args)

        def few(batches):
            for batch in batches:
                assert len(batch) <= 64
                yield batch
        return lambda batches: deal(few(batches))

    monkeypatch.setattr(module, "_triples", watched)
    docs = spark.range(0, 200, 1, 1).selectExpr("id as doc_id", "concat('word ', id % 7) as text")
    assert score_texts(docs, F.col("doc_id") % 2 == 0).count() == 200
