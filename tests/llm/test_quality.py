import math
import pickle
import random
from collections import Counter

import pyarrow as pa
import pytest

from corpus_pipeline import keep_good_text
from marketframe.llm import quality
from marketframe.llm.quality import judge_quality

WORDS = "the market rose again after a quiet morning and traders said that prices may hold until new figures come out".split()


def _rows():
    """Made-up texts: ordinary sentences, and letters at random."""
    rng = random.Random(2)
    good = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(30, 90))) + ".", "en") for i in range(300)]
    noise = [(i, "".join(rng.choices("qxzjkvwpbyg#@&*7", k=300)), "en") for i in range(300, 330)]
    return good + noise + [(400, None, "en"), (401, "", None), (402, " ".join(WORDS * 3), None), (403, " ".join(WORDS * 30_000), "xx")]


def test_keeps_ordinary_text_and_drops_noise(spark):
    docs = spark.createDataFrame([(*r, 0.5) for r in _rows()], "doc_id long, text string, lang string, threshold double")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200)] + [(300, 0), (None, 1), (5, 1)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    assert len(rows) == len(_rows())
    assert sum(rows[i]["kept"] for i in range(200, 300)) >= 97
    assert not any(rows[i]["kept"] for i in range(300, 330))
    assert (rows[400]["perplexity"], rows[400]["kept"], rows[401]["kept"]) == (None, False, False)
    assert rows[402]["kept"] and rows[403]["kept"]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc", "en"), (1, "abc", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted((r["doc_id"], r["kept"]) for r in judge_quality(docs, labels).collect()) == [(1, True), (1, True), (2, False)]
    assert judge_quality(docs.limit(0), labels).collect() == []


def test_tells_words_apart_whose_letters_look_alike(spark):
    """Made-up texts in capitals: known words, and letters at random in words of the same length."""
    rng = random.Random(3)
    good = [(i, " ".join(rng.choices(WORDS, k=60)).upper(), "en") for i in range(200)]
    noise = [(i, " ".join("".join(rng.choices("QXZJKVWPBYG", k=len(w))) for w in rng.choices(WORDS, k=60)), "en") for i in range(200, 220)]
    docs = spark.createDataFrame(good + noise, "doc_id long, text string, lang string")
    rows = judge_quality(docs, spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")).collect()
    assert not any(r["kept"] for r in rows if r["doc_id"] >= 200)
    assert sum(r["kept"] for r in rows if r["doc_id"] < 200) >= 190


def _plain_bits(learned, text):
    """Bits of a text under a Kneser-Ney model of word pairs, from dictionaries."""
    pairs = lambda t: list(zip(["", *t.split()], [*t.split(), ""]))
    counts = Counter(p for t in learned for p in pairs(t))
    behind = Counter(w for _, w in counts)

    def discount(values):
        n = [max(1, sum(v == i for v in values)) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        return lambda c: min(max(min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3) + 1] / n[min(c, 3)], 0.1), min(c, 3)) if c else 0

    one, two = discount(behind.values()), discount(counts.values())
    bits = 0
    for before, word in pairs(text):
        p = (behind[word] - one(behind[word]) + sum(map(one, behind.values())) / quality.WORDS) / len(counts)
        after = [n for (b, _), n in counts.items() if b == before]
        if after:
            p = (counts[before, word] - two(counts[before, word]) + sum(map(two, after)) * p) / sum(after)
        bits -= math.log2(p)
    return bits


@pytest.mark.parametrize("frequent", [0, 20, 1 << 20])
def test_bits_equal_those_of_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    rng = random.Random(4)
    learned = [" ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=12)) for _ in range(30)]
    texts = learned[:3] + ["the the market", "unheard words and the market", "", " ".join(reversed(WORDS))]
    model = quality.train(spark.createDataFrame([(t,) for t in learned], "text string"))
    rows = quality.text_bits(spark.createDataFrame([((i,), t) for i, t in enumerate(texts)], "doc struct<id: int>, text string"), *model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["bits"] == pytest.approx(_plain_bits(learned, texts[r["doc"]["id"]]), rel=1e-4)


def test_corpus_keeps_words_like_those_of_trusted_texts(spark, tmp_path):
    """Made-up texts in capitals, and one with letters at random in words of the same length."""
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS, k=60)).upper(), "en") for i in range(100)]
    rows.append((100, " ".join("".join(rng.choices("QXZJKVWPBYG", k=len(w))) for w in WORDS * 3), "en"))
    spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in keep_good_text(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), str(tmp_path)).collect()}
    assert len(kept) >= 90 and 100 not in kept


def test_model_is_passed_on_packed(spark):
    *_, model = quality.train(spark.createDataFrame([(" ".join(WORDS),)], "text string"))
    assert len(pickle.dumps(model)) < 1_000_000
    assert len(model.alone) == len(model.rest) == quality.WORDS and len(model.held[0]) == len(WORDS) + 1


def test_blocks_run_over_batches():
    batches = [pa.RecordBatch.from_pydict({"text": [text, None]}) for text in ("one two", "three")]
    (rows, sizes, pairs), = quality._blocks(batches)
    assert rows["text"].to_pylist() == ["one two", None, "three", None] and sizes.tolist() == [3, 0, 2, 0] and len(pairs) == 5
