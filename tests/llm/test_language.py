import random

from pyspark.sql import functions as F

from marketframe.llm.language import language_dictionaries, predict_language


def _table(spark):
    """Texts in three made-up languages, each with its own syllables."""
    rng = random.Random(8)
    sounds = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ein", "der", "ich"], "cc": ["que", "eau", "ion", "les", "oir"]}
    rows = []
    for i in range(600):
        lang = rng.choice(list(sounds))
        words = ["".join(rng.choices(sounds[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(8, 80))]
        rows.append((i, " ".join(words).capitalize(), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = _table(spark)
    known = language_dictionaries(docs.where("doc_id % 5 <> 0"))
    assert sorted(known) == ["aa", "bb", "cc"]
    rows = docs.where("doc_id % 5 = 0").select("lang", predict_language(F.col("text"), known).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["p"]["score"] <= 1 for r in rows)


def test_odd_texts_and_empty_tables(spark):
    known = language_dictionaries(_table(spark))
    texts = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("KALO mitu",), ("ungeinder " * 40_000,)], "text string").coalesce(1)
    got = [r[0]["lang_pred"] for r in texts.select(predict_language(F.col("text"), known)).collect()]
    assert got == ["und", "und", "und", "aa", "bb"]
    nothing = language_dictionaries(spark.createDataFrame([(None, "aa"), ("", "aa"), ("abc", None)], "text string, lang string"))
    assert nothing == {}
    assert {r[0]["lang_pred"] for r in texts.select(predict_language(F.col("text"), nothing)).collect()} == {"und"}
    assert texts.limit(0).select(predict_language(F.col("text"), known)).collect() == []
