import random
import re

from pyspark.sql import functions as F

from marketframe.llm.personal_data import KINDS, masked, with_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _right(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), i, k, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(PLAIN[k], text or "") if _right(k, m[0])]
    return [(k, s, e) for s, _, k, e in sorted(found)]


# Identifiers made up for the test.
ODD = [None, "", "@", "a@b", "a@b.c.d@e.f_g@h.i", "😀 x@y.zz, +1 (555) 010-9999.", "1.2.3.4.5.6.7.8.9", "300.1.1.1 1.1.1.1", "0001.0255.3.4",
       "4111 1111 1111 1111", "4111-1111-1111-1111-4111-1111", "4111 1111 1111 1111 and 4111111111111111", "++1 234 567 890", "+1.2.3.4.5.6.7.8.9",
       "a.b@c-d.e-f.", "x" * 3000 + "@y.z", "1 " * 3000, "mail  q@w.ee\n5500 0000 0000 0004"]


def test_fixed_patterns_equal_plain_search(spark):
    rng = random.Random(1)
    parts = ["a@b", ".c", "1.2", ".3", "4111", " 1111", "-1111", "+1", " ", "5", "(", ")", "é", "x", "@", "255", "_", "\n", "0000000"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    rows = with_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["seed"]] == plain_spans(row["text"]), row["text"]


def test_contexts_of_known_identifiers_find_unknown_ones(spark):
    # Made-up senders; the last one has an address that no fixed pattern describes.
    texts = [f"Some words, then write to user{i}@mail{i}.example now" for i in range(30)] + ["Please write to user77@intranet now", "room b2-40417 is free"]
    rows = {r["doc_id"]: r for r in with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(s["kind"], s["value"], s["seed"]) for s in rows[30]["spans"]] == [("email", "user77@intranet", False)]
    assert rows[31]["spans"] == []


def test_masking_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "é a@b.cc, 10.0.0.1!"), (1, "é a@b.cc, 10.0.0.1!"), (1, "other"), (2, None)], "doc_id long, text string")
    out = with_personal_data(docs).select("doc_id", masked(F.col("text"), F.col("spans")).alias("m")).collect()
    assert sorted((r["doc_id"], r["m"] or "") for r in out) == [(1, "other"), (1, "é [EMAIL], [IP]!"), (1, "é [EMAIL], [IP]!"), (2, "")]
    assert with_personal_data(docs.limit(0)).collect() == []
