import random

from marketframe.llm.decontamination import find_passages


def _words(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(n))


def _edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "#", text[at] + "#"]) + text[at + 1:]
    return text


def test_finds_edited_passages_at_their_places(spark):
    rng = random.Random(6)
    items = [(i, _words(rng, rng.randrange(15, 60))) for i in range(40)]
    docs, expected = [], {}
    for doc in range(200):
        before, after = _words(rng, rng.randrange(200)), _words(rng, rng.randrange(50))
        if doc % 2:
            item, passage = rng.choice(items)
            edited = _edited(rng, passage, rng.randrange(int(0.06 * len(passage)) // 2 + 1))
            expected[doc] = (item, len(before) + 1, len(before) + 1 + len(edited))
            before = f"{before}\n{edited.upper() if doc % 3 else edited}"
        docs.append((doc, f"{before} {after}", 1))
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == {d: i for d, (i, _, _) in expected.items()}
    assert all(abs(r["start"] - expected[r["doc_id"]][1]) <= 12 and abs(r["end"] - expected[r["doc_id"]][2]) <= 12 for r in found)


def test_several_passes_and_odd_rows(spark):
    rng = random.Random(7)
    items = [(1, _words(rng, 30)), (2, _words(rng, 30)), (3, None), (4, ""), (5, "short"), (2, None)]
    docs = [(1, f"{items[0][1]} x {items[1][1]} y {items[0][1]}"), (2, None), (3, ""), (4, "short"), (5, _words(rng, 300_000) + items[1][1]), (6, items[0][1]), (6, items[0][1])]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    pairs = lambda **more: sorted((r["doc_id"], r["item_id"]) for r in find_passages(docs, items, **more).collect())
    assert pairs() == pairs(chars_per_pass=10) == [(1, 1), (1, 1), (1, 2), (5, 2), (6, 1), (6, 1)]
    assert find_passages(docs.limit(0), items).collect() == find_passages(docs, items.limit(0)).collect() == []
