import random
import re

import pytest

from marketframe.llm import near_duplicates as module
from marketframe.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """Component of every document, from all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    low = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return {i: (len(sets[i]), low[i]) for i in sets}


def corpus():
    """Made-up texts: copies, chains of small changes, short, blank and null ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    docs = [None, "", " \n\t ", "one", "ONE", "one two", "one  two", "One two three four", "x y z"]
    for size, copies, changes in ((60, 25, 1), (60, 25, 2), (200, 30, 6), (12, 20, 1), (3000, 4, 20)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(changes + 1)):
                text[rng.randrange(size)] = word()
            docs.append((" ".join(text)).upper() if rng.random() < 0.2 else "  ".join(text))
            if rng.random() < 0.3:
                base = text
    docs += [docs[20]] * 10 + [" ".join(word() for _ in range(50)) for _ in range(60)]
    rng.shuffle(docs)
    return list(enumerate(docs, 100))


@pytest.mark.parametrize("rows, size", [(10_000, 4_000_000), (20, 500)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, rows, size):
    monkeypatch.setattr(module, "BLOCK_ROWS", rows)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", size)
    docs = corpus()
    table = spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, component_id int, key string").repartition(4)
    got = near_duplicates(table).collect()
    assert len(got) == len(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(docs)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_repeated_rows_stay_and_empty_tables_work(spark):
    table = spark.createDataFrame([(4, "a b c d e f")] * 3 + [(2, "a b c d e f")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(table).collect()) == [(2, 2), (4, 2), (4, 2), (4, 2)]
    assert near_duplicates(table.limit(0)).collect() == []


def test_lower_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=50)
