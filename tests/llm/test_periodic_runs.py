import random

import numpy as np
import pytest

from marketframe.llm.periodic_runs import find_runs, with_runs
from marketframe.llm.suffix_tree import SuffixTree


def plain_runs(words, times, least):
    """All runs by comparing words at every distance; the smallest period finds a stretch first."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= 2 * q and not any(s <= start and start + length <= s + x and q % p == 0 for (s, x), p in found.items()):
                found[start, length] = q
            start = end + 1
    return sorted((s, x, q) for (s, x), q in found.items() if x >= max(least, times * q))


@pytest.mark.parametrize("times, least", [(4, 6), (2, 2), (3, 5), (2, 7)])
def test_runs_equal_plain_comparison(times, least):
    chance = random.Random(times * 10 + least)
    for _ in range(300):
        words = []
        while len(words) < chance.randrange(60):
            words += [chance.randrange(chance.choice([1, 2, 4, 30])) for _ in range(chance.randrange(1, 9))] * chance.choice([1, 1, 2, 4, 5])
        assert [tuple(r) for r in find_runs(words, times, least).tolist()] == plain_runs(words, times, least)


def test_common_prefixes_and_order_of_suffixes():
    words = [random.Random(5).randrange(3) for _ in range(80)]
    tree, n = SuffixTree(words), len(words)
    assert sorted(range(n + 1), key=lambda i: words[i:]) == sorted(range(n + 1), key=lambda i: tree.rank[i])
    pairs = [(a, b) for a in range(n + 1) for b in range(n + 1) if a != b]
    shared = [next((k for k in range(n) if words[a + k:a + k + 1] != words[b + k:b + k + 1] or max(a, b) + k >= n), n) for a, b in pairs]
    assert tree.common_prefix(*np.array(pairs).T).tolist() == shared


def test_texts_of_a_table(spark):
    # Made up for the test: loops, odd spaces, letters outside ASCII, null, empty and long texts, repeated rows, and a column name that is also an output.
    loop = "so é  is\tit\n" * 4
    texts = ["one " + loop + "end", None, "", " \n", "a b c", "x " * 30_000, "x " * 30_000, "A a A a A a a"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, body string, runs string")
    rows = {r["id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in with_runs(docs, "body").collect()}
    assert rows == {0: ([(1, 12, 3)], "one so é is it end"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a b c"),
                    5: ([(0, 30_000, 1)], "x"), 6: ([(0, 30_000, 1)], "x"), 7: ([], "A a A a A a a")}
    assert with_runs(docs.limit(0), "body").collect() == []
