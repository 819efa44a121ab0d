import hashlib

import pytest
from pyspark.sql import functions as F

from marketframe.llm.merkle import digest_of, folded, proof_digest, with_proofs


def joined(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(digests, width):
    """The root, and for each leaf the siblings before and after on each level."""
    ways, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + width] for i in range(0, len(nodes), width)]
        for run in runs:
            for place, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways[leaf].append(([d for d, _ in run[:place]], [d for d, _ in run[place + 1:]]))
        nodes = [(joined(*(d for d, _ in run)), sum((x for _, x in run), [])) for run in runs]
    return nodes[0][0], ways


@pytest.mark.parametrize("width, sizes", [(3, {None: 1, "": 4, "b": 30, "a": 1, "é": 9, "-": 2}), (2, {"only": 7}), (3, {"one": 1}), (3, {None: 1, "x": 1, "y": 1, "z": 1})])
def test_proofs_equal_a_plain_tree(spark, width, sizes):
    rows = [(g, i * 7 % 31, joined(str(g), str(i)), "old") for g, n in sizes.items() for i in range(n)]
    found = with_proofs(spark.createDataFrame(rows, "g string, i int, leaf string, proof string"), "g", ["i"], width=width)
    found = found.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).withColumn("digest", proof_digest(F.col("proof")))
    got = {r["leaf"]: r for r in found.collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])] for g in groups}
    trees = {g: plain_tree(leaves[g], width) for g in groups}
    root, over = plain_tree([trees[g][0] for g in groups], width)
    assert len(got) == len(rows)
    for place, g in enumerate(groups):
        for leaf, way in zip(leaves[g], trees[g][1]):
            row, way = got[leaf], way + over[place]
            assert [([x.hex() for x in s["before"]], [x.hex() for x in s["after"]]) for s in row["proof"]] == way
            assert (row["subroot"], row["root"], row["folded"]) == (trees[g][0], root, root)
            assert row["digest"] == joined(*(d for step in way for side in step for d in side))


def test_repeated_rows_nulls_and_changes(spark):
    rows = spark.createDataFrame([("s", 1, "x"), ("s", 1, "x"), ("s", None, None), ("s", 2, ""), (None, 2, "1:é")], "source string, id int, text string")
    leaves = rows.withColumn("leaf", digest_of(F.col("id"), F.col("text")))
    assert {r["leaf"] for r in leaves.collect()} == {joined("1:1", "1:x"), joined("-", "-"), joined("1:2", "0:"), joined("1:2", "4:1:é")}
    proven = with_proofs(leaves, "source", ["id"])
    assert proven.count() == 5 and proven.select("root").distinct().count() == 1
    changed = digest_of(F.col("id"), F.concat("text", F.lit("!")))
    assert {r["text"]: r["same"] for r in proven.select("text", (folded(changed, F.col("proof")) == F.col("root")).alias("same")).collect()} == {
        "x": False, None: True, "": False, "1:é": False}
    assert with_proofs(leaves.limit(0), "source", ["id"]).collect() == []
