import numpy as np
import pytest

from marketframe.llm import embedding_duplicates as module
from marketframe.llm.embedding_duplicates import embedding_duplicates


def _vectors():
    """Made-up vectors: loose ones, tight groups, chains, copies and unusable ones."""
    rng = np.random.default_rng(4)
    rows = []
    for group in range(60):
        centre = rng.normal(size=24)
        for _ in range(int(rng.integers(1, 14))):
            rows.append((centre + rng.normal(size=24) * rng.choice([0.05, 0.12, 0.3]), int(group % 3)))
    rows += [rows[0]] * 5 + [(rows[1][0] * 7, rows[1][1]), (rows[1][0], None), (np.zeros(24), 0)]
    rows = [(v.tolist(), label) for v, label in rows]
    bad = rows[2][0][:]
    return rows + [(None, 0), ([], 0), ([float("nan"), *bad[1:]], 0), ([None, *bad[1:]], 0), ([float("inf"), *bad[1:]], 0)]


def brute_force(rows, usable):
    unit = {i: np.array(rows[i][0]) / np.linalg.norm(rows[i][0]) for i in usable}
    links = {i: [j for j in usable if j != i and rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= 0.98] for i in usable}
    out = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        out[i] = (len(links.get(i, [])), min(seen))
    return out


@pytest.mark.parametrize("shard", [16_384, 40])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    rows = _vectors()
    usable = [i for i in range(len(rows) - 6) if rows[i][1] is not None]
    table = spark.createDataFrame([(i, v, label, 1) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int, links int")
    got = embedding_duplicates(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == brute_force(rows, usable)
    assert len(got) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_audit_widens_the_beam_of_a_weak_graph_without_links_to_the_queries():
    class Weak:
        """Finds what is near only with a beam of 128 or more."""

        def nearest(self, queries, beam):
            near = queries @ nodes.T
            ids = np.argsort(-near, axis=1)
            ids = ids[:, :beam] if beam >= 128 else ids[:, -beam:]
            return ids, np.take_along_axis(near, ids, 1)

    rng = np.random.default_rng(5)
    nodes, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 600, 24)))
    assert (queries @ nodes.T).max() < 0.98
    assert module._audited_beam(Weak(), queries, nodes, 0.98) == 128


def test_empty_table(spark):
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
