"""Near-duplicate vectors by small-world graphs, one per shard.

Equal vectors are represented once. The vectors of a label are dealt into shards
of bounded size, each with a graph of its own, and every vector queries every
shard of its label. Beams are widened until a query's results reach below the
threshold, and again until a brute-force audit of each shard finds nothing missed. Links
are decided by the cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.graph import components
from marketframe.llm.small_world import SmallWorld
from marketframe.session import reuse

SHARD = 16_384
AUDIT = 128
WIDE = 512
MARGIN = 1e-5


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _graph(group: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's vectors, their ids and numbers of copies, and their graph."""
    group = group.sort_values("order")
    unit = _unit(group["embedding"])
    return pd.DataFrame({"label": group["label"].iloc[:1].to_numpy(), "dims": [unit.shape[1]], "shard": group["shard"].iloc[:1].to_numpy(),
                         "ids": [group["vec_id"].to_numpy(np.int64).tobytes()], "copies": [group["copies"].to_numpy(np.int64).tobytes()],
                         "vectors": [unit.tobytes()], "graph": [SmallWorld(unit).to_bytes()]})


def _links(graph: SmallWorld, unit: np.ndarray, to_unit: np.ndarray, threshold: float, beam: int):
    """Yields pairs of query and node with at least the cosine, in parts of bounded size.

    A query whose whole beam qualifies gets a wider one. A beam wider than ``WIDE`` takes in the whole shard.
    """
    rest, n = np.arange(len(unit)), len(to_unit)
    while len(rest):
        beam, wider = beam if beam <= WIDE else n, [rest[:0]]
        step = max(16, min(512, 4_000_000 // max(n, 8 * beam)))
        for at in range(0, len(rest), step):
            part = rest[at:at + step]
            if beam >= n:
                row, node = np.nonzero(unit[part] @ to_unit.T >= threshold)
                yield part[row], node
                continue
            ids, near = graph.nearest(unit[part].astype(np.float32), beam)
            full = near[:, -1] >= threshold - MARGIN
            wider.append(part[full])
            row, column = np.nonzero((near >= threshold - MARGIN) & ~full[:, None])
            query, node = part[row], ids[row, column]
            fits = np.einsum("ij,ij->i", unit[query], to_unit[node]) >= threshold
            yield query[fits], node[fits]
        rest, beam = np.concatenate(wider), 4 * beam


def _moved(unit: np.ndarray, threshold: float) -> np.ndarray:
    """Up to ``AUDIT`` of the vectors, each turned in a random direction until its cosine to where it was is just above the threshold."""
    own = unit[np.unique(np.linspace(0, len(unit) - 1, AUDIT).astype(int))]
    aside = np.random.default_rng(len(unit)).normal(size=own.shape)
    aside -= np.einsum("ij,ij->i", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = threshold + (1 - threshold) / 50
    moved = cosine * own + np.sqrt(1 - cosine ** 2) * aside
    return moved / np.linalg.norm(moved, axis=1, keepdims=True)


def _audited_beam(graph: SmallWorld, unit: np.ndarray, to_unit: np.ndarray, threshold: float) -> int:
    """The first beam that misses no link of the audit's queries compared with the whole shard.

    Vectors of another shard may have no link at all, and those of the same one find themselves, which
    proves little. So half the queries are nodes moved as far as a link reaches.
    """
    some = np.concatenate((unit[np.unique(np.linspace(0, len(unit) - 1, AUDIT).astype(int))], _moved(to_unit, threshold)))
    expected, beam = some @ to_unit.T >= threshold, 32
    while beam <= WIDE:
        found = np.zeros_like(expected)
        for query, node in _links(graph, some, to_unit, threshold, beam):
            found[query, node] = True
        if found[expected].all():
            break
        beam *= 4
    return beam


def _join(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``low``, the smallest place joined with each place, after joining a with b."""
    while True:
        x, y = low[a], low[b]
        apart = x != y
        if not apart.any():
            return low
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while ((lower := low[low]) != low).any():
            low = lower


def _linked(threshold: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        """Links of one shard of vectors into another: how many each vector has, and a label for what they join."""
        row = group.iloc[0]
        ids, to_ids, copies = (np.frombuffer(row[c], np.int64) for c in ("ids", "to_ids", "to_copies"))
        unit, to_unit = (np.frombuffer(row[c]).reshape(len(i), -1) for c, i in (("vectors", ids), ("to_vectors", to_ids)))
        graph = SmallWorld.from_bytes(row["graph"], to_unit)
        every, place = np.unique(np.concatenate((ids, to_ids)), return_inverse=True)
        own, other = place[:len(ids)], place[len(ids):]
        low, total = np.arange(len(every)), np.zeros(len(ids))
        for a, b in _links(graph, unit, to_unit, threshold, _audited_beam(graph, unit, to_unit, threshold)):
            different = ids[a] != to_ids[b]
            a, b = a[different], b[different]
            total += np.bincount(a, weights=copies[b], minlength=len(ids))
            low = _join(low, own[a], other[b])
        out = pd.DataFrame({"vec_id": every, "links": 0, "joined": every[low]})
        out.loc[own, "links"] = total.astype(np.int64)
        return out[(out["links"] > 0) | (out["joined"] != out["vec_id"])]

    return link


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                         threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per vector.

    Vectors with equal labels are linked if their cosine is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable and ``kept`` marks it. A vector
    that is null, empty, zero or has null or non-finite components links with nothing, nor
    does one without a label; only vectors of equal length are compared. Ids must be unique.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"),
                          F.col(label_col).cast("string").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    alike = ["label", "embedding"]
    firsts = reuse(usable.groupBy(*alike).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    keys = ["label", "dims"]
    single = firsts.withColumn("dims", F.size("embedding")).withColumnRenamed("first_id", "vec_id")
    shards = single.groupBy(*keys).agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = single.join(shards, keys).withColumn("order", F.xxhash64("vec_id")).withColumn("shard", F.expr("pmod(order, shards)"))
    graphs = reuse(dealt.groupBy(*keys, "shard").applyInPandas(
        _graph, "label string, dims int, shard long, ids binary, copies binary, vectors binary, graph binary"))
    to = graphs.select(*keys, F.col("shard").alias("to_shard"), *(F.col(c).alias(f"to_{c}") for c in ("ids", "copies", "vectors")), "graph")
    pairs = graphs.select(*keys, "shard").join(to.select(*keys, "to_shard"), keys)
    sides = pairs.join(graphs.drop("graph", "copies"), [*keys, "shard"]).join(to, [*keys, "to_shard"])
    found = reuse(sides.groupBy(*keys, "shard", "to_shard").applyInPandas(
        _linked(threshold), "vec_id long, links long, joined long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first_id")
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b"))).withColumnRenamed("id", "first_id")
    groups = firsts.join(links, "first_id", "left").join(joined, "first_id", "left").select(
        *alike, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    return (rows.join(groups, alike, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
