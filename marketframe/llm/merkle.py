"""Merkle trees over the rows of a dataset, with a proof for every row.

Rows of a group, in order, are the leaves of a tree; the roots of all groups are the leaves of one more tree. Each
run of neighbouring nodes has one parent, whose digest is that of the run's digests joined as hexadecimal text.

Proofs come from pointer jumping. Each run knows the run that holds its parent, and a segment of the way up to there.
Joining runs with the runs they point at appends the segments and doubles the distance, until all ways end at the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import reuse

PROOF = "array<struct<before: array<binary>, after: array<binary>>>"
# The key of the tree over all groups; those of the groups start with "-" for null and "=" for others, so they sort like the groups.
_TOP = ""


def digest_of(*values: Column) -> Column:
    """SHA-256 of values, each as its length in bytes and its text, so that no two rows read alike; null is ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _joined(run: Column) -> Column:
    return F.array_join(F.transform(run, lambda d: F.lower(F.hex(d))), "")


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``number``, the place from 0 on of each row in its group by ``order``, and ``size``, the group's row count.

    Rows are sorted over all tasks by ranges. Only counts per group and task are summed up, so a group may be of any size.
    """
    spread = rows.repartitionByRange(*map(F.asc, group + order)).sortWithinPartitions(*group, *order)
    placed = reuse(spread.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)))
    parts = placed.groupBy(*group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    parts = parts.select(*(F.col(c).alias(f"_{c}") for c in group), F.col("_part").alias("_p"),
                         (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group] + [F.col("_part") == F.col("_p")]
    return placed.join(parts, reduce(Column.__and__, same)).withColumn("number", F.col("_at") + F.col("_shift")) \
        .drop("_at", "_part", "_p", "_shift", *(f"_{c}" for c in group))


def _parents(nodes: DataFrame, width: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Runs of each level, and the last node of each tree by level, from leaves ``(tree, number, size, digest)``."""
    runs, last = [], []
    while True:
        last.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(runs)).alias("height")))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return runs, last
        member = F.struct((F.col("number") % width).alias("place"), "digest")
        run = reuse(nodes.groupBy("tree", F.floor(F.col("number") / width).alias("number")).agg(
            F.transform(F.array_sort(F.collect_list(member)), lambda m: m["digest"]).alias("run"),
            F.ceil(F.first("size") / width).alias("size")))
        nodes = run.select("tree", "number", "size", F.unhex(F.sha2(_joined(F.col("run")), 256)).alias("digest"))
        runs.append(run.withColumn("level", F.lit(len(runs))))


def _key(tree: Column, level: Column, number: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), number.cast("long").alias("number"))


def _ways_up(runs: DataFrame, rounds: int) -> DataFrame:
    """``(key, way, subroot)`` from every lowest run up to the root, from ``runs(key, to, way, subroot)``.

    A round with runs ``distance`` levels up needs only the lowest runs and those that later rounds point at.
    """
    for distance in (1 << i for i in range(rounds)):
        ahead = runs.where((F.col("key.level") >= distance) | (F.col("key.tree") == _TOP)).select(
            F.col("key").alias("at"), F.col("to").alias("next"), F.col("way").alias("rest"), F.col("subroot").alias("above"))
        needed = (F.col("key.level") == 0) | (F.col("key.level") >= 2 * distance) | (F.col("key.tree") == _TOP)
        runs = reuse(runs.where(needed).join(ahead, F.col("to") == F.col("at"), "left").select(
            "key", F.coalesce("next", "to").alias("to"), F.when(F.col("at").isNull(), F.col("way")).otherwise(F.concat("way", "rest")).alias("way"),
            F.coalesce("subroot", "above").alias("subroot")))
    return runs.select("key", "way", "subroot")


def _proof(place: Column, way: Column) -> Column:
    """Siblings before and after each node on the way up; a run without members only hands on its place."""
    at = lambda i: F.when(i == 0, place).otherwise(F.get(way, i - 1)["place"]).cast("int")
    steps = F.transform(way, lambda step, i: F.struct(F.slice(step["run"], 1, at(i)).alias("before"),
                                                      F.slice(step["run"], at(i) + 2, F.size(step["run"])).alias("after"), F.size(step["run"]).alias("n")))
    return F.transform(F.filter(steps, lambda s: s["n"] > 0), lambda s: F.struct(s["before"], s["after"]))


def with_proofs(leaves: DataFrame, group_col: str, order: list[str], digest_col: str = "leaf", width: int = 3) -> DataFrame:
    """Adds ``proof``, ``subroot`` (of the row's group) and ``root`` to rows with a digest in hexadecimal text.

    Groups follow each other by the bytes of ``group_col``, null first; rows of a group follow ``order``, then their
    digest. ``proof`` lists from the leaf up the siblings before and after each node. Rows with equal order and digest
    are leaves of their own. A group of one row has that leaf as its root. An empty table gives no rows. Columns named
    ``proof``, ``subroot`` or ``root`` are replaced.
    """
    leaves = leaves.drop("proof", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    rows = numbered(leaves.withColumn("_tree", tree), ["_tree"], [*order, digest_col])
    low, last = _parents(rows.select(F.col("_tree").alias("tree"), "number", "size", F.unhex(digest_col).alias("digest")), width)
    groups = numbered(reduce(DataFrame.union, last), [], ["tree"])
    high, last = _parents(groups.select(F.lit(_TOP).alias("tree"), "number", "size", "digest"), width)
    root = reduce(DataFrame.union, last).first()

    # Each run points at the run of its parent. The last one of a group points into the tree over all groups, and that of the root nowhere.
    up = lambda tree: _key(tree, F.col("level") + 1, F.floor(F.col("number") / width))
    nowhere = lambda tree: _key(tree, F.lit(-1), F.col("number"))
    top = F.lit(_TOP)
    step = lambda run, place: F.array(F.struct(run.alias("run"), place.cast("int").alias("place")))
    none = F.lit(None).cast("binary").alias("subroot")
    within = [r.where("size > 1").select(_key(F.col("tree"), F.col("level"), F.col("number")).alias("key"), up(F.col("tree")).alias("to"),
                                         step(F.col("run"), F.col("number") % width).alias("way"), none) for r in low]
    tops = reduce(DataFrame.union, [r.where("size = 1").select("tree", "level", "run") for r in low]) if low else None
    single = groups.where("height = 0").select("tree", F.lit(0).alias("level"), F.array().cast("array<binary>").alias("run"))
    tops = (tops.union(single) if tops else single).join(groups.drop("height"), "tree")
    into = F.when(F.col("size") > 1, _key(top, F.lit(0), F.floor(F.col("number") / width))).otherwise(nowhere(F.col("tree")))
    within.append(tops.select(_key(F.col("tree"), F.col("level"), F.lit(0)).alias("key"), into.alias("to"),
                              step(F.col("run"), F.col("number") % width).alias("way"), F.col("digest").alias("subroot")))
    over = [r.select(_key(top, F.col("level"), F.col("number")).alias("key"), F.when(F.col("size") > 1, up(top)).otherwise(nowhere(top)).alias("to"),
                     step(F.col("run"), F.col("number") % width).alias("way"), none) for r in high]
    ways = _ways_up(reduce(DataFrame.union, within + over), (len(low) + len(high)).bit_length())

    found = rows.withColumn("_key", _key(F.col("_tree"), F.lit(0), F.floor(F.col("number") / width))).join(ways, F.col("_key") == F.col("key"))
    return found.select(*leaves.columns, _proof(F.col("number") % width, F.col("way")).alias("proof"), F.lower(F.hex("subroot")).alias("subroot"),
                        F.lit(root and root["digest"].hex()).alias("root"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(_joined(s["before"]), digest, _joined(s["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_joined(s["before"]), _joined(s["after"]))), ""), 256)
