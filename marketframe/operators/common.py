"""Generic table steps shared by the jobs: lineage, keyed de-duplication,
batch merges and target-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values stamped on rows that lack them: symbol, market, timeframe and run.
LINEAGE_DEFAULTS = {"symbol": "UNKNOWN", "market": "spot", "timeframe": "UNKNOWN", "run_id": "manual"}


def with_lineage(df: DataFrame, **values) -> DataFrame:
    """Stamp key, run and version columns: given values win, existing
    columns stay, and absent ones take the defaults."""
    out = df
    for name, default in LINEAGE_DEFAULTS.items():
        if name in values:
            out = out.withColumn(name, F.lit(values[name]))
        elif name not in out.columns:
            out = out.withColumn(name, F.lit(default))
    for name, value in values.items():
        if name not in LINEAGE_DEFAULTS:
            out = out.withColumn(name, F.lit(value))
    return out


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: str = "first") -> DataFrame:
    """One row per key: the first (``keep='first'``) or last row in ``order``.

    ``row_number() == 1`` lets Spark keep only each key's top row on the map
    side before the shuffle; the last row is the one that none follows.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep is 'first' or 'last'")
    w = Window.partitionBy(*keys).orderBy(*order)
    if keep == "first":
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return df.withColumn("_next", F.lead(F.lit(1)).over(w)).where("_next is null").drop("_next")


def merge_batches(*dfs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union by name (missing columns null); on a repeated key the later input wins."""
    tagged = [d.withColumn("_batch", F.lit(i)) for i, d in enumerate(dfs)]
    u = tagged[0]
    for t in tagged[1:]:
        u = u.unionByName(t, allowMissingColumns=True)
    return dedupe(u, keys, [F.col("_batch")], keep="last").drop("_batch")


def target_rows(computed: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose key is in the new batch, dropping warm-up rows."""
    return computed.join(batch.select(*keys).distinct(), list(keys), "left_semi")
