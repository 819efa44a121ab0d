"""Time blocks for per-series windows.

A window partitioned by the series key alone puts a whole series into one
task, and a single busy series can hold a large share of all rows.  These
helpers cut each series into fixed time blocks and copy into every block the
neighbouring rows its windows need (a margin), so windows can be partitioned
by ``key + block``.  Each copy is flagged ``_owned = false`` and is dropped
after the window functions run, which keeps results exact.

Row margins (the last N rows before a block, however far back they lie) are
found through a small per-block table of block tails, one row per block, so
only that table is ordered per series.  Time margins (rows within a span
after the block end) are plain filtered copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.time import DAY_MS

BLOCK = "_block"
OWNED = "_owned"
DEFAULT_BLOCK_MS = 7 * DAY_MS


def block_id(ts: str, block_ms):
    """Number of the block, of ``block_ms`` (a number or column), that a time falls into."""
    return F.floor(F.col(ts) / (F.lit(float(block_ms)) if isinstance(block_ms, int) else block_ms)).cast("bigint")


def _edge_rows(d: DataFrame, keys: list[str], ts: str, n: int, last: bool, cols: list[str]) -> DataFrame:
    """One row per non-empty block with its first or last ``n`` rows as a sorted array."""
    order = F.col(ts).desc() if last else F.col(ts).asc()
    w = Window.partitionBy(*keys, BLOCK).orderBy(order)
    edge = d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    row = F.struct(F.col(ts).alias("_t"), F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return edge.groupBy(*keys, BLOCK).agg(F.array_sort(F.collect_list(row)).alias("_edge"))


def _margin_rows(edges: DataFrame, keys: list[str], n: int, before: bool, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(BLOCK)
    frame = w.rowsBetween(-n, -1) if before else w.rowsBetween(1, n)
    with_near = edges.withColumn("_near", F.array_sort(F.flatten(F.collect_list("_edge").over(frame))))
    near = F.col("_near")
    if before:
        picked = F.slice(near, F.greatest(F.size(near) - F.lit(n - 1), F.lit(1)), n)
    else:
        picked = F.slice(near, 1, n)
    exploded = with_near.select(*keys, BLOCK, F.explode(picked).alias("_m"))
    return exploded.select(
        *[F.col(f"_m._row.{c}").alias(c) for c in cols if c not in keys],
        *keys, BLOCK, F.lit(False).alias(OWNED),
    )


def with_row_margin(df: DataFrame, keys: Sequence[str], ts: str = "timestamp",
                    block_ms: int = DEFAULT_BLOCK_MS, before: int = 0, after: int = 0) -> DataFrame:
    """Rows tagged with their block, plus copies of the ``before`` rows that
    precede each block and the ``after`` rows that follow it, in row order
    across gaps and empty blocks."""
    keys = list(keys)
    d = df.withColumn(BLOCK, block_id(ts, block_ms))
    cols = [c for c in df.columns]
    out = d.withColumn(OWNED, F.lit(True))
    if before > 0:
        tails = _edge_rows(d, keys, ts, before, True, cols)
        out = out.unionByName(_margin_rows(tails, keys, before, True, cols))
    if after > 0:
        heads = _edge_rows(d, keys, ts, after, False, cols)
        out = out.unionByName(_margin_rows(heads, keys, after, False, cols))
    return out


def with_time_margin_after(df: DataFrame, ts: str, block_ms, margin_ms) -> DataFrame:
    """Rows tagged with their block, plus copies, in the previous block, of
    rows lying less than ``margin_ms`` after a block start.

    Both lengths may be columns; ``margin_ms`` must not exceed ``block_ms``.
    """
    d = df.withColumn(BLOCK, block_id(ts, block_ms))
    margin = margin_ms if not isinstance(margin_ms, int) else F.lit(margin_ms)
    offset = F.col(ts) - F.col(BLOCK) * (F.lit(block_ms) if isinstance(block_ms, int) else block_ms)
    copies = d.where(offset < margin).withColumn(BLOCK, F.col(BLOCK) - 1).withColumn(OWNED, F.lit(False))
    return d.withColumn(OWNED, F.lit(True)).unionByName(copies)


def series_window(keys: Sequence[str], ts: str = "timestamp") -> Window:
    """Window over one block of one series, ordered by time."""
    return Window.partitionBy(*keys, BLOCK).orderBy(ts)


def owned(df: DataFrame) -> DataFrame:
    return df.where(F.col(OWNED)).drop(BLOCK, OWNED)


_RUNNING = {
    "sum": (F.sum, lambda prior, inner: F.coalesce(prior, F.lit(0)) + inner),
    "product": (F.product, lambda prior, inner: F.coalesce(prior, F.lit(1.0)) * inner),
    "max": (F.max, lambda prior, inner: F.greatest(prior, inner)),
    "min": (F.min, lambda prior, inner: F.least(prior, inner)),
}


def running_aggregate(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], value, op: str,
                      out: str, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Running ``op`` (sum, product, max, min) of ``value`` over each series
    in ``order``, including the current row.

    Computed as the aggregate of all earlier blocks (a small per-block table
    with a per-series prefix) combined with a running window inside the
    row's own block, so no task holds a whole series.  ``ts`` places rows in
    blocks and must be non-decreasing in ``order``.
    """
    keys = list(keys)
    agg, combine = _RUNNING[op]
    val = value if not isinstance(value, str) else F.col(value)
    d = df.withColumn(BLOCK, block_id(ts, block_ms)).withColumn("_val", val)
    per_block = d.groupBy(*keys, BLOCK).agg(agg("_val").alias("_b"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.withColumn("_prior", agg("_b").over(before)).drop("_b")
    inner = agg("_val").over(Window.partitionBy(*keys, BLOCK).orderBy(*order)
                             .rowsBetween(Window.unboundedPreceding, 0))
    return (d.join(prior, keys + [BLOCK]).withColumn(out, combine(F.col("_prior"), inner))
            .drop(BLOCK, "_prior", "_val"))


def row_index(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], out: str = "row_index",
              block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """0-based position of each row within its series in ``order``."""
    d = running_aggregate(df, keys, ts, order, F.lit(1).cast("bigint"), "sum", out, block_ms)
    return d.withColumn(out, (F.col(out) - 1).cast("bigint"))
