"""Bar features: 5-row moving average and one-row return, whole-history and
chunk by chunk, and the differential check between the two."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import timeframe_ms
from marketframe.operators.blocking import BLOCK as BLOCK_COL
from marketframe.operators.blocking import DEFAULT_BLOCK_MS, owned, series_window, with_row_margin
from marketframe.operators.blocking import OWNED as OWNED_COL

K = list(SERIES_KEY)
FEATURE_SCHEMA_VERSION = "ohlcv_basic_v2_boundary4"
MA_ROWS = 5
WARMUP_ROWS = MA_ROWS - 1


def _feature_columns(w: Window) -> dict:
    return {
        "ma_5": F.avg("close").over(w.rowsBetween(-(MA_ROWS - 1), 0)),
        "return_1m": F.coalesce(F.col("close") / F.lag("close").over(w) - F.lit(1.0), F.lit(0.0)),
    }


def bar_features(bars: DataFrame, keys: Sequence[str] = SERIES_KEY,
                 block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Add ``ma_5`` (mean close of this and up to four earlier rows) and
    ``return_1m`` (close over previous close minus 1, 0 on a series' first
    row).  Frames count rows, so gaps in time are bridged."""
    keys = list(keys)
    blocked = with_row_margin(bars, keys, block_ms=block_ms, before=WARMUP_ROWS)
    return owned(blocked.withColumns(_feature_columns(series_window(keys))))


def bar_features_by_lags(bars: DataFrame, keys: Sequence[str] = SERIES_KEY,
                         block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """The same features written out as explicit lags, used as an
    independent recomputation when verifying a published store."""
    keys = list(keys)
    blocked = with_row_margin(bars.select(*keys, "timestamp", "close"), keys,
                              block_ms=block_ms, before=WARMUP_ROWS)
    w = series_window(keys)
    lags = [F.lag("close", i).over(w) for i in range(1, MA_ROWS)]
    total = F.col("close")
    n = F.lit(1)
    for lag in lags:
        total = total + F.coalesce(lag, F.lit(0.0))
        n = n + F.when(lag.isNotNull(), 1).otherwise(0)
    prev = lags[0]
    out = blocked.select(
        *keys, "timestamp", F.col(BLOCK_COL), F.col(OWNED_COL),
        (total / n).alias("ma_5"),
        F.when(prev.isNull(), F.lit(0.0)).otherwise(F.col("close") / prev - 1.0).alias("return_1m"))
    return owned(out)



def chunk_boundaries(bars: DataFrame) -> DataFrame:
    """Per landed chunk (series and run id): start, order within the series,
    warm-up rows found in earlier chunks and the boundary status.

    The stored rows before the chunk start, newest first, warm the chunk as
    long as row r (1-based) sits exactly r steps before the start; a row off
    the grid ends the search. Only rows within four steps can match, so rows
    are looked up by the step they fall into.
    """
    chunks = bars.groupBy(*K, "run_id").agg(F.min("timestamp").alias("chunk_start"))
    sw = Window.partitionBy(*K).orderBy("chunk_start", "run_id")
    chunks = (chunks.withColumn("chunk_order", F.row_number().over(sw))
              .withColumn("_series_start", F.first("chunk_start").over(sw))
              .withColumn("_step", timeframe_ms("timeframe")))
    near = (chunks.where(F.col("_step").isNotNull())
            .select(*K, "run_id", "chunk_order", "chunk_start", "_step",
                    F.explode(F.sequence(F.lit(0), F.lit(WARMUP_ROWS))).alias("_r"))
            .withColumn("_slot", F.floor(F.col("chunk_start") / F.col("_step")) - F.col("_r")))
    stored = (bars.withColumn("_slot", F.floor(F.col("timestamp") / timeframe_ms("timeframe")))
              .select(*K, "_slot", "timestamp", F.col("run_id").alias("_owner_run"))
              .join(chunks.select(*K, F.col("run_id").alias("_owner_run"), F.col("chunk_order").alias("_owner_order")),
                    K + ["_owner_run"]))
    newest = F.slice(F.sort_array(F.collect_set("timestamp"), asc=False), 1, WARMUP_ROWS)
    before = (near.join(stored, K + ["_slot"])
              .where((F.col("_owner_order") < F.col("chunk_order")) & (F.col("timestamp") < F.col("chunk_start")))
              .groupBy(*K, "run_id", "chunk_start", "_step").agg(newest.alias("_newest")))
    on_grid = F.transform("_newest", lambda t, i: t == F.col("chunk_start") - (i + 1) * F.col("_step"))
    miss = F.array_position(on_grid, F.lit(False))
    n = before.select(*K, "run_id", F.when(miss > 0, miss - 1).otherwise(F.size("_newest")).alias("boundary_rows"))
    out = chunks.join(n, K + ["run_id"], "left").withColumn(
        "boundary_rows", F.coalesce("boundary_rows", F.lit(0)).cast("int"))
    has_earlier = (F.col("chunk_order") > 1) & (F.col("_series_start") < F.col("chunk_start"))
    status = (F.when(F.col("_step").isNull(), F.lit("unsupported_timeframe"))
              .when(~has_earlier, F.lit("unavailable"))
              .when(F.col("boundary_rows") == 0, F.lit("unavailable_or_gap"))
              .when(F.col("boundary_rows") == WARMUP_ROWS, F.lit(f"applied_{WARMUP_ROWS}_rows"))
              .otherwise(F.format_string("partial_%d_rows", F.col("boundary_rows"))))
    return out.select(*K, "run_id", "chunk_start", "chunk_order", F.col("_step").alias("step_ms"),
                      "boundary_rows", status.alias("boundary_status"))


def _chunk_rows_with_warmup(bars: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each chunk's rows (``_in_chunk``) plus its warm-up rows from earlier chunks, keyed by its run id."""
    chunk_rows = bars.select(*K, "timestamp", "run_id", "close").withColumn("_in_chunk", F.lit(True))
    warm_keys = (bounds.where(F.col("boundary_rows") > 0)
                 .select(*K, "run_id", "chunk_start", "step_ms",
                         F.explode(F.sequence(F.lit(1), F.col("boundary_rows"))).alias("_r"))
                 .withColumn("timestamp", F.col("chunk_start") - F.col("_r") * F.col("step_ms")))
    warm = (warm_keys.join(bars.select(*K, "timestamp", "close"), K + ["timestamp"])
            .select(*K, "timestamp", "run_id", "close", F.lit(False).alias("_in_chunk")))
    return chunk_rows.unionByName(warm)


def incremental_features(bars: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Features of each chunk as if processed chunk by chunk, warmed by up to
    four contiguous stored bars from earlier chunks.

    The windows run per chunk (series and run id) and, inside a chunk, per
    time block with a four-row margin, so a chunk of any length spreads over
    many tasks; warm-up rows lie before the chunk start and so reach the
    chunk's first block as its margin."""
    bounds = chunk_boundaries(bars)
    rows = _chunk_rows_with_warmup(bars, bounds)
    feats = bar_features(rows, K + ["run_id"], block_ms).where(F.col("_in_chunk")).drop("_in_chunk")
    return feats.join(bounds.select(*K, "run_id", "boundary_status", "boundary_rows"), K + ["run_id"]).select(
        *K, "timestamp", "run_id", "close", "ma_5", "return_1m", "boundary_status", "boundary_rows")


def incremental_features_per_chunk(bars: DataFrame) -> DataFrame:
    """The same features with one window over each whole chunk (the plain
    form, for chunks a landing bounds in time)."""
    bounds = chunk_boundaries(bars)
    w = Window.partitionBy(*K, "run_id").orderBy("timestamp")
    rows = _chunk_rows_with_warmup(bars, bounds)
    feats = rows.withColumns(_feature_columns(w)).where(F.col("_in_chunk")).drop("_in_chunk")
    return feats.join(bounds.select(*K, "run_id", "boundary_status", "boundary_rows"), K + ["run_id"]).select(
        *K, "timestamp", "run_id", "close", "ma_5", "return_1m", "boundary_status", "boundary_rows")


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str], cols: Sequence[str],
              group: Sequence[str] = SERIES_KEY, rtol: float = 1e-9, atol: float = 1e-9) -> DataFrame:
    """Differential check: per group, matched keys, keys on one side only,
    and per column the matched rows with ``|a - e| > atol + rtol*|e|``."""
    keys, group = list(keys), list(group)
    a = actual.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    e = expected.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in cols], F.lit(True).alias("_in_e"))
    j = a.join(e, keys, "full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_e").isNotNull()
    aggs = [F.count_if(both).alias("matched"),
            F.count_if(F.col("_in_e").isNull()).alias("only_actual"),
            F.count_if(F.col("_in_a").isNull()).alias("only_expected")]
    for c in cols:
        av, ev = F.col(f"_a_{c}"), F.col(f"_e_{c}")
        differs = (F.abs(av - ev) > F.lit(atol) + F.lit(rtol) * F.abs(ev)) | (av.isNull() != ev.isNull())
        aggs.append(F.count_if(both & differs).alias(f"{c}_mismatches"))
    return j.groupBy(*group).agg(*aggs)
