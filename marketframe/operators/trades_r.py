"""Label-trade backtests without a model: stride sampling, greedy
non-overlapping selection, risk-normalised R, equity, drawdown, loss
streaks, period P&L and the per-case summary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import SERIES_KEY
from marketframe.functions.time import MINUTE_MS, iso_week, timeframe_ms, utc_date
from marketframe.operators.blocking import BLOCK as BLOCK_COL
from marketframe.operators.blocking import DEFAULT_BLOCK_MS, block_id, row_index, running_aggregate

K = list(SERIES_KEY)
CASE = ["side", "take_profit_r"]
STOP = 0.005
COST = 0.001
SLIPPAGE_BPS = 5.0
RISK = 0.02
SAMPLE_INTERVAL_MINUTES = 15


def risk_normalized_r(net, stop: float = STOP, cost: float = COST, slippage_bps=SLIPPAGE_BPS):
    """``(net - x/s) / (1 + c/s + x/s)`` with slippage x: a stop-out loses
    exactly one unit of risk.  ``slippage_bps`` may be a column."""
    x = (slippage_bps if not isinstance(slippage_bps, (int, float)) else F.lit(float(slippage_bps))) / 10000.0
    n = net if not isinstance(net, str) else F.col(net)
    return (n - x / stop) / (F.lit(1.0) + F.lit(cost / stop) + x / stop)


def stride_sample(labels: DataFrame, interval_minutes: int = SAMPLE_INTERVAL_MINUTES,
                  block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Every n-th label per series and case from the first, by row count,
    with ``n = max(1, round-half-even(interval / step))``."""
    step_min = timeframe_ms("timeframe") / F.lit(MINUTE_MS)
    n = F.greatest(F.bround(F.lit(float(interval_minutes)) / step_min, 0), F.lit(1.0)).cast("bigint")
    idx = row_index(labels, K + CASE, "timestamp", ["timestamp"], "row_index", block_ms)
    return idx.where(F.col("row_index") % n == 0)


KEPT_SCHEMA = "position bigint"


def _greedy(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Scan rows sorted by key then entry time; keep a row when it starts at
    or after the exit of the last kept row of its key."""
    last_key, last_exit, pos = None, None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        key_vals = list(pdf[keys].itertuples(index=False, name=None))
        entries = pdf["entry_timestamp"].to_numpy()
        exits = pdf["exit_timestamp"].to_numpy()
        keep = [False] * len(pdf)
        positions = [0] * len(pdf)
        for i, k in enumerate(key_vals):
            if k != last_key:
                last_key, last_exit, pos = k, None, 0
            if last_exit is None or entries[i] >= last_exit:
                keep[i] = True
                positions[i] = pos
                pos += 1
                last_exit = exits[i]
        out = pdf[keep].copy()
        out["position"] = [p for p, k in zip(positions, keep) if k]
        yield out


def non_overlapping_scan(trades: DataFrame, keys: Sequence[str] = tuple(K + CASE)) -> DataFrame:
    """Greedy selection as one ordered scan per key (reference form).

    Rows are hash-partitioned by key, sorted within the partition and
    streamed through ``mapInPandas`` in Arrow batches carrying only the last
    exit; memory is bounded, but one key is one task.
    """
    keys = list(keys)
    cols = trades.columns
    schema = T.StructType(trades.schema.fields + [T.StructField("position", T.LongType())])
    ordered = trades.repartition(*keys).sortWithinPartitions(*keys, "entry_timestamp", "timestamp")
    return ordered.mapInPandas(lambda it: _greedy(it, keys), schema).select(*cols, "position")


def _chain_pointers(entry: np.ndarray, exit_: np.ndarray) -> np.ndarray:
    """Next kept trade after each trade: first later entry at or after its exit (n = none)."""
    n = len(entry)
    nxt = np.searchsorted(entry, exit_, side="left")
    return np.maximum(nxt, np.arange(1, n + 1))


def _chain_ends(nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last trade and length of the chain from every trade, by pointer doubling."""
    n = len(nxt)
    idx = np.arange(n)
    f = np.where(nxt < n, nxt, idx)
    d = (f != idx).astype(np.int64)
    while True:
        nf = f[f]
        if np.array_equal(nf, f):
            break
        d = d + d[f]
        f = nf
    return f, d + 1


CAND_SCHEMA = "_cand int, _entry bigint, _term_exit bigint, _count bigint"


def _candidates(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """For a block: trades that can be its first kept trade (entry at or
    before the latest exit of earlier blocks, plus the next one), each with
    the last exit and length of the greedy chain it starts."""
    pdf = pdf.sort_values(["entry_timestamp", "timestamp"], kind="stable")
    entry = pdf["entry_timestamp"].to_numpy(np.int64)
    exit_ = pdf["exit_timestamp"].to_numpy(np.int64)
    cap = pdf["_cap"].iloc[0]
    m = len(entry) if pd.isna(cap) else min(len(entry), int(np.searchsorted(entry, int(cap), side="right")) + 1)
    m = max(m, 1)
    last, count = _chain_ends(_chain_pointers(entry, exit_))
    out = pd.DataFrame({k: [pdf[k].iloc[0]] * m for k in keys + [BLOCK_COL]})
    out["_cand"] = np.arange(m, dtype=np.int32)
    out["_entry"] = entry[:m]
    out["_term_exit"] = exit_[last[:m]]
    out["_count"] = count[:m]
    return out


def _choose(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Per key, in block order: the first candidate entering at or after the
    running last exit, and the number of trades kept before the block.

    Rows arrive sorted by key, block and candidate; the state (key, block,
    whether the block is decided, last exit, kept count) is carried across
    Arrow batches, so a block split between batches is decided once."""
    key, block, decided, last_exit, kept = None, None, False, None, 0
    n = len(keys)
    cols = keys + [BLOCK_COL, "_cand", "_entry", "_term_exit", "_count"]
    for pdf in batches:
        rows = []
        for r in pdf[cols].itertuples(index=False, name=None):
            k, b = r[:n], r[n]
            if k != key:
                key, block, decided, last_exit, kept = k, None, False, None, 0
            if b != block:
                block, decided = b, False
            if decided:
                continue
            cand, entry, term_exit, count = r[n + 1:]
            if last_exit is None or entry >= last_exit:
                rows.append((*k, b, int(cand), kept))
                kept += int(count)
                last_exit = int(term_exit)
                decided = True
        yield pd.DataFrame(rows, columns=keys + [BLOCK_COL, "_chosen", "_offset"])


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["entry_timestamp", "timestamp"], kind="stable").reset_index(drop=True)
    entry = pdf["entry_timestamp"].to_numpy(np.int64)
    nxt = _chain_pointers(entry, pdf["exit_timestamp"].to_numpy(np.int64))
    i, picked = int(pdf["_chosen"].iloc[0]), []
    while i < len(entry):
        picked.append(i)
        i = int(nxt[i])
    out = pdf.iloc[picked].copy()
    out["position"] = int(pdf["_offset"].iloc[0]) + np.arange(len(picked), dtype=np.int64)
    return out.drop(columns=["_chosen", "_offset", BLOCK_COL])


def non_overlapping(trades: DataFrame, keys: Sequence[str] = tuple(K + CASE),
                    block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Greedy selection in entry order of trades that do not overlap: a trade
    is kept if it is the first or enters at or after the exit of the last
    kept trade (re-entry at the exit time is allowed).

    The rule is path dependent but decomposes exactly by time block: inside
    a block the kept chain depends only on which trade is kept first, and
    that can only be a trade entering no later than the latest exit of
    earlier blocks (or the next one).  Each block computes, vectorised, the
    chain end and length for those few candidates; a scan over the small
    candidate table picks each block's first trade; each block then walks
    its chain.  No task holds more than one block of one key.
    """
    keys = list(keys)
    cols = trades.columns
    d = trades.withColumn(BLOCK_COL, block_id("entry_timestamp", block_ms))
    per_block = d.groupBy(*keys, BLOCK_COL).agg(F.max("exit_timestamp").alias("_bmax"))
    prior = Window.partitionBy(*keys).orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    caps = per_block.withColumn("_cap", F.max("_bmax").over(prior)).drop("_bmax")
    with_cap = d.join(caps, keys + [BLOCK_COL])
    key_fields = [f for f in d.schema.fields if f.name in keys + [BLOCK_COL]]
    cand_schema = T.StructType(key_fields + T._parse_datatype_string(CAND_SCHEMA).fields)
    cands = (with_cap.select(*keys, BLOCK_COL, "entry_timestamp", "exit_timestamp", "timestamp", "_cap")
             .groupBy(*keys, BLOCK_COL).applyInPandas(lambda p: _candidates(p, keys), cand_schema))
    choice_schema = T.StructType(key_fields + [T.StructField("_chosen", T.IntegerType()),
                                               T.StructField("_offset", T.LongType())])
    chosen = (cands.repartition(*keys).sortWithinPartitions(*keys, BLOCK_COL, "_cand")
              .mapInPandas(lambda it: _choose(it, keys), choice_schema))
    out_schema = T.StructType(trades.schema.fields + [T.StructField("position", T.LongType())])
    return (d.join(chosen, keys + [BLOCK_COL]).groupBy(*keys, BLOCK_COL)
            .applyInPandas(_walk, out_schema).select(*cols, "position"))


def label_trades(labels: DataFrame) -> DataFrame:
    """Valid labels as trades with exit time = entry + holding minutes."""
    return labels.where(F.col("outcome") != "invalid").withColumn(
        "exit_timestamp", F.col("entry_timestamp") + F.col("holding_minutes") * F.lit(MINUTE_MS))


def equity_curve(kept: DataFrame, risk: float = RISK, r_col: str = "r", keys: Sequence[str] = tuple(K + CASE),
                 block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Compounded equity before and after each kept trade (start 1) and the
    drawdown against the running peak, which includes the start."""
    keys = list(keys)
    growth = F.lit(1.0) + F.col(r_col) * F.lit(risk)
    d = running_aggregate(kept, keys, "entry_timestamp", ["position"], growth, "product", "equity_after", block_ms)
    d = d.withColumn("equity_before", F.col("equity_after") / (F.lit(1.0) + F.col(r_col) * F.lit(risk)))
    d = running_aggregate(d, keys, "entry_timestamp", ["position"], "equity_after", "max", "_peak", block_ms)
    return d.withColumn("drawdown", F.col("equity_after") / F.greatest(F.lit(1.0), F.col("_peak")) - 1.0).drop("_peak")


def loss_streaks(kept: DataFrame, r_col: str = "r", keys: Sequence[str] = tuple(K + CASE),
                 block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Longest and current run of losing trades (R < 0; zero or a gain ends a
    run), plus loss and win counts, per key."""
    keys = list(keys)
    loss = F.col(r_col) < 0
    d = running_aggregate(kept, keys, "entry_timestamp", ["position"], F.when(loss, 0).otherwise(1).cast("bigint"),
                          "sum", "_island", block_ms)
    runs = (d.where(F.col(r_col) < 0).groupBy(*keys, "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.max("position").alias("_end")))
    last = kept.groupBy(*keys).agg(F.max("position").alias("_last"),
                                   F.count_if(F.col(r_col) < 0).alias("losses"),
                                   F.count_if(F.col(r_col) > 0).alias("wins"))
    longest = runs.groupBy(*keys).agg(F.max("_len").alias("longest_streak"),
                                      F.max_by("_len", "_end").alias("_last_run_len"),
                                      F.max("_end").alias("_last_run_end"))
    out = last.join(longest, keys, "left")
    return out.select(
        *keys, F.col("losses").cast("bigint"), F.col("wins").cast("bigint"),
        F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("longest_streak"),
        F.when(F.col("_last_run_end") == F.col("_last"), F.col("_last_run_len")).otherwise(0)
        .cast("bigint").alias("current_streak"))


def period_pnl(curve: DataFrame, period: str = "day", limit: float | None = None,
               keys: Sequence[str] = tuple(K + CASE)) -> DataFrame:
    """Per key and exit period (UTC day or ISO week): opening equity of the
    first exiting trade, compounded P&L, limit breach, and the number of
    trades entering in that period."""
    keys = list(keys)
    if period not in ("day", "week"):
        raise ValueError("period is 'day' or 'week'")
    limit = limit if limit is not None else (0.04 if period == "day" else 0.08)

    def label(ms):
        return F.date_format(utc_date(ms), "yyyy-MM-dd") if period == "day" else iso_week(ms)

    exits = curve.withColumn("period", label("exit_timestamp")).groupBy(*keys, "period").agg(
        F.min_by("equity_before", "position").alias("opening_equity"),
        F.max_by("equity_after", "position").alias("_closing"))
    entries = curve.withColumn("period", label("entry_timestamp")).groupBy(*keys, "period").agg(
        F.count(F.lit(1)).alias("entries"))
    out = exits.join(entries, keys + ["period"], "left")
    pnl = F.col("_closing") - F.col("opening_equity")
    return out.select(*keys, "period", "opening_equity", pnl.alias("pnl"),
                      (pnl <= -(F.col("opening_equity") * F.lit(limit))).alias("breached"),
                      F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))


def case_summary(sampled: DataFrame, kept: DataFrame, curve: DataFrame, streaks: DataFrame,
                 risk: float = RISK, keys: Sequence[str] = tuple(K + CASE)) -> DataFrame:
    """Per case: trades, overlaps removed, outcome rates, mean R, simple and
    compound return, max drawdown, longest loss streak and mean hold.  Keys
    with sampled labels but no kept trade report zeros."""
    keys = list(keys)
    base = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sampled"))
    n = F.count(F.lit(1))

    def rate(o):
        return F.count_if(F.col("outcome") == o) / n

    stats = curve.groupBy(*keys).agg(
        n.alias("trades"), rate("take_profit").alias("take_profit_rate"), rate("stop_loss").alias("stop_loss_rate"),
        rate("time_expired").alias("time_expired_rate"), F.avg("r").alias("mean_r"),
        (F.sum("r") * F.lit(risk * 100)).alias("simple_return_pct"),
        ((F.max_by("equity_after", "position") - 1.0) * 100).alias("compound_return_pct"),
        (F.least(F.min("drawdown"), F.lit(0.0)) * 100).alias("max_drawdown_pct"),
        F.avg("holding_minutes").alias("mean_holding_minutes"))
    out = base.join(stats, keys, "left").join(streaks.select(*keys, "longest_streak"), keys, "left")
    z = F.lit(0.0)
    return out.select(
        *keys,
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        (F.col("_sampled") - F.coalesce("trades", F.lit(0))).cast("bigint").alias("overlaps_removed"),
        *[F.coalesce(c, z).alias(c) for c in ["take_profit_rate", "stop_loss_rate", "time_expired_rate", "mean_r",
                                              "simple_return_pct", "compound_return_pct", "max_drawdown_pct"]],
        F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("max_loss_streak"),
        F.coalesce("mean_holding_minutes", z).alias("mean_holding_minutes"))
