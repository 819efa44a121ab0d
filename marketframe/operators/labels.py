"""Triple-barrier labels with next-bar entry.

For signal bar i the entry is the next bar's open; bars i+1 .. i+H are
scanned for the first touch of the stop or the target, and the trade expires
at bar i+H otherwise.  A signal is labelled only when bar i+H exists exactly
H steps after bar i.

Series are cut into time blocks with a margin of H steps after each, which holds
every complete horizon. Within a block, the highest highs and lowest lows over
spans of doubling length lead to the first touch of any level in about log2(H)
steps. Outcomes and returns follow from the touched bars as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import MINUTE_MS, instant, timeframe_ms
from marketframe.operators.blocking import DEFAULT_BLOCK_MS, OWNED, with_time_margin_after

K = list(SERIES_KEY)
SIDES = ("long", "short")
ENTRY_RULE = "next_bar_open"
CASE_FIELDS = ("outcome", "return_r_gross", "return_r_net", "holding_minutes")


@dataclass(frozen=True)
class BarrierSpec:
    """Stop distance (fraction), targets in R, holding time and round-trip cost."""

    stop: float = 0.005
    targets: tuple[float, ...] = (1.0, 1.5, 3.0)
    hold_minutes: int = 240
    cost_bps: float = 10.0

    def validate(self) -> "BarrierSpec":
        if not 0 < self.stop < 1:
            raise ValueError("stop distance must lie in (0, 1)")
        if not self.targets or any(k <= 0 for k in self.targets):
            raise ValueError("targets must be > 0")
        if self.hold_minutes <= 0:
            raise ValueError("holding time must be > 0")
        if self.cost_bps < 0:
            raise ValueError("cost must be >= 0")
        return self


def format_r(k: float) -> str:
    """Target text used in case names: 1.0 -> '1_0', 1.5 -> '1_5'."""
    return str(float(k)).replace(".", "_")


def case_name(side: str, k: float) -> str:
    return f"{side}_tp_{format_r(k)}r"


def case_names(targets: Sequence[float]) -> list[str]:
    """Cases in string order of their names (long before short, then targets)."""
    return [case_name(s, k) for s in SIDES for k in targets]


def horizon_bars(step_ms: int, hold_minutes: int) -> int:
    """H = max(1, round-half-even(hold / step))."""
    return max(1, round(hold_minutes * MINUTE_MS / step_ms))


class Spans:
    """Highest values over spans of doubling length, to find where a level is first reached."""

    def __init__(self, values: np.ndarray, reach: int):
        self.highest = [np.append(values, np.full(2 * reach + 1, -np.inf))]
        while 2 ** len(self.highest) <= reach:
            last, width = self.highest[-1], 2 ** (len(self.highest) - 1)
            self.highest.append(np.fmax(last, np.append(last[width:], np.full(width, -np.inf))))

    def first(self, start: np.ndarray, level: np.ndarray, within: int) -> np.ndarray:
        """The place, from 1 on, of the first value from ``start`` on that is at least ``level``; 0 if none of ``within`` is."""
        at = start.copy()
        for k in reversed(range(len(self.highest))):
            at += np.where(self.highest[k][at] < level, 2 ** k, 0)
        place = at - start + 1
        return np.where(place <= within, place, 0)


def _touches(bars: pd.DataFrame, holds: Sequence[int], stops: Sequence[float], distances: Sequence[float]) -> pd.DataFrame:
    """For the owned bars of a block, each holding time and stop: in which bar each distance (in R) up and down is first reached."""
    bars = bars.sort_values("timestamp", kind="stable", ignore_index=True)
    step, own = int(bars["_step"].iloc[0]), np.flatnonzero(bars[OWNED])
    horizons = [horizon_bars(step, hold) for hold in holds]
    highs, lows = Spans(bars["high"].to_numpy(), max(horizons)), Spans(-bars["low"].to_numpy(), max(horizons))
    bars["entry_timestamp"], bars["entry_price"] = bars["timestamp"].shift(-1).astype("Int64"), bars["open"].shift(-1)
    parts = []
    for hold, h in zip(holds, horizons):
        complete = (bars["timestamp"].shift(-h) - bars["timestamp"] == h * step).to_numpy()[own]
        start = own[complete] + 1
        entry = bars["open"].to_numpy()[start]
        for stop in stops:
            part = bars.assign(exit_price=bars["close"].shift(-h), horizon=h, max_holding_minutes=hold, stop_distance_pct=stop).iloc[own]
            part["label_horizon_complete"] = complete
            for i, r in enumerate(distances):
                up, down = np.zeros((2, len(own)), np.int64)
                up[complete] = highs.first(start, entry * (1.0 + stop * r), h)
                down[complete] = lows.first(start, -(entry * (1.0 - stop * r)), h)
                part[f"up_{i}"], part[f"down_{i}"] = up, down
            parts.append(part)
    return pd.concat(parts, ignore_index=True)


def _case_columns(targets: Sequence[float], cost_bps: float) -> list[Column]:
    """Outcome, gross and net R and holding time of each case, from the bars of the first touches; null without a whole horizon."""
    entry, stop, cols = F.col("entry_price"), F.col("stop_distance_pct"), []
    moved = (F.col("exit_price") - entry) / entry / stop
    for side, ahead, behind, drift in (("long", "up", "down", moved), ("short", "down", "up", -moved)):
        for i, r in enumerate(targets, 1):
            lost, won = F.nullif(F.col(f"{behind}_0"), F.lit(0)), F.nullif(F.col(f"{ahead}_{i}"), F.lit(0))

            def by_outcome(invalid, stopped, reached, expired):
                return F.when(F.col("label_horizon_complete"), F.when(entry <= 0, invalid).when(
                    lost <= F.coalesce(won, lost), stopped).when(won.isNotNull(), reached).otherwise(expired))

            gross = by_outcome(F.lit(0.0), F.lit(-1.0), F.lit(float(r)), drift)
            values = (by_outcome(*map(F.lit, ("invalid", "stop_loss", "take_profit", "time_expired"))), gross,
                      F.when(entry <= 0, gross).otherwise(gross - F.lit(cost_bps / 10000.0) / stop),
                      by_outcome(F.lit(0), lost, won, F.col("horizon")) * F.floor(F.col("_step") / MINUTE_MS))
            cols += [v.alias(f"{case_name(side, r)}_{field}") for v, field in zip(values, CASE_FIELDS)]
    return cols


def barrier_frame(bars: DataFrame, hold_minutes: int | Sequence[int], stops: Sequence[float],
                  targets: Sequence[float], cost_bps: float, block_ms: int = DEFAULT_BLOCK_MS,
                  timeframes: Sequence[str] | None = None) -> DataFrame:
    """Every bar (once per holding time and stop) with its entry, a
    ``label_horizon_complete`` flag and, for complete rows, the wide case
    columns.  ``hold_minutes`` may list several holding times: one pass
    labels them all, with a block margin for the longest.  ``timeframes``
    optionally restricts the input."""
    holds = [int(hold_minutes)] if isinstance(hold_minutes, int) else [int(x) for x in hold_minutes]
    for hold in holds:
        for s in stops:
            BarrierSpec(s, tuple(targets), hold, cost_bps).validate()
    hold_ms = max(holds) * MINUTE_MS
    d = bars
    if timeframes is not None:
        d = d.where(F.col("timeframe").isin(list(timeframes)))
    d = (d.select(*K, "timestamp", "open", "high", "low", "close")
         .withColumn("_step", timeframe_ms("timeframe")).where(F.col("_step").isNotNull()))
    h = F.greatest(F.lit(1), F.bround(F.lit(float(hold_ms)) / F.col("_step"), 0).cast("bigint"))
    # Long bars get longer blocks, so that a horizon never reaches past the next block.
    horizon_ms = h * F.col("_step")
    blocked = with_time_margin_after(d, "timestamp", F.greatest(F.lit(block_ms), 2 * horizon_ms), horizon_ms)
    distances = [1.0, *targets]
    base = [*K, "timestamp", "close", "entry_timestamp", "entry_price", "label_horizon_complete", "max_holding_minutes", "stop_distance_pct"]
    reached = [f"{way}_{i}" for i in range(len(distances)) for way in ("up", "down")]
    schema = ("market string, symbol string, timeframe string, timestamp long, close double, entry_timestamp long, entry_price double, "
              "label_horizon_complete boolean, max_holding_minutes long, stop_distance_pct double, exit_price double, horizon long, "
              "_step long, " + ", ".join(f"{c} long" for c in reached))
    names = [*base, "exit_price", "horizon", "_step", *reached]
    touched = blocked.groupBy(*K, "_block").applyInPandas(lambda block: _touches(block, holds, stops, distances)[names], schema)
    return touched.select(*base, *_case_columns(targets, cost_bps))


def barrier_signals(bars: DataFrame, spec: BarrierSpec = BarrierSpec(), block_ms: int = DEFAULT_BLOCK_MS,
                    timeframes: Sequence[str] | None = None) -> DataFrame:
    """One row per signal bar with a complete horizon and its wide case columns."""
    spec.validate()
    f = barrier_frame(bars, spec.hold_minutes, [spec.stop], spec.targets, spec.cost_bps, block_ms, timeframes)
    return f.where("label_horizon_complete")


def _case_structs(targets: Sequence[float]) -> Column:
    structs = []
    for side in SIDES:
        for k in targets:
            name = case_name(side, k)
            structs.append(F.struct(F.lit(side).alias("side"), F.lit(float(k)).alias("take_profit_r"),
                                    *[F.col(f"{name}_{f}").alias(f) for f in CASE_FIELDS]))
    return F.array(*structs)


def labels_long(signals: DataFrame, targets: Sequence[float] = BarrierSpec().targets) -> DataFrame:
    """One row per signal bar and case."""
    return signals.select(
        *K, "timestamp", "close", "entry_timestamp", "entry_price", "max_holding_minutes", "stop_distance_pct",
        F.inline(_case_structs(targets)))


LABEL_COLUMNS = ["market", "symbol", "timeframe", "timestamp", "side", "take_profit_r", "close", "entry_timestamp",
                 "entry_price", "outcome", "return_r_gross", "return_r_net", "holding_minutes"]


def triple_barrier_labels(bars: DataFrame, spec: BarrierSpec = BarrierSpec(),
                          block_ms: int = DEFAULT_BLOCK_MS,
                          timeframes: Sequence[str] | None = None) -> DataFrame:
    """Long labels: outcome, gross and net R and holding minutes per case."""
    return labels_long(barrier_signals(bars, spec, block_ms, timeframes), spec.targets).select(*LABEL_COLUMNS)


def horizon_drop_counts(frame: DataFrame) -> DataFrame:
    """Signal bars dropped per series because their horizon is incomplete."""
    return frame.groupBy(*K).agg(F.count_if(~F.col("label_horizon_complete")).alias("dropped_incomplete_horizon"))


def labels_wide(signals: DataFrame, spec: BarrierSpec = BarrierSpec()) -> DataFrame:
    """Wide view: one row per signal bar, ``{side}_tp_{r}r_{field}`` per case."""
    cols = [F.col(f"{case_name(side, k)}_{field}") for side in SIDES for k in spec.targets for field in CASE_FIELDS]
    return signals.select(
        *K, "timestamp", instant("timestamp").alias("datetime_utc"), "close",
        "entry_timestamp", "entry_price", instant("entry_timestamp").alias("entry_datetime_utc"),
        "stop_distance_pct", "max_holding_minutes",
        F.lit(float(spec.cost_bps)).alias("round_trip_cost_bps"),
        F.lit(ENTRY_RULE).alias("entry_rule"),
        F.col("label_horizon_complete"),
        *cols)


def wide_to_long(wide: DataFrame, targets: Sequence[float] = BarrierSpec().targets) -> DataFrame:
    """Back from the wide view to one row per case."""
    return wide.select(*K, "timestamp", "close", "entry_timestamp", "entry_price",
                       F.inline(_case_structs(targets))).select(*LABEL_COLUMNS)


def label_sweep(bars: DataFrame, stops: Sequence[float] = (0.003, 0.005, 0.01),
                holds: Sequence[int] = (60, 240), targets: Sequence[float] = (1.0, 1.5, 3.0),
                cost_bps: float = 10.0, block_ms: int = DEFAULT_BLOCK_MS,
                timeframes: Sequence[str] | None = None) -> DataFrame:
    """Labels for every stop and holding time; one labelling pass serves
    them all."""
    f = barrier_frame(bars, list(holds), stops, targets, cost_bps, block_ms, timeframes).where(
        "label_horizon_complete")
    return labels_long(f, targets).select(*K, "timestamp", "stop_distance_pct", "max_holding_minutes", "side", "take_profit_r",
                      "outcome", "return_r_net", "holding_minutes")


def label_outcome_rates(labels: DataFrame) -> DataFrame:
    """Per series and case: label count, outcome shares among valid labels
    and mean net R over all labels."""
    valid = F.col("outcome") != "invalid"
    n_valid = F.count_if(valid)

    def share(name):
        return F.coalesce(F.try_divide(F.count_if(F.col("outcome") == name).cast("double"), n_valid.cast("double")),
                          F.lit(0.0))

    return labels.groupBy(*K, "side", "take_profit_r").agg(
        F.count(F.lit(1)).alias("labels"),
        share("take_profit").alias("take_profit_rate"),
        share("stop_loss").alias("stop_loss_rate"),
        share("time_expired").alias("time_expired_rate"),
        F.avg("return_r_net").alias("mean_net_r"))
