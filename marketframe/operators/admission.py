"""Which model signals an account would have traded under a risk policy.

An account is one model run on one series under one policy. Weeks are decided
apart: all that a week needs from the past is the last trade before it, if that
is still open, exits in the week or delays its first entry. Weeks are decided
again only while such a trade changes, mostly once or twice. A losing run that
reaches its limit ends the account, so it is found afterwards and cuts the tail.
Within a week the search jumps from one trade to the next possible entry.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import DAY_MS, MINUTE_MS
from marketframe.operators.blocking import running_aggregate
from marketframe.operators.signals import confidence_too_low
from marketframe.session import reuse

ACCOUNT = ["model_run", *SERIES_KEY, "policy_id"]
WEEK = [*ACCOUNT, "week"]
REASONS = ("no_trade_prediction", "low_confidence", "no_outcome", "margin_too_large", "liquidation_too_close",
           "position_open", "cooling_down", "day_quota", "day_loss_hard", "day_loss", "week_loss", "losing_run")
RULES = ["min_interval_minutes", "max_entries_per_day", "daily_loss_limit", "hard_daily_loss_limit", "weekly_loss_limit"]
LAST_TRADE = "struct<entry: long, exit: long, gain: double>"


def week_of(day):
    """Number of the Monday-to-Sunday week of a day since 1970."""
    return (day + 3) // 7


def _refused_alone() -> Column:
    """Why a signal can't be traded whatever the account did before; null if it can."""
    margin = F.col("preset") == "margin"
    return (F.when(~F.coalesce(F.col("pred_action").isin("long", "short"), F.lit(False)), "no_trade_prediction")
            .when(confidence_too_low(F.col("pred_confidence"), F.col("min_confidence")), "low_confidence")
            .when(F.col("exit_timestamp").isNull() | F.col("gain").isNull(), "no_outcome")
            .when(margin & ~F.coalesce("margin_ok", F.lit(False)), "margin_too_large")
            .when(margin & ~F.coalesce("buffer_ok", F.lit(False)), "liquidation_too_close"))


class _Growth:
    """Compounded growth over the trades that exit in the latest period."""

    def __init__(self):
        self.period, self.growth = None, 1.0

    def add(self, period: int, gain: float) -> None:
        self.growth = (self.growth if period == self.period else 1.0) * (1 + gain)
        self.period = period

    def lost(self, period: int, limit: float) -> bool:
        """Whether at least ``limit`` is lost in the period; a null limit never is."""
        return period == self.period and self.growth - 1 <= -limit


def _decide_week(signals: pd.DataFrame) -> pd.DataFrame:
    """The signals of one account and week with the reason for refusal, null for trades."""
    signals = signals.sort_values("entry_timestamp")
    entry, leave = (signals[c].to_numpy(np.int64) for c in ("entry_timestamp", "exit_timestamp"))
    gain, day = signals["gain"].to_numpy(float), entry // DAY_MS
    pause, quota, day_limit, hard_limit, week_limit = (float(signals[c].iloc[0]) for c in RULES)
    reasons, by_day, by_week = np.full(len(entry), None, object), _Growth(), _Growth()
    open_until = wait_until = -np.inf
    quota_day, taken = None, 0

    def trade(begin: int, end: int, result: float) -> None:
        nonlocal open_until, wait_until
        open_until, wait_until = end, begin + pause * MINUTE_MS
        by_day.add(end // DAY_MS, result)
        by_week.add(week_of(end // DAY_MS), result)

    before = signals[["last_entry", "last_exit", "last_gain"]].iloc[0]
    if before.notna().all():
        trade(int(before.iloc[0]), int(before.iloc[1]), float(before.iloc[2]))
    at = 0
    while at < len(entry):
        today = day[at]
        tomorrow = np.searchsorted(day, today, "right")
        if entry[at] < open_until:
            reason, to = "position_open", np.searchsorted(entry, open_until)
        elif entry[at] < wait_until:
            reason, to = "cooling_down", np.searchsorted(entry, wait_until)
        elif today == quota_day and taken >= quota:
            reason, to = "day_quota", tomorrow
        elif by_day.lost(today, hard_limit):
            reason, to = "day_loss_hard", tomorrow
        elif by_day.lost(today, day_limit):
            reason, to = "day_loss", tomorrow
        elif by_week.lost(week_of(today), week_limit):
            reason, to = "week_loss", len(entry)
        else:
            reason, to = None, at + 1
            quota_day, taken = today, taken + 1 if today == quota_day else 1
            trade(int(entry[at]), int(leave[at]), gain[at])
        reasons[at:to], at = reason, to
    return signals[[*WEEK, "timestamp", "entry_timestamp", "exit_timestamp", "gain", "max_consecutive_losses"]].assign(reason=reasons)


def _decide(signals: DataFrame) -> DataFrame:
    """Reasons for signals that could be traded, by all rules but that on losing runs."""
    day = F.floor(F.col("entry_timestamp") / DAY_MS)
    signals = signals.select(*ACCOUNT, F.floor((day + 3) / 7).alias("week"), "timestamp", "entry_timestamp", "exit_timestamp",
                             "gain", "max_consecutive_losses", *(F.col(c).cast("double").alias(c) for c in RULES))
    weeks = signals.groupBy(*WEEK).agg(F.first("min_interval_minutes").alias("pause")).withColumn("last", F.lit(None).cast(LAST_TRADE))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in signals.drop(*RULES).schema) + ", reason string"
    earlier = Window.partitionBy(*ACCOUNT).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    decided, changed = None, weeks
    while True:
        known = changed.select(*WEEK, *(F.col(f"last.{c}").alias(f"last_{c}") for c in ("entry", "exit", "gain")))
        again = signals.join(known, WEEK).groupBy(*WEEK).applyInPandas(_decide_week, schema)
        decided = reuse(again if decided is None else decided.join(changed.select(*WEEK), WEEK, "left_anti").select(again.columns).union(again))
        trade = F.struct(F.col("entry_timestamp").alias("entry"), F.col("exit_timestamp").alias("exit"), "gain")
        final = decided.where("reason is null").groupBy(*WEEK).agg(F.max_by(trade, "entry_timestamp").alias("final"))
        found = F.last("final", ignorenulls=True).over(earlier)
        matters = F.greatest(F.col("found.exit"), F.col("found.entry") + F.col("pause") * MINUTE_MS) >= (F.col("week") * 7 - 3) * DAY_MS
        weeks = reuse(weeks.join(final, WEEK, "left").withColumn("found", found)
                      .select(*WEEK, "pause", F.col("last").alias("old"), F.when(matters, F.col("found")).alias("last")))
        changed = weeks.where(~F.col("old").eqNullSafe(F.col("last"))).drop("old")
        if changed.isEmpty():
            return decided
        weeks = weeks.drop("old")


def admit_signals(cases: DataFrame) -> DataFrame:
    """``cases`` with a verdict for each signal and policy.

    ``reason`` says why a signal is refused and is null for trades, which also have
    their ``position`` (from 1), ``losing_run`` up to them, ``equity_before`` and
    ``equity_after``, ``profit`` and ``drawdown``. Equity starts at the policy's
    balance, or at 1 without margin. A trade's result counts for the day and week
    of its exit from its entry on. Cases are read several times.
    """
    on_margin = F.col("preset") == "margin"
    gain = F.col("risk_per_trade") * F.when(on_margin, F.col("realized_return") / F.col("effective_stop")).otherwise(F.col("return_r"))
    cases = cases.withColumn("gain", gain).withColumn("alone", _refused_alone())
    decided = _decide(cases.where("alone is null"))
    run = lambda df, value, op, out: running_aggregate(df, ACCOUNT, "entry_timestamp", ["entry_timestamp"], value, op, out)
    trades = run(decided.where("reason is null"), F.lit(1).cast("long"), "sum", "position")
    trades = run(trades, F.when(F.col("gain") >= 0, F.col("position")), "max", "won")
    trades = reuse(trades.withColumn("losing_run", F.col("position") - F.coalesce("won", F.lit(0))))
    ends = trades.where("losing_run >= max_consecutive_losses").groupBy(*ACCOUNT).agg(F.min("entry_timestamp").alias("ended"))
    kept = trades.join(ends, ACCOUNT, "left").where("ended is null or entry_timestamp <= ended")
    kept = run(run(kept, 1 + F.col("gain"), "product", "growth"), "growth", "max", "peak")
    verdicts = (cases.join(decided.select(*ACCOUNT, "timestamp", F.col("reason").alias("by_rule")), [*ACCOUNT, "timestamp"], "left")
                .join(ends, ACCOUNT, "left")
                .join(kept.select(*ACCOUNT, "timestamp", "position", "losing_run", "growth", "peak"), [*ACCOUNT, "timestamp"], "left"))
    start = F.when(on_margin, F.col("balance")).otherwise(1.0)
    ended = F.when(F.col("entry_timestamp") > F.col("ended"), "losing_run")
    return verdicts.withColumns({
        "reason": F.coalesce("alone", ended, "by_rule"),
        "equity_after": start * F.col("growth"),
        "equity_before": start * F.col("growth") / (1 + F.col("gain")),
        "drawdown": F.col("growth") / F.greatest(F.lit(1.0), "peak") - 1,
    }).withColumn("profit", F.col("equity_after") - F.col("equity_before")).drop("alone", "by_rule", "ended", "growth", "peak")


def account_summary(verdicts: DataFrame) -> DataFrame:
    """One row per account: its signals, trades and results, as fractions; without trades it keeps its starting equity."""
    traded = F.col("position").isNotNull()
    among = lambda test: F.coalesce(F.avg(F.when(traded, test.cast("double"))), F.lit(0.0))
    start = F.when(F.col("preset") == "margin", F.col("start")).otherwise(1.0)
    return (verdicts.groupBy(*ACCOUNT, "preset").agg(
        F.count("*").alias("signals"), F.count("position").alias("trades"), F.count("reason").alias("refused"),
        among(F.col("gain") > 0).alias("won"), among(F.col("gain") < 0).alias("lost"), among(F.col("return_r")).alias("mean_r"),
        F.coalesce(F.max("losing_run"), F.lit(0)).alias("longest_losing_run"),
        F.coalesce(F.min("drawdown"), F.lit(0.0)).alias("deepest_drawdown"),
        F.least(F.coalesce(F.min(F.when(traded, F.col("gain"))), F.lit(0.0)), F.lit(0.0)).alias("worst_trade"),
        F.first("balance").alias("start"), F.max_by("equity_after", "position").alias("equity"))
        .withColumn("start", start).withColumn("equity", F.coalesce("equity", "start"))
        .withColumn("profit", F.col("equity") - F.col("start")).withColumn("growth", F.col("profit") / F.col("start")))


def refusal_counts(verdicts: DataFrame) -> DataFrame:
    """Refused signals per account and reason, with zeros for reasons that did not occur."""
    counts = verdicts.groupBy(*ACCOUNT, "preset").agg(*(F.count_if(F.col("reason") == r).alias(r) for r in REASONS))
    return counts.unpivot([*ACCOUNT, "preset"], list(REASONS), "reason", "signals")
