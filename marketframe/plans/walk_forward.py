"""Walk-forward jobs over whole months of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import calendar_columns, instant
from marketframe.operators import admission, signals
from marketframe.operators import walk_forward as ops
from marketframe.operators.bars import clean_bars
from marketframe.operators.dataset import best_action
from marketframe.operators.features import bar_features
from marketframe.operators.labels import barrier_signals, labels_wide
from marketframe.operators.models import ACTIONS, likeliest
from marketframe.session import reuse, work_path
from marketframe.sources.tables import read_table

K = list(SERIES_KEY)


def labelled_bars(bars: DataFrame) -> DataFrame:
    """Bars with a whole label horizon: the direction that paid best, and inputs known when the bar closes."""
    targets = best_action(labels_wide(barrier_signals(bars))).select(*K, "timestamp", "direction_target")
    inputs = [F.expr(text).alias(name) for name, text in ops.RELATIVE.items()] + [calendar_columns("timestamp")[c].alias(c) for c in ops.CALENDAR]
    return bar_features(bars).select(*K, "timestamp", *inputs).join(targets, [*K, "timestamp"])


def write_predictions(bars: DataFrame, path: str) -> DataFrame:
    """Trains before each week and writes one prediction per bar of it below ``path``; returns them as read back."""
    found = ops.weekly_predictions(labelled_bars(bars), [*ops.RELATIVE, *ops.CALENDAR])
    chances = [F.get("chances", F.lit(i)).alias(f"prob_{name}") for i, name in enumerate(ACTIONS)]
    rows = found.select(*ops.WEEK, "timestamp", "direction_target", likeliest("chances").alias("pred_direction_target"), *chances, "train_rows", "commonest")
    rows.write.parquet(path)
    return bars.sparkSession.read.schema(rows.schema).parquet(path)


def walk_forward_evaluation(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How well a direction model retrained before each week does in that week, per series.

    The predictions are written as ``<path>/predictions``; without ``path``, in a new folder below the checkpoint folder.
    """
    bars = reuse(clean_bars(read_table(spark, root, "replay_bars")))
    return ops.weekly_scores(write_predictions(bars, f"{path or work_path(spark, 'walk_forward')}/predictions"))


def walk_forward_backtest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """What accounts under each valid policy make of predictions by models that were retrained before each week.

    A series' test weeks are one run, over which equity and losing runs carry on. The predictions, the trades and the
    refusals are written below ``path``; without it, in a new folder below the checkpoint folder.
    """
    path = path or work_path(spark, "walk_forward")
    bars = reuse(clean_bars(read_table(spark, root, "replay_bars")))
    predictions = write_predictions(bars, f"{path}/predictions")
    chances = F.array(*(f"prob_{a}" for a in ACTIONS))
    run = predictions.select(
        F.lit("walk_forward").alias("model_run"), *K, "timestamp", F.xxhash64(*K, "timestamp").alias("signal_id"), instant("timestamp").alias("scored_at"),
        F.get(F.array(*map(F.lit, ACTIONS)), "pred_direction_target").alias("pred_action"), F.array_max(chances).alias("pred_confidence"))
    policies = signals.valid_policies(read_table(spark, root, "risk_policies"))
    cases = signals.signal_cases(run, labels_wide(barrier_signals(bars)), policies)
    verdicts = reuse(admission.admit_signals(reuse(cases.drop(*(c for c in cases.columns if "_tp_" in c)))))
    verdicts.where("reason is null").write.parquet(f"{path}/ledger")
    admission.refusal_counts(verdicts).write.parquet(f"{path}/refusals")
    percent = lambda share: F.col(share) * 100
    return admission.account_summary(verdicts).select(
        *K, "policy_id", "preset", "signals", F.col("trades").alias("accepted_trades"), F.col("refused").alias("rejected_signals"),
        percent("won").alias("win_rate_pct"), F.col("mean_r").alias("mean_return_r"), percent("growth").alias("total_return_pct"),
        percent("deepest_drawdown").alias("max_drawdown_pct"))
