"""Walk-forward tests: a model is trained anew before each week, on all that was known by then, and scores that week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import DAY_MS, timeframe_ms, utc_date
from marketframe.operators.boosting import class_chances, fit_trees
from marketframe.operators.dataset import MAX_HOLD_MS
from marketframe.operators.models import likeliest, macro_f1
from marketframe.session import reuse

K = list(SERIES_KEY)
WEEK = [*K, "week_start"]
# Inputs that compare a bar with itself and its past, so that they mean the same at any price.
RELATIVE = {"return_1m": "return_1m", "gap_to_ma_5": "close / ma_5 - 1", "body": "close / open - 1", "spread": "high / low - 1", "volume": "volume"}
CALENDAR = ["hour_utc", "minute_utc", "day_of_week_utc"]


def week_start(ms: Column | str) -> Column:
    """The Monday, in UTC, of the week of a time in epoch milliseconds."""
    return F.date_sub(utc_date(ms), F.weekday(utc_date(ms)))


def weekly_predictions(rows: DataFrame, features: Sequence[str], target: str = "direction_target", classes: int = 3, hold_ms: int = MAX_HOLD_MS,
                       **training) -> DataFrame:
    """Rows of all weeks but a series' first, with ``chances`` per class, ``train_rows`` and the ``commonest`` class in training.

    A week's model learns from the rows of its series whose outcome was known when the week began: one bar and the
    holding time after them. Weeks without such rows are left out. All models of all series are trained together.
    """
    rows = reuse(rows.withColumn("week_start", week_start("timestamp")))
    weeks = rows.select(*WEEK).distinct()
    later = weeks.withColumnRenamed("week_start", "_week").withColumn("_begins", F.unix_date("_week").cast("long") * DAY_MS)
    known = F.col("timestamp") + hold_ms + timeframe_ms("timeframe") <= F.col("_begins")
    learned = rows.join(later, K).where((F.col("_week") > F.col("week_start")) & known).withColumn("week_start", F.col("_week"))
    models = reuse(fit_trees(learned.select(*WEEK, target, *features), WEEK, features, target, classes, **training))
    return class_chances(models, rows, WEEK, features).join(models.select(*WEEK, F.col("rows").alias("train_rows"), likeliest("class_rows").alias("commonest")), WEEK)


def weekly_scores(predictions: DataFrame) -> DataFrame:
    """Accuracy and macro F1 per series and week, beside those of always naming the commonest class of training."""
    return predictions.groupBy(*WEEK).agg(
        F.first("train_rows").alias("train_rows"), F.count("*").alias("test_rows"),
        F.avg((F.col("direction_target") == F.col("pred_direction_target")).cast("double")).alias("accuracy"),
        macro_f1("direction_target", "pred_direction_target").alias("macro_f1"), macro_f1("direction_target", "commonest").alias("baseline_macro_f1"))
