"""Classification metrics as aggregates: dense confusion matrices and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.operators.signals import latest_signals

K = list(SERIES_KEY)
GROUP = ["model_run"] + K
ACTION_CODES = (("no_trade", 0), ("long", 1), ("short", 2))


def confusion_matrix(signals: DataFrame, dataset: DataFrame) -> DataFrame:
    """Dense 3x3 counts of actual ``direction_target`` against the signal's
    predicted direction per model run and series (zeros included)."""
    code = F.when(F.col("pred_action") == "no_trade", 0).when(F.col("pred_action") == "long", 1).when(
        F.col("pred_action") == "short", 2)
    sig = latest_signals(signals).where(F.col("pred_action").isNotNull()).withColumn("predicted", code.cast("int"))
    j = sig.join(dataset.select(*K, "timestamp", F.col("direction_target").alias("actual")), K + ["timestamp"])
    counts = j.groupBy(*GROUP, "actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in range(3) for p in range(3)])
    grid = j.select(*GROUP).distinct().select(*GROUP, F.inline(pairs))
    return grid.join(counts, GROUP + ["actual", "predicted"], "left").select(
        *GROUP, F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def classification_report(cm: DataFrame) -> DataFrame:
    """Per class precision (tp / predicted), recall (tp / actual), F1 and
    support; macro and weighted means; and an accuracy row.  Zero
    denominators give 0."""
    tp = cm.where(F.col("actual") == F.col("predicted")).select(*GROUP, F.col("actual").alias("c"),
                                                                 F.col("rows").alias("tp"))
    pred_n = cm.groupBy(*GROUP, F.col("predicted").alias("c")).agg(F.sum("rows").alias("pn"))
    act_n = cm.groupBy(*GROUP, F.col("actual").alias("c")).agg(F.sum("rows").alias("an"))
    per = tp.join(pred_n, GROUP + ["c"]).join(act_n, GROUP + ["c"])
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pn").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("an").cast("double")), F.lit(0.0))
    per = per.withColumns({"precision": prec, "recall": rec})
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    per = per.withColumn("support", F.col("an").cast("bigint"))
    classes = per.select(*GROUP, F.col("c").cast("string").alias("label"), "precision", "recall", "f1", "support")
    tot = per.groupBy(*GROUP).agg(
        F.sum("support").alias("support"), F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"), F.sum("tp").alias("tp"))
    n = F.col("support").cast("double")

    def w(c):
        return F.coalesce(F.try_divide(F.col(c), n), F.lit(0.0))

    acc = w("tp")
    macro = tot.select(*GROUP, F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("support").cast("bigint"))
    weighted = tot.select(*GROUP, F.lit("weighted avg").alias("label"), w("wp").alias("precision"),
                          w("wr").alias("recall"), w("wf").alias("f1"), F.col("support").cast("bigint"))
    accuracy = tot.select(*GROUP, F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                          acc.alias("f1"), F.col("support").cast("bigint"))
    return classes.unionByName(macro).unionByName(weighted).unionByName(accuracy)
