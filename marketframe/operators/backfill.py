"""Backfills: which chunks of the requested ranges are open, and features of just those days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import utc_date
from marketframe.operators.features import WARMUP_ROWS, bar_features
from marketframe.operators.manifest import pending_ranges, request_chunks

K = list(SERIES_KEY)
CHUNK = [*K, "chunk_start", "chunk_end"]


def open_chunks(requests: DataFrame, markers: DataFrame) -> DataFrame:
    """Each series and chunk of the requests once, with ``processors`` that asked for it and whether it is ``pending``."""
    pending = pending_ranges(requests, markers).select(*CHUNK).distinct().withColumn("pending", F.lit(True))
    chunks = request_chunks(requests).groupBy(*CHUNK).agg(F.collect_set("processor").alias("processors"))
    return chunks.join(pending, CHUNK, "left").withColumn("pending", F.coalesce("pending", F.lit(False)))


def chunk_days(chunks: DataFrame) -> DataFrame:
    """Chunks once per UTC day that they hold, as ``day``."""
    return chunks.withColumn("day", F.explode(F.sequence("chunk_start", F.date_sub("chunk_end", 1))))


def features_of_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Features of the bars on ``days(market, symbol, timeframe, day)``, equal to those over the whole history.

    Windows count rows, and only the last few rows of a day can lie before a bar of a later day. So other days of
    the same series take part with those rows alone.
    """
    wanted = days.select(*K, "day").distinct().withColumn("_wanted", F.lit(True))
    near = bars.join(wanted.select(*K).distinct(), K, "left_semi").withColumn("day", utc_date("timestamp")).join(wanted, [*K, "day"], "left")
    last = Window.partitionBy(*K, "day").orderBy(F.desc("timestamp"))
    before = near.where("_wanted is null").withColumn("_place", F.row_number().over(last)).where(F.col("_place") <= WARMUP_ROWS).drop("_place")
    return bar_features(near.where("_wanted").unionByName(before)).where("_wanted").drop("_wanted", "day")
