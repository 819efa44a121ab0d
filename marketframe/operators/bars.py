"""Landed bars: parsing, validation, de-duplication and chunk checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.operators.blocking import DEFAULT_BLOCK_MS, owned, series_window, with_row_margin
from marketframe.functions.numbers import to_double
from marketframe.functions.symbols import canonical_symbol, market_or_spot
from marketframe.functions.time import instant, timeframe_ms

K = list(SERIES_KEY)
PRICES = ("open", "high", "low", "close")
NUMBERS = PRICES + ("volume",)
CLEAN_COLUMNS = ["market", "symbol", "timeframe", "timestamp", "datetime_utc",
                 "open", "high", "low", "close", "volume", "run_id"]

# Reasons a landed bar is refused, in the order they are tested.
DROP_UNPARSABLE = "unparsable"
DROP_PRICE = "non_positive_price"
DROP_VOLUME = "negative_volume"
DROP_DUPLICATE = "duplicate_key"


def parse_bars(raw: DataFrame) -> DataFrame:
    """Typed bars with the canonical key and a ``drop_reason`` (null = valid).

    A row is refused when the timestamp or any number is missing, unparsable
    or NaN, when a price is not > 0, or when volume is negative (0 is kept).
    ``high >= low`` is not tested and off-grid timestamps stay.
    """
    typed = raw.select(
        market_or_spot("market").alias("market"),
        canonical_symbol("symbol", "market").alias("symbol"),
        F.col("timeframe"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        *[to_double(c).alias(c) for c in NUMBERS],
        F.col("run_id"),
        F.col("landed_at"),
    )
    any_null = F.col("timestamp").isNull()
    for c in NUMBERS:
        any_null = any_null | F.col(c).isNull()
    bad_price = F.lit(False)
    for c in PRICES:
        bad_price = bad_price | (F.col(c) <= 0)
    reason = (F.when(any_null, F.lit(DROP_UNPARSABLE))
              .when(bad_price, F.lit(DROP_PRICE))
              .when(F.col("volume") < 0, F.lit(DROP_VOLUME)))
    return typed.withColumn("drop_reason", reason)


def _latest_first(keys):
    """Latest landing wins; remaining ties take the lowest close, then a full order."""
    return Window.partitionBy(*keys).orderBy(
        F.col("landed_at").desc_nulls_last(), F.col("close").asc(), F.col("open").asc(),
        F.col("high").asc(), F.col("low").asc(), F.col("volume").asc(), F.col("run_id").asc())


def clean_bars(raw: DataFrame) -> DataFrame:
    """One valid bar per series and timestamp, the input of every bar job.

    The de-duplication keeps ``row_number() == 1``; Spark limits each group to
    its first row on the map side before the shuffle.
    """
    valid = parse_bars(raw).where(F.col("drop_reason").isNull())
    ranked = valid.withColumn("_rn", F.row_number().over(_latest_first(K + ["timestamp"])))
    return ranked.where(F.col("_rn") == 1).select(
        "market", "symbol", "timeframe", "timestamp",
        instant("timestamp").alias("datetime_utc"),
        *NUMBERS, "run_id")


def bar_drop_counts(raw: DataFrame) -> DataFrame:
    """Rows refused per reason (including duplicate keys) per series."""
    parsed = parse_bars(raw)
    refused = parsed.where(F.col("drop_reason").isNotNull()).groupBy(*K, "drop_reason").count()
    valid = parsed.where(F.col("drop_reason").isNull())
    dup = (valid.groupBy(*K, "timestamp").count()
           .groupBy(*K).agg(F.sum(F.col("count") - 1).alias("count"))
           .withColumn("drop_reason", F.lit(DROP_DUPLICATE)))
    return refused.unionByName(dup.select(*K, "drop_reason", "count")).withColumnRenamed("count", "rows")


def raw_file_contract(raw: DataFrame) -> DataFrame:
    """Per landed file (run id): rows, distinct series, refused rows and
    duplicate keys; a file is fit to process when it holds one series."""
    parsed = parse_bars(raw)
    per_key = (parsed.where(F.col("drop_reason").isNull())
               .groupBy("run_id", *K, "timestamp").count()
               .groupBy("run_id").agg(F.sum(F.col("count") - 1).alias("duplicate_keys")))
    per_file = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("market", "symbol", "timeframe").alias("series"),
        F.count_if(F.col("drop_reason").isNotNull()).alias("bad_rows"),
    )
    out = per_file.join(per_key, "run_id", "left")
    return out.select(
        "run_id", "rows", "series", "bad_rows",
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        ((F.col("series") == 1) & (F.col("rows") > 0)).alias("ok"),
    )


def _first_missing(on_grid: DataFrame, group: list[str], step: str) -> DataFrame:
    """Three smallest missing grid points per group, from the gaps between on-grid rows."""
    blocked = with_row_margin(on_grid.select(*group, step, "timestamp"), group, before=1)
    gaps = (owned(blocked.withColumn("_prev", F.lag("timestamp").over(series_window(group))))
            .where(F.col("timestamp") - F.col("_prev") > F.col(step)))
    gw = Window.partitionBy(*group).orderBy("_prev")
    first3 = gaps.withColumn("_g", F.row_number().over(gw)).where(F.col("_g") <= 3)
    seq = F.sequence(F.col("_prev") + F.col(step),
                     F.least(F.col("timestamp") - F.col(step), F.col("_prev") + F.col(step) * 3),
                     F.col(step))
    return first3.groupBy(*group).agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(seq))), 1, 3).alias("first_missing"))


def grid_report(rows: DataFrame, group: list[str]) -> DataFrame:
    """Compare distinct timestamps of each group with the regular grid from
    its first to its last timestamp by the timeframe's step.

    ``rows`` needs ``group`` columns, ``timeframe`` and ``timestamp``.
    """
    d = (rows.withColumn("_step", timeframe_ms("timeframe")).where(F.col("_step").isNotNull())
         .select(*group, "_step", "timestamp").distinct())
    span = d.groupBy(*group).agg(F.min("timestamp").alias("_f"), F.max("timestamp").alias("_l"),
                                 F.first("_step").alias("_step"), F.count(F.lit(1)).alias("actual_rows"))
    tagged = d.join(span.select(*group, "_f"), group).withColumn(
        "_on", F.pmod(F.col("timestamp") - F.col("_f"), F.col("_step")) == 0)
    counts = tagged.groupBy(*group).agg(F.count_if("_on").alias("_on_grid"),
                                        F.count_if(~F.col("_on")).alias("unexpected_rows"))
    missing = _first_missing(tagged.where("_on"), group, "_step")
    out = span.join(counts, group).join(missing, group, "left")
    expected = (F.floor((F.col("_l") - F.col("_f")) / F.col("_step")) + 1).cast("bigint")
    return out.select(
        *group,
        expected.alias("expected_rows"),
        F.col("actual_rows").cast("bigint"),
        (expected - F.col("_on_grid")).cast("bigint").alias("missing_rows"),
        F.col("unexpected_rows").cast("bigint"),
        F.coalesce("first_missing", F.array().cast("array<bigint>")).alias("first_missing"),
        ((expected - F.col("_on_grid") == 0) & (F.col("unexpected_rows") == 0)).alias("complete"),
    )


def chunk_grid_completeness(bars: DataFrame) -> DataFrame:
    """Grid check per landed chunk (series and run id) of clean bars."""
    return grid_report(bars, K + ["run_id"])


def infer_step_minutes(bars: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Bar step per series: median gap between distinct timestamps, in
    minutes, rounded half to even, at least 1 (1 for a single timestamp).

    The median comes from a histogram of gaps (gap -> count per series), so
    a long series never gathers its gaps in one place; gaps take few
    distinct values.
    """
    d = bars.select(*K, "timestamp").distinct()
    blocked = with_row_margin(d, K, block_ms=block_ms, before=1)
    gaps = owned(blocked.withColumn("_gap", F.col("timestamp") - F.lag("timestamp").over(series_window(K))))
    gaps = gaps.where(F.col("_gap").isNotNull())
    hist = gaps.groupBy(*K, "_gap").agg(F.count(F.lit(1)).alias("_n"))
    cw = Window.partitionBy(*K).orderBy("_gap")
    tot = Window.partitionBy(*K)
    h = (hist.withColumn("_cum", F.sum("_n").over(cw.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_tot", F.sum("_n").over(tot)))
    lo_pos = F.floor((F.col("_tot") + 1) / 2)
    hi_pos = F.floor(F.col("_tot") / 2) + 1
    med = h.groupBy(*K).agg(
        F.min(F.when(F.col("_cum") >= lo_pos, F.col("_gap"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col("_gap"))).alias("_hi"))
    series = d.select(*K).distinct()
    minutes = ((F.col("_lo") + F.col("_hi")) / 2.0) / 60000.0
    step = F.greatest(F.bround(minutes, 0), F.lit(1.0))
    return series.join(med, K, "left").select(*K, F.coalesce(step, F.lit(1.0)).cast("bigint").alias("step_minutes"))
