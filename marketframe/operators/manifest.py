"""Run manifests: newest runs, pending backfill chunks and daily coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.symbols import canonical_symbol, market_or_spot
from marketframe.functions.time import DAY_MS, HOUR_MS, epoch_ms
from marketframe.operators.features import FEATURE_SCHEMA_VERSION

RUN_RANGE = ["processor", "market", "symbol", "timeframe", "range_start", "range_end"]
FEATURE_PROCESSOR = "apache_flink_pyflink_batch"

# Published feeds checked per finished UTC day: feed name, processor, schema
# version, and whether only futures series carry it.
FEEDS = (
    ("features", "apache_flink_pyflink_batch", "ohlcv_basic_v2_boundary4", False),
    ("futures_context", "futures_context", "usdm_context_v2_complete_mark", True),
    ("trades", "aggtrade_context", "aggtrade_1m_v2_from_id", False),
)
TRADES_RECOVERABLE_HOURS = 47


def latest_runs(markers: DataFrame) -> DataFrame:
    """Newest marker per processor, series and range (greatest saved_at,
    ties to the greatest run id)."""
    w = Window.partitionBy(*RUN_RANGE).orderBy(F.col("saved_at").desc(), F.col("run_id").desc())
    return (markers.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*RUN_RANGE, "run_id", "schema_version", "rows", "saved_at"))


def _canonical(df: DataFrame) -> DataFrame:
    return df.withColumns({"market": market_or_spot("market"),
                           "symbol": canonical_symbol("symbol", "market")})


def request_chunks(requests: DataFrame) -> DataFrame:
    """Each request's UTC days cut into consecutive chunks of ``chunk_days``
    from its start, the last one shorter."""
    r = _canonical(requests)
    n_days = F.datediff("end_date", "start_date")
    starts = F.sequence(F.lit(0), F.greatest(n_days - 1, F.lit(0)), F.col("chunk_days"))
    c = r.where(n_days > 0).select("request_id", "market", "symbol", "timeframe", "processor", "start_date",
                                   "end_date", "chunk_days", F.explode(starts).alias("_off"))
    return c.select(
        "request_id", "market", "symbol", "timeframe", "processor",
        F.date_add("start_date", F.col("_off")).alias("chunk_start"),
        F.least(F.date_add("start_date", F.col("_off") + F.col("chunk_days")), F.col("end_date")).alias("chunk_end"))


def _day_ms(day) -> Column:
    """The instant at which a UTC day starts, in epoch milliseconds, whatever the session's time zone."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day).cast("bigint") * DAY_MS


def pending_ranges(requests: DataFrame, markers: DataFrame, version: str = FEATURE_SCHEMA_VERSION) -> DataFrame:
    """Request chunks with no marker of the same processor, series, exact
    range and schema version (a marker without a version does not count)."""
    chunks = request_chunks(requests).withColumns({"_from": _day_ms("chunk_start"), "_to": _day_ms("chunk_end")})
    done = (_canonical(markers).where(F.col("schema_version") == version)
            .select("processor", *SERIES_KEY, epoch_ms("range_start").alias("_from"), epoch_ms("range_end").alias("_to")))
    return chunks.join(done.distinct(), ["processor", *SERIES_KEY, "_from", "_to"], "left_anti").select(
        "request_id", *SERIES_KEY, "chunk_start", "chunk_end")


def covered_days(markers: DataFrame) -> DataFrame:
    """Markers once per UTC day that lies wholly in their range, as ``day``."""
    first = F.ceil(epoch_ms("range_start") / DAY_MS).cast("int")
    last = (F.floor(epoch_ms("range_end") / DAY_MS) - 1).cast("int")
    return markers.where(last >= first).withColumn("day", F.explode(F.sequence(F.date_from_unix_date(first), F.date_from_unix_date(last))))


def coverage_report(requests: DataFrame, markers: DataFrame, as_of: str) -> DataFrame:
    """Per series, finished UTC day and feed: complete when a marker of the
    feed's processor and version spans the day; else missing, or, for
    trades, unrecoverable once ``as_of`` is more than 47 h past the day."""
    asof = F.unix_millis(F.to_timestamp(F.lit(as_of)))
    r = _canonical(requests)
    days = r.where(F.datediff("end_date", "start_date") > 0).select(
        *SERIES_KEY, F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day"))
    days = days.where(_day_ms("day") + DAY_MS <= asof).distinct()
    feeds = F.array(*[F.struct(F.lit(n).alias("feed"), F.lit(p).alias("processor"), F.lit(v).alias("schema_version"),
                               F.lit(u).alias("usdm_only")) for n, p, v, u in FEEDS])
    grid = days.withColumn("_f", F.explode(feeds)).select("*", "_f.*").drop("_f")
    grid = grid.where(~F.col("usdm_only") | (F.col("market") == "usdm"))
    key = [*SERIES_KEY, "day", "processor", "schema_version"]
    covered = covered_days(_canonical(markers)).select(*key).distinct().withColumn("_covered", F.lit(True))
    late = asof > _day_ms("day") + DAY_MS + TRADES_RECOVERABLE_HOURS * HOUR_MS
    status = (F.when(F.col("_covered"), F.lit("complete"))
              .when((F.col("feed") == "trades") & late, F.lit("unrecoverable")).otherwise(F.lit("missing")))
    return grid.join(covered, key, "left").select(*SERIES_KEY, "day", "feed", status.alias("status"))


def _dataset_runs(markers: DataFrame) -> DataFrame:
    """The newest marker of each range that dataset jobs read, with its ``feed`` and whether its version is ``right``."""
    feeds = {name: (processor, version) for name, processor, version, _ in FEEDS if name != "trades"}
    feed, version = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (processor, wanted) in feeds.items():
        feed = F.when(F.col("processor") == processor, name).otherwise(feed)
        version = F.when(F.col("processor") == processor, wanted).otherwise(version)
    runs = latest_runs(_canonical(markers)).withColumn("feed", feed).where("feed is not null")
    return runs.withColumn("right", F.col("schema_version").eqNullSafe(version))


def refused_runs(markers: DataFrame) -> DataFrame:
    """Newest runs that dataset jobs must not read, with the schema version found."""
    return _dataset_runs(markers).where("not right").select("feed", "run_id", *SERIES_KEY, "range_start", "range_end", "schema_version")


def dataset_ranges(markers: DataFrame) -> DataFrame:
    """The longest unbroken periods per series in which dataset jobs find all they read.

    Spot series need features; futures series need futures context as well. A rerun with another schema version makes
    its own range unreadable, but not other ranges that cover the same time.
    """
    runs = _dataset_runs(markers).where("right and range_end > range_start")
    steps = runs.select(*SERIES_KEY, "feed", F.inline(F.array(F.struct(F.col("range_start").alias("at"), F.lit(1).alias("step")),
                                                              F.struct(F.col("range_end").alias("at"), F.lit(-1).alias("step")))))
    in_time = Window.partitionBy(*SERIES_KEY).orderBy("at")
    open_runs = lambda feed: F.sum(feed).over(in_time) > 0
    moments = steps.groupBy(*SERIES_KEY, "at").agg(*(F.sum(F.when(F.col("feed") == f, F.col("step")).otherwise(0)).alias(f) for f in ("features", "futures_context")))
    moments = moments.withColumn("readable", open_runs("features") & ((F.col("market") != "usdm") | open_runs("futures_context")))
    changes = moments.withColumn("_before", F.lag("readable", 1, False).over(in_time)).where("readable <> _before")
    return changes.withColumn("range_end", F.lead("at").over(in_time)).where("readable").select(*SERIES_KEY, F.col("at").alias("range_start"), "range_end")
