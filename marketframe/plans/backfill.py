"""The backfill job: features of all requested ranges, kept in a lasting store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import SERIES_KEY
from marketframe.functions.symbols import run_prefix
from marketframe.functions.time import DAY_MS, instant, utc_date
from marketframe.operators.backfill import CHUNK, chunk_days, features_of_days, open_chunks
from marketframe.operators.features import FEATURE_SCHEMA_VERSION
from marketframe.plans.bars import load_clean_bars
from marketframe.session import reuse, work_path
from marketframe.sources.published import PublishedStore, StoreContract
from marketframe.sources.tables import read_table

K = list(SERIES_KEY)
FEATURE_ROW = [*((c, T.StringType()) for c in K), ("timestamp", T.LongType()), ("datetime_utc", T.TimestampType()),
               *((c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")), ("run_id", T.StringType()),
               ("ma_5", T.DoubleType()), ("return_1m", T.DoubleType()), ("feature_schema_version", T.StringType())]
FEATURES = StoreContract(
    columns=T.StructType([T.StructField(name, kind) for name, kind in FEATURE_ROW]),
    version_column="feature_schema_version", version=FEATURE_SCHEMA_VERSION,
    required=["timestamp", "open", "high", "low", "close", "volume", "ma_5", "return_1m"])


def feature_store(spark: SparkSession, path: str) -> PublishedStore:
    """The store that ``run_backfill`` fills at ``path``."""
    return PublishedStore(spark, path, FEATURES)


def run_backfill(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Publishes features of all requested chunks that no run marker covers, and returns each chunk's status.

    Markers of earlier runs come from the ``run_markers`` table and from the store at ``store_path``, so a second run
    on the same store publishes nothing. A pending chunk without bars is reported as failed, gets no marker and stays
    pending. Without ``store_path`` the store lies in a new folder below the checkpoint folder.
    """
    store = feature_store(spark, store_path or work_path(spark, "feature_store"))
    markers = read_table(spark, root, "run_markers").unionByName(store.markers().drop("publication"))
    chunks = reuse(open_chunks(read_table(spark, root, "backfill_requests"), markers))
    pending = chunks.where("pending")
    status = lambda rows: F.when(~F.col("pending"), "skipped_existing_marker").when(rows > 0, "processed").otherwise("failed_missing_raw_file")
    if pending.isEmpty():
        return chunks.select(*CHUNK, F.lit(0).cast("long").alias("rows"), status(F.lit(0)).alias("status"))

    days = chunk_days(pending)
    rows = features_of_days(load_clean_bars(spark, root), days).withColumn("feature_schema_version", F.lit(FEATURE_SCHEMA_VERSION))
    publication, back = store.write(rows)
    per_day = back.groupBy(*K, utc_date("timestamp").alias("day")).agg(F.count("*").alias("rows"))
    filled = reuse(days.join(per_day, [*K, "day"]).groupBy(*CHUNK, "processors").agg(F.sum("rows").alias("rows")))
    at = lambda day: instant(F.unix_date(day).cast("long") * DAY_MS)
    name = F.concat_ws("_", run_prefix("symbol", "market", "timeframe"), F.date_format("chunk_start", "yyyyMMdd"),
                       F.date_format(F.date_sub("chunk_end", 1), "yyyyMMdd"))
    store.mark(publication, filled.select(*K, "rows", name.alias("run_id"), at("chunk_start").alias("range_start"),
                                          at("chunk_end").alias("range_end"), F.explode("processors").alias("processor")))
    done = chunks.join(filled.select(*CHUNK, "rows"), CHUNK, "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))
    return done.select(*CHUNK, "rows", status(F.col("rows")).alias("status"))
