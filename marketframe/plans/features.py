"""Feature jobs: whole-history backfill, chunk-by-chunk features and their
differential check, CSV export, bus messages and store reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.time import utc_date
from marketframe.operators.bars import chunk_grid_completeness
from marketframe.operators.features import (FEATURE_SCHEMA_VERSION, bar_features, bar_features_by_lags,
                                            chunk_boundaries, incremental_features as chunk_features,
                                            reconcile)
from marketframe.plans.backfill import feature_store
from marketframe.plans.bars import CLEAN_BARS_SQL, load_clean_bars
from marketframe.session import work_path
from marketframe.sources import store
from marketframe.sources.csv import BAR_CSV_COLUMNS, read_bars_csv, write_bars_csv
from marketframe.sources.messages import bar_messages as to_messages

K = list(SERIES_KEY)
FEATURE_COLUMNS = ["market", "symbol", "timeframe", "timestamp", "datetime_utc", "open", "high", "low", "close",
                   "volume", "run_id", "ma_5", "return_1m", "feature_schema_version", "year", "month"]
FEATURE_PARTITIONS = ["market", "symbol", "timeframe", "year", "month", "run_id"]
FEATURE_PROCESSOR = "spark_feature_backfill"


def feature_rows(bars: DataFrame) -> DataFrame:
    """Clean bars with features, schema version and UTC year and month."""
    f = bar_features(bars)
    return f.withColumns({
        "feature_schema_version": F.lit(FEATURE_SCHEMA_VERSION),
        "year": F.year(utc_date("timestamp")).cast("int"),
        "month": F.month(utc_date("timestamp")).cast("int"),
    }).select(*FEATURE_COLUMNS)


def publish_features(bars: DataFrame, path: str) -> store.Published:
    """Write the feature store, verify it and record markers.

    Verification reads only the store: row count, required columns and
    version; features recomputed from the stored closes with explicit lags
    must agree to 1e-9; and only chunks whose bars fill their time grid get
    a run marker.
    """
    feats = feature_rows(bars)
    pub = store.publish(feats, f"{path}/data", FEATURE_PARTITIONS,
                        required=["timestamp", "open", "high", "low", "close", "volume", "ma_5", "return_1m"],
                        version_col="feature_schema_version", version=FEATURE_SCHEMA_VERSION)
    rec = reconcile(pub.data, bar_features_by_lags(pub.data), K + ["timestamp"], ["ma_5", "return_1m"])
    bad = rec.agg(F.sum(F.col("only_actual") + F.col("only_expected") + F.col("ma_5_mismatches")
                        + F.col("return_1m_mismatches")).alias("bad")).first()["bad"]
    if bad:
        raise store.PublishError(f"{bad} feature rows disagree with their recomputation")
    complete = chunk_grid_completeness(pub.data).where("complete").select(*K, "run_id")
    markers = store.run_markers(pub.data.join(complete, K + ["run_id"], "left_semi"),
                                FEATURE_PROCESSOR, FEATURE_SCHEMA_VERSION)
    store.append_manifest(markers, f"{path}/_manifest")
    return pub


def feature_backfill(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Landed bars to a verified, partitioned feature store; returns the
    published rows as read back.

    Run again with the same ``path``, it replaces the rows of the runs it
    holds bars of and leaves other runs in place."""
    pub = publish_features(load_clean_bars(spark, root), path or work_path(spark, "features"))
    return pub.data.select(*FEATURE_COLUMNS)


def incremental_features(spark: SparkSession, root: str) -> DataFrame:
    """Features per landed chunk, warmed by up to four earlier stored bars,
    with a manifest row per chunk carrying its boundary status."""
    bars = load_clean_bars(spark, root)
    bounds = chunk_boundaries(bars)
    path = work_path(spark, "chunk_features")
    markers = bounds.select(*K, "run_id", "boundary_rows", "boundary_status",
                            F.lit(FEATURE_SCHEMA_VERSION).alias("schema_version"))
    store.append_manifest(markers, f"{path}/_manifest")
    return chunk_features(bars)


def reconcile_features(spark: SparkSession, root: str) -> DataFrame:
    """Chunk-by-chunk features against whole-history features, per series."""
    bars = load_clean_bars(spark, root)
    out = reconcile(chunk_features(bars), bar_features(bars), K + ["timestamp"], ["ma_5", "return_1m"])
    return out.select(*K, *[F.col(c).cast("bigint").alias(c) for c in
                            ["matched", "only_actual", "only_expected", "ma_5_mismatches", "return_1m_mismatches"]])


def bars_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Features written as CSV per series and month (header on), read back
    with the declared schema."""
    feats = feature_rows(load_clean_bars(spark, root))
    path = work_path(spark, "features_csv")
    write_bars_csv(feats, path, header=True)
    return read_bars_csv(spark, path, header=True).select(*BAR_CSV_COLUMNS)


def bar_messages(spark: SparkSession, root: str) -> DataFrame:
    """One keyless JSON message per clean bar."""
    return to_messages(load_clean_bars(spark, root))


def read_series(spark: SparkSession, root: str, symbol: str = "BTCUSDT", market: str = "spot",
                timeframe: str = "1m", start: str = "2024-01-07T00:00:00Z",
                end: str = "2024-01-25T00:00:00Z", store_path: str | None = None) -> DataFrame:
    """One series of the feature store in ``[start, end)``; the symbol
    matches with or without '/', in any case.

    Reads the store that ``run_backfill`` keeps at ``store_path``. Without
    one, only this series is built from the landed bars."""
    if store_path:
        features = feature_store(spark, store_path).read()
    else:
        bars = load_clean_bars(spark, root).where(of_series(symbol, market, timeframe))
        features = publish_features(bars, work_path(spark, "features")).data
    return select_series(features, symbol, market, timeframe, start, end).select(
        *K, "timestamp", "close", "ma_5", "return_1m")


def of_series(symbol: str, market: str, timeframe: str) -> Column:
    """Whether a row is of the series; the symbol is compared without '/' and in any case."""
    want = F.upper(F.regexp_replace(F.lit(symbol), "/", ""))
    return ((F.col("market") == market) & (F.col("timeframe") == timeframe)
            & (F.upper(F.regexp_replace("symbol", "/", "")) == want))


def select_series(features: DataFrame, symbol: str, market: str, timeframe: str, start: str, end: str) -> DataFrame:
    """Filter a feature store to one series and a half-open time range.

    The predicates on partition columns, UTC year and month among them where
    the store has these, prune directories.
    """
    lo = F.unix_millis(F.to_timestamp(F.lit(start)))
    hi = F.unix_millis(F.to_timestamp(F.lit(end)))
    rows = features.where(of_series(symbol, market, timeframe) & (F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    if "year" not in features.columns:
        return rows
    return rows.where((F.col("year") * 100 + F.col("month")).between(
        *(F.year(utc_date(t)) * 100 + F.month(utc_date(t)) for t in (lo, hi))))


FEATURE_BACKFILL_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r""")
SELECT market, symbol, timeframe, "timestamp", datetime_utc, open, high, low, close, volume, run_id,
       avg(close) OVER (PARTITION BY market, symbol, timeframe ORDER BY "timestamp"
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
       coalesce(close / lag(close) OVER (PARTITION BY market, symbol, timeframe ORDER BY "timestamp") - 1, 0)
         AS return_1m,
       'ohlcv_basic_v2_boundary4' AS feature_schema_version,
       CAST(year(datetime_utc) AS INTEGER) AS year, CAST(month(datetime_utc) AS INTEGER) AS month
FROM c
"""

READ_SERIES_SQL = r"""
WITH f AS (""" + FEATURE_BACKFILL_SQL + r""")
SELECT market, symbol, timeframe, "timestamp", close, ma_5, return_1m FROM f
WHERE upper(replace(symbol, '/', '')) = 'BTCUSDT' AND market = 'spot' AND timeframe = '1m'
  AND "timestamp" >= 1704585600000 AND "timestamp" < 1706140800000
"""

BARS_CSV_EXPORT_SQL = r"""
WITH f AS (""" + FEATURE_BACKFILL_SQL + r""")
SELECT "timestamp", open, high, low, close, volume, run_id, symbol, market, timeframe, ma_5, return_1m FROM f
"""
