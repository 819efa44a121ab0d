"""Manifest jobs: resolve reruns, plan backfills, report coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import manifest as ops
from marketframe.session import work_path
from marketframe.sources.tables import read_table

COVERAGE_AS_OF = "2024-02-03T00:00:00Z"


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Newest published run per processor, series and range."""
    return ops.latest_runs(read_table(spark, root, "run_markers"))


def pending_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Backfill chunks still lacking a valid feature marker."""
    return ops.pending_ranges(read_table(spark, root, "backfill_requests"), read_table(spark, root, "run_markers"))


def coverage_report(spark: SparkSession, root: str, as_of: str = COVERAGE_AS_OF) -> DataFrame:
    """Per series, finished day and feed: complete, missing or unrecoverable."""
    return ops.coverage_report(read_table(spark, root, "backfill_requests"), read_table(spark, root, "run_markers"),
                               as_of)


def dataset_ranges(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Unbroken periods per series that dataset jobs may read; runs refused for their version are written as ``<path>/refused``."""
    markers = read_table(spark, root, "run_markers")
    ops.refused_runs(markers).write.mode("overwrite").json(f"{path or work_path(spark, 'dataset_ranges')}/refused")
    return ops.dataset_ranges(markers)


LATEST_RUNS_SQL = r"""
SELECT processor, market, symbol, timeframe, range_start, range_end, run_id, schema_version, rows, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY processor, market, symbol, timeframe, range_start, range_end
                               ORDER BY saved_at DESC, run_id DESC) AS rn FROM run_markers) WHERE rn = 1
"""

PENDING_RANGES_SQL = r"""
WITH r AS (SELECT *, range(0, greatest(datediff('day', start_date, end_date), 1), chunk_days) AS offs
           FROM backfill_requests WHERE end_date > start_date),
c AS (SELECT request_id, market, symbol, timeframe, processor,
             CAST(start_date + INTERVAL (o) DAY AS DATE) AS chunk_start,
             CAST(least(start_date + INTERVAL (o + chunk_days) DAY, end_date) AS DATE) AS chunk_end
      FROM r, unnest(offs) AS t(o))
SELECT request_id, market, symbol, timeframe, chunk_start, chunk_end FROM c
WHERE NOT EXISTS (SELECT 1 FROM run_markers m WHERE m.processor = c.processor AND m.market = c.market
                  AND m.symbol = c.symbol AND m.timeframe = c.timeframe
                  AND m.range_start = CAST(c.chunk_start AS TIMESTAMPTZ) AND m.range_end = CAST(c.chunk_end AS TIMESTAMPTZ)
                  AND m.schema_version = 'ohlcv_basic_v2_boundary4')
"""

COVERAGE_REPORT_SQL = r"""
WITH days AS (
  SELECT DISTINCT market, symbol, timeframe, CAST(d AS DATE) AS day
  FROM backfill_requests, unnest(range(start_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY)) AS t(d)
  WHERE CAST(d AS DATE) + INTERVAL 1 DAY <= TIMESTAMP '2024-02-03 00:00:00'
), feeds AS (
  SELECT * FROM (VALUES ('features', 'apache_flink_pyflink_batch', 'ohlcv_basic_v2_boundary4', false),
                        ('futures_context', 'futures_context', 'usdm_context_v2_complete_mark', true),
                        ('trades', 'aggtrade_context', 'aggtrade_1m_v2_from_id', false)) v(feed, processor, version, usdm_only)
), grid AS (
  SELECT * FROM days CROSS JOIN feeds WHERE NOT usdm_only OR market = 'usdm'
)
SELECT g.market, g.symbol, g.timeframe, g.day, g.feed,
       CASE WHEN EXISTS (SELECT 1 FROM run_markers m WHERE m.processor = g.processor AND m.schema_version = g.version
                           AND m.market = g.market AND m.symbol = g.symbol AND m.timeframe = g.timeframe
                           AND m.range_start <= CAST(g.day AS TIMESTAMPTZ)
                           AND m.range_end >= CAST(g.day + INTERVAL 1 DAY AS TIMESTAMPTZ)) THEN 'complete'
            WHEN g.feed = 'trades' AND TIMESTAMP '2024-02-03 00:00:00' > g.day + INTERVAL 1 DAY + INTERVAL 47 HOUR
              THEN 'unrecoverable'
            ELSE 'missing' END AS status
FROM grid g
"""
