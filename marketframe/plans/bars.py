"""Bar jobs: cleaning, landed-file checks, grids, steps, identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.functions.symbols import path_symbol, run_prefix
from marketframe.functions.time import calendar_columns, timeframe_ms, utc_date
from marketframe.operators import bars as ops
from marketframe.operators.blocking import owned, series_window, with_row_margin
from marketframe.sources.csv import read_bar_files
from marketframe.sources.tables import read_table

K = list(SERIES_KEY)


def load_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_bars(read_table(spark, root, "bars_raw"))


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated, de-duplicated bars, one per series and timestamp."""
    return load_clean_bars(spark, root)


def bars_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Clean bars from raw CSV files as collectors land them."""
    return ops.clean_bars(read_bar_files(spark, path)).drop("datetime_utc")


def bar_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars refused per series and reason."""
    return ops.bar_drop_counts(read_table(spark, root, "bars_raw"))


def raw_file_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per landed bar file: rows, series, refused rows, duplicate keys, ok."""
    return ops.raw_file_contract(read_table(spark, root, "bars_raw"))


def grid_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per landed chunk: bars against the expected time grid."""
    return ops.chunk_grid_completeness(load_clean_bars(spark, root))


def infer_step(spark: SparkSession, root: str) -> DataFrame:
    """Bar step per series from the median gap between timestamps."""
    return ops.infer_step_minutes(load_clean_bars(spark, root))


def timeframes(spark: SparkSession, root: str) -> DataFrame:
    """Milliseconds per distinct landed timeframe text (null if unsupported)."""
    raw = read_table(spark, root, "bars_raw")
    return raw.select("timeframe").distinct().select("timeframe", timeframe_ms("timeframe").alias("ms"))


def series_ids(spark: SparkSession, root: str) -> DataFrame:
    """Path-safe symbol, run-id prefix and first and last UTC day per series."""
    bars = load_clean_bars(spark, root)
    span = bars.groupBy(*K).agg(F.min("timestamp").alias("_f"), F.max("timestamp").alias("_l"))
    return span.select(
        *K,
        path_symbol("symbol").alias("path_symbol"),
        run_prefix("symbol", "market", "timeframe").alias("run_prefix"),
        F.date_format(utc_date("_f"), "yyyyMMdd").alias("first_day"),
        F.date_format(utc_date("_l"), "yyyyMMdd").alias("last_day"),
    )


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour, minute, weekday (Monday 0), date and ISO week per bar."""
    bars = load_clean_bars(spark, root)
    return bars.select(*K, "timestamp", *[c.alias(n) for n, c in calendar_columns("timestamp").items()])


def next_direction(bars: DataFrame) -> DataFrame:
    """1 when the next row's close is strictly higher, else 0; the last row
    of each series is dropped.  Gaps are not considered."""
    blocked = with_row_margin(bars.select(*K, "timestamp", "close"), K, after=1)
    nxt = F.lead("close").over(series_window(K))
    out = owned(blocked.withColumn("_next", nxt)).where(F.col("_next").isNotNull())
    return out.select(*K, "timestamp", "close", (F.col("_next") > F.col("close")).cast("int").alias("target"))


def next_direction_target(spark: SparkSession, root: str) -> DataFrame:
    """Binary next-bar direction target per bar."""
    return next_direction(load_clean_bars(spark, root))


CLEAN_BARS_SQL = r"""
WITH t0 AS (
  SELECT coalesce(market, 'spot') AS market, market AS raw_market,
         upper(regexp_replace(symbol, '\s+', '', 'g')) AS s1, timeframe, "timestamp",
         CASE WHEN isnan(try_cast(open AS DOUBLE)) THEN NULL ELSE try_cast(open AS DOUBLE) END AS open,
         CASE WHEN isnan(try_cast(high AS DOUBLE)) THEN NULL ELSE try_cast(high AS DOUBLE) END AS high,
         CASE WHEN isnan(try_cast(low AS DOUBLE)) THEN NULL ELSE try_cast(low AS DOUBLE) END AS low,
         CASE WHEN isnan(try_cast(close AS DOUBLE)) THEN NULL ELSE try_cast(close AS DOUBLE) END AS close,
         CASE WHEN isnan(try_cast(volume AS DOUBLE)) THEN NULL ELSE try_cast(volume AS DOUBLE) END AS volume,
         run_id, landed_at
  FROM bars_raw
), t1 AS (
  SELECT *, CASE WHEN contains(s1, '/') THEN s1
                 ELSE regexp_replace(s1, '^([^:]*?)(USDT)((:.*)?)$', '\1/\2\3') END AS s2
  FROM t0
), t2 AS (
  SELECT market,
         CASE WHEN market = 'usdm' AND NOT contains(s2, ':') THEN s2 || ':USDT' ELSE s2 END AS symbol,
         timeframe, "timestamp", open, high, low, close, volume, run_id, landed_at
  FROM t1
  WHERE "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
    AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, symbol, timeframe, "timestamp"
                               ORDER BY landed_at DESC NULLS LAST, close, open, high, low, volume, run_id) AS rn
  FROM t2
)
SELECT market, symbol, timeframe, "timestamp", make_timestamp("timestamp" * 1000) AS datetime_utc,
       open, high, low, close, volume, run_id
FROM ranked WHERE rn = 1
"""

TIMEFRAMES_SQL = r"""
SELECT timeframe,
       CASE WHEN regexp_full_match(timeframe, '[0-9]+[mhd]')
            THEN CAST(regexp_extract(timeframe, '^([0-9]+)', 1) AS BIGINT) *
                 CASE right(timeframe, 1) WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 ELSE 86400000 END
       END AS ms
FROM (SELECT DISTINCT timeframe FROM bars_raw)
"""

NEXT_DIRECTION_TARGET_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r"""), n AS (
  SELECT market, symbol, timeframe, "timestamp", close,
         lead(close) OVER (PARTITION BY market, symbol, timeframe ORDER BY "timestamp") AS nxt
  FROM c
)
SELECT market, symbol, timeframe, "timestamp", close, CAST(nxt > close AS INTEGER) AS target
FROM n WHERE nxt IS NOT NULL
"""

CALENDAR_FEATURES_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r""")
SELECT market, symbol, timeframe, "timestamp",
       CAST(hour(datetime_utc) AS INTEGER) AS hour_utc,
       CAST(minute(datetime_utc) AS INTEGER) AS minute_utc,
       CAST(isodow(datetime_utc) - 1 AS INTEGER) AS day_of_week_utc,
       CAST(datetime_utc AS DATE) AS date_utc,
       printf('%04d-W%02d', isoyear(datetime_utc), weekofyear(datetime_utc)) AS iso_week
FROM c
"""

STEP_MS_SQL = r"""CASE WHEN regexp_full_match(timeframe, '[0-9]+[mhd]')
            THEN CAST(regexp_extract(timeframe, '^([0-9]+)', 1) AS BIGINT) *
                 CASE right(timeframe, 1) WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 ELSE 86400000 END END"""


def grid_sql(rows_sql: str, group: str) -> str:
    """Grid check in SQL for rows with ``group`` columns, timeframe and timestamp."""
    on = " AND ".join(f"d.{c} = x.{c}" for c in group.split(", "))
    return r"""
WITH src AS (""" + rows_sql + r"""),
d AS (SELECT DISTINCT """ + group + r""", "timestamp", """ + STEP_MS_SQL + r""" AS step FROM src
      WHERE (""" + STEP_MS_SQL + r""") IS NOT NULL),
s AS (SELECT """ + group + r""", min("timestamp") AS f, max("timestamp") AS l, any_value(step) AS step,
             count(*) AS actual_rows FROM d GROUP BY ALL),
t AS (SELECT d.*, (d."timestamp" - s.f) % d.step = 0 AS on_grid FROM d JOIN s USING (""" + group + r""")),
g AS (SELECT """ + group + r""", count(*) FILTER (WHERE on_grid) AS on_n, count(*) FILTER (WHERE NOT on_grid) AS unexpected
      FROM t GROUP BY ALL),
pts AS (SELECT """ + group + r""", unnest(range(f, l + 1, step)) AS m FROM s),
miss AS (SELECT """ + group + r""", list(m ORDER BY m)[1:3] AS first_missing FROM pts x
         WHERE NOT EXISTS (SELECT 1 FROM d WHERE """ + on + r""" AND d."timestamp" = x.m) GROUP BY ALL)
SELECT """ + group + r""", CAST((l - f) // step + 1 AS BIGINT) AS expected_rows, actual_rows,
       CAST((l - f) // step + 1 - on_n AS BIGINT) AS missing_rows, unexpected AS unexpected_rows,
       coalesce(first_missing, []::BIGINT[]) AS first_missing,
       (l - f) // step + 1 - on_n = 0 AND unexpected = 0 AS complete
FROM s JOIN g USING (""" + group + r""") LEFT JOIN miss USING (""" + group + r""")
"""


GRID_COMPLETENESS_SQL = grid_sql(CLEAN_BARS_SQL, "market, symbol, timeframe, run_id")

INFER_STEP_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r"""), d AS (SELECT DISTINCT market, symbol, timeframe, "timestamp" FROM c),
g AS (SELECT market, symbol, timeframe,
             "timestamp" - lag("timestamp") OVER (PARTITION BY market, symbol, timeframe ORDER BY "timestamp") AS gap FROM d)
SELECT market, symbol, timeframe,
       CAST(greatest(coalesce(round_even(quantile_cont(gap, 0.5) / 60000.0, 0), 1), 1) AS BIGINT) AS step_minutes
FROM g GROUP BY ALL
"""

SERIES_IDS_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r""")
SELECT market, symbol, timeframe, regexp_replace(symbol, '[/: ]', '', 'g') AS path_symbol,
       regexp_replace(symbol, '[/: ]', '', 'g') || CASE WHEN market <> 'spot' THEN '_' || upper(market) ELSE '' END
         || '_' || timeframe AS run_prefix,
       strftime(make_timestamp(min("timestamp") * 1000), '%Y%m%d') AS first_day,
       strftime(make_timestamp(max("timestamp") * 1000), '%Y%m%d') AS last_day
FROM c GROUP BY ALL
"""

PARSED_BARS_SQL = CLEAN_BARS_SQL.split("), t2 AS (")[0] + r"""), t2 AS (
  SELECT *, CASE WHEN market = 'usdm' AND NOT contains(s2, ':') THEN s2 || ':USDT' ELSE s2 END AS symbol,
         "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
           AND close IS NOT NULL AND volume IS NOT NULL
           AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0 AS valid
  FROM t1
)
SELECT market, symbol, timeframe, "timestamp", run_id, valid FROM t2
"""

RAW_FILE_CONTRACT_SQL = r"""
WITH p AS (""" + PARSED_BARS_SQL + r"""),
r AS (SELECT run_id, count(*) AS rows, count(DISTINCT (market, symbol, timeframe)) AS series,
             count(*) FILTER (WHERE NOT valid) AS bad_rows FROM p GROUP BY run_id),
k AS (SELECT run_id, sum(n - 1) AS duplicate_keys FROM (
        SELECT run_id, market, symbol, timeframe, "timestamp", count(*) AS n FROM p WHERE valid GROUP BY ALL)
      GROUP BY run_id)
SELECT run_id, rows, series, bad_rows, CAST(coalesce(duplicate_keys, 0) AS BIGINT) AS duplicate_keys,
       series = 1 AND rows > 0 AS ok
FROM r LEFT JOIN k USING (run_id)
"""


# Typed bars with the canonical key and the first reason each row is refused.
_TYPED_BARS_SQL = CLEAN_BARS_SQL[:CLEAN_BARS_SQL.index("), t2 AS (")] + r"""), typed AS (
  SELECT market,
         CASE WHEN market = 'usdm' AND NOT contains(s2, ':') THEN s2 || ':USDT' ELSE s2 END AS symbol,
         timeframe, "timestamp",
         CASE WHEN "timestamp" IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                   OR volume IS NULL THEN 'unparsable'
              WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
              WHEN volume < 0 THEN 'negative_volume' END AS drop_reason
  FROM t1
)"""

BAR_DROP_COUNTS_SQL = _TYPED_BARS_SQL + r"""
SELECT market, symbol, timeframe, drop_reason, count(*) AS rows
FROM typed WHERE drop_reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT market, symbol, timeframe, 'duplicate_key' AS drop_reason, sum(n - 1) AS rows
FROM (SELECT market, symbol, timeframe, "timestamp", count(*) AS n FROM typed WHERE drop_reason IS NULL GROUP BY ALL)
GROUP BY ALL
"""
