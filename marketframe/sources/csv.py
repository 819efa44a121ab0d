"""Bars as CSV: raw files as collectors land them, and feature exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.time import utc_date

# Raw bar CSV column order, then the feature columns.
BAR_CSV_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "run_id", "symbol", "market",
                   "timeframe", "ma_5", "return_1m"]

BAR_CSV_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")]
    + [T.StructField(c, T.StringType()) for c in ("run_id", "symbol", "market", "timeframe")]
    + [T.StructField(c, T.DoubleType()) for c in ("ma_5", "return_1m")])

# Folder levels of an export: one folder per series and UTC month.
CSV_PARTITIONS = ["series", "month"]


def write_bars_csv(features: DataFrame, path: str, header: bool = True) -> None:
    """Write features in raw column order, one folder per series and month.

    The folder values are derived columns (``series`` = market/symbol/
    timeframe id, ``month`` = yyyy-MM); the row columns stay in the files, so
    a headerless read with the declared schema returns them unchanged.
    Doubles are written in full precision.
    """
    out = features.select(
        *BAR_CSV_COLUMNS,
        F.concat_ws("_", "market", F.regexp_replace("symbol", "[/:]", ""), "timeframe").alias("series"),
        F.date_format(utc_date("timestamp"), "yyyy-MM").alias("month"))
    (out.write.mode("overwrite").option("header", str(header).lower())
     .partitionBy(*CSV_PARTITIONS).csv(path))


def read_bars_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read bar CSV with the declared schema, from one file or a folder tree."""
    schema = T.StructType(BAR_CSV_SCHEMA.fields + [T.StructField("series", T.StringType()),
                                                   T.StructField("month", T.StringType())])
    return (spark.read.schema(schema).option("header", str(header).lower()).option("mode", "FAILFAST")
            .csv(path))


# Columns of a landed file, which has no header and holds every value as text.
RAW_CSV_COLUMNS = BAR_CSV_COLUMNS[:10]
# Null and empty text are both an empty field; quotes are doubled, and text may span lines.
_RAW_CSV = {"header": "false", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_LANDED = "landed_us"


def land_bar_files(raw: DataFrame, path: str) -> None:
    """Writes landed bars as raw files, one for each run and landing time, which only the file's folder tells."""
    rows = raw.select(*(F.col(c).cast("string").alias(c) for c in RAW_CSV_COLUMNS), F.unix_micros("landed_at").alias(_LANDED),
                      F.sha2(F.coalesce("run_id", F.lit("")), 256).alias("run"))
    rows.repartition("run", _LANDED).write.options(**_RAW_CSV).partitionBy("run", _LANDED).csv(path)


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed bars from all raw files below ``path``, as in the ``bars_raw`` table.

    A file landed when its folder says so, or else when it was last modified. Rows with too few fields lack the last ones.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_CSV_COLUMNS])
    files = spark.read.schema(schema).options(**_RAW_CSV, recursiveFileLookup="true").csv(path)
    told = F.regexp_extract("_metadata.file_path", rf"/{_LANDED}=(-?[0-9]+)/[^/]*$", 1).try_cast("bigint")
    return files.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_CSV_COLUMNS),
                        F.coalesce(F.timestamp_micros(told), F.col("_metadata.file_modification_time")).alias("landed_at")) \
        .withColumn("timestamp", F.col("timestamp").try_cast("bigint"))
