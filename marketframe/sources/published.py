"""Lasting stores of published runs, at a fixed place that later jobs read.

``<path>/data/publication=<id>/...`` holds the rows of one run of a job and is never changed. ``<path>/markers`` holds a
row per series and range of UTC days that a publication holds completely. Markers are written last, after the rows were
read back and checked, and readers start from them: rows of a run that failed or is still under way are never seen.
Where publications overlap, each day of a series comes from the newest one, so every row is read once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import SERIES_KEY
from marketframe.functions.time import utc_date
from marketframe.operators.manifest import covered_days
from marketframe.sources.store import PublishError, read_store, verify_store, write_store
from marketframe.sources.tables import RAW_SCHEMAS

MARKERS = T.StructType([*RAW_SCHEMAS["run_markers"].fields, T.StructField("publication", T.StringType())])


@dataclass(frozen=True)
class StoreContract:
    """What every row of a store must hold: columns, schema version, and values that are never null."""

    columns: T.StructType
    version_column: str
    version: str
    required: Sequence[str]
    partition_by: Sequence[str] = SERIES_KEY


class PublishedStore:
    """A store at ``path`` under a contract. Opening one that holds another schema version fails."""

    def __init__(self, spark: SparkSession, path: str, contract: StoreContract):
        self.spark, self.path, self.contract = spark, path.rstrip("/"), contract
        other = self.markers().where(~F.col("schema_version").eqNullSafe(F.lit(contract.version))).select("schema_version").first()
        if other:
            raise PublishError(f"the store at {path} holds schema version {other[0]}, not {contract.version}")

    def markers(self) -> DataFrame:
        """Markers of all publications; none if nothing was published yet."""
        try:
            return self.spark.read.schema(MARKERS).parquet(f"{self.path}/markers")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MARKERS)

    def read(self) -> DataFrame:
        """Rows of all published days. Filters on partition columns prune folders."""
        if self.markers().isEmpty():
            return self.spark.createDataFrame([], self.contract.columns)
        newest = Window.partitionBy(*SERIES_KEY, "day").orderBy(F.desc("saved_at"), F.desc("publication"))
        days = (covered_days(self.markers()).withColumn("_place", F.row_number().over(newest)).where("_place = 1")
                .select(*SERIES_KEY, F.col("day").alias("_day"), "publication"))
        rows = self._written().withColumn("_day", utc_date("timestamp"))
        return rows.join(days, [*SERIES_KEY, "_day", "publication"]).select(*self.contract.columns.names)

    def _written(self, publication: str | None = None) -> DataFrame:
        schema = T.StructType([*self.contract.columns.fields, T.StructField("publication", T.StringType())])
        return read_store(self.spark, f"{self.path}/data", schema, F.col("publication") == publication if publication else None)

    def write(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Writes rows and returns their publication's id and the rows as read back; fails if they break the contract.

        Readers see them only once ``mark`` has named the publication.
        """
        publication, contract = uuid.uuid4().hex, self.contract
        written = write_store(rows.select(*contract.columns.names), f"{self.path}/data/publication={publication}", contract.partition_by)
        if not written:
            return publication, self.spark.createDataFrame([], contract.columns)
        back = self._written(publication)
        verify_store(back, written, contract.required, contract.version_column, contract.version)
        return publication, back

    def mark(self, publication: str, markers: DataFrame) -> None:
        """Publishes what ``markers(run_id, processor, market, symbol, timeframe, range_start, range_end, rows)`` say, in one file."""
        filled = markers.withColumns({"schema_version": F.lit(self.contract.version), "saved_at": F.current_timestamp(), "publication": F.lit(publication),
                                      "files": F.array(F.lit(f"data/publication={publication}"))})
        columns = [(F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in MARKERS]
        filled.select(columns).coalesce(1).write.mode("append").parquet(f"{self.path}/markers")
