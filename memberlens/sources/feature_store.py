"""The feature store: dated versions plus a "latest" copy.

Layout under ``root``::

    versions/feature_date=YYYY-MM-DD/part-*.parquet   one folder per run date
    latest/part-*.parquet                              copy of the newest publish

Publishing overwrites only the partitions of the dates it writes (dynamic
partition overwrite), so other dates are never touched and a rerun of the
same date replaces it.  The dated version is committed first and "latest" is
then rebuilt from the committed files, so a stop between the two writes is
repaired by ``rebuild_latest``.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens import schemas
from memberlens.config import METADATA_COLUMNS, OUTPUT_COLUMNS

log = logging.getLogger(__name__)

DATE_COLUMN = "feature_date"


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions_path = f"{self.root}/versions"
        self.latest_path = f"{self.root}/latest"

    # -- reading ---------------------------------------------------------------

    def versions(self) -> DataFrame:
        """Every stored row; feature_date comes back as the string it was written as."""
        return self._read(self.versions_path)

    def _read(self, path: str) -> DataFrame:
        """Stored rows: the standard columns, then any others that some version has."""
        stored = self.spark.read.option("mergeSchema", "true").parquet(path).schema
        others = [field for field in stored.fields if field.name not in OUTPUT_COLUMNS]
        schema = T.StructType([*schemas.FEATURES.fields, *others])
        return self.spark.read.schema(schema).parquet(path).select(*OUTPUT_COLUMNS, *(F.col(f"`{field.name}`") for field in others))

    def is_empty(self) -> bool:
        """Whether no version was ever stored."""
        try:
            return self._read(self.versions_path).isEmpty()
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return True
            raise

    def version(self, feature_date: str) -> DataFrame:
        """One dated version with the columns it was written with; the filter prunes every other date's folder."""
        rows = self.versions().where(F.col(DATE_COLUMN) == F.lit(feature_date))
        held = self._columns_of(feature_date)
        return rows.select(*(F.col(f"`{c}`") for c in rows.columns if c in held or c == DATE_COLUMN)) if held else rows

    def _columns_of(self, feature_date: str) -> list[str]:
        """The columns in a version's files, in order; none if there is no such version."""
        try:
            return self.spark.read.parquet(f"{self.versions_path}/{DATE_COLUMN}={feature_date}").columns
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return []
            raise

    def latest(self) -> DataFrame:
        return self._read(self.latest_path)

    # -- writing ---------------------------------------------------------------

    def _write_versions(self, df: DataFrame) -> None:
        (
            df.select(*(c for c in OUTPUT_COLUMNS if c in df.columns), *(F.col(f"`{c}`") for c in df.columns if c not in OUTPUT_COLUMNS))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DATE_COLUMN)
            .parquet(self.versions_path)
        )

    def seed(self, df: DataFrame) -> None:
        """Load existing versions (any number of dates) into the store."""
        self._write_versions(df)

    def publish(self, version: DataFrame, feature_date: str | None = None, refresh_latest: bool = True) -> str:
        """Write one run's rows as its dated version, then refresh latest.

        An empty version is refused before anything is written.  When the
        caller knows the run's ``feature_date`` the rows are written under
        that date; otherwise the version must hold exactly one date.  Returns
        the feature_date written.
        """
        if version.isEmpty():
            raise ValueError("refusing to publish an empty feature version")
        if feature_date is None:
            dates = [r[0] for r in version.select(DATE_COLUMN).distinct().limit(2).collect()]
            if len(dates) != 1:
                raise ValueError(f"a version holds exactly one feature_date, got {dates}")
            feature_date = dates[0]
        else:
            version = version.withColumn(DATE_COLUMN, F.lit(feature_date))
        self._write_versions(version)
        log.info("published feature version %s to %s", feature_date, self.versions_path)
        if refresh_latest:
            self.write_latest(feature_date)
        return feature_date

    def write_latest(self, feature_date: str) -> None:
        """Replace latest with the committed rows of ``feature_date``."""
        self.version(feature_date).write.mode("overwrite").parquet(self.latest_path)

    def newest_date(self) -> str | None:
        """The greatest feature_date, compared as a date."""
        row = self.versions().agg(F.max_by(DATE_COLUMN, F.to_date(F.col(DATE_COLUMN))).alias("d")).first()
        return row["d"] if row else None

    def rebuild_latest(self) -> str | None:
        """Rebuild latest from the newest committed version (after a stop between writes)."""
        newest = self.newest_date()
        if newest is not None:
            self.write_latest(newest)
        return newest

    # -- reporting -------------------------------------------------------------

    def summary(self) -> DataFrame:
        """Per version: rows written, its feature columns and the stored size in bytes."""
        files = self.spark.read.schema(schemas.FEATURES).parquet(self.versions_path).select(
            DATE_COLUMN, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
        )
        per_file = files.groupBy(DATE_COLUMN, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
        totals = per_file.groupBy(DATE_COLUMN).agg(F.sum("rows").alias("rows_written"), F.sum("size").alias("size_bytes"))
        # One short row per version: each may have columns of its own.
        dates = [row[DATE_COLUMN] for row in totals.select(DATE_COLUMN).collect()]
        names = [(day, ", ".join(c for c in self._columns_of(day) if c not in METADATA_COLUMNS)) for day in dates]
        columns = self.spark.createDataFrame(names, f"{DATE_COLUMN} string, feature_columns string")
        return totals.join(columns, DATE_COLUMN).select(DATE_COLUMN, "rows_written", "feature_columns", "size_bytes")
