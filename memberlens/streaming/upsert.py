"""A keyed upsert sink for streaming aggregates.

Streaming aggregates in "update" mode emit, per micro-batch, the full current
value of every key that changed.  ``KeyedUpsert`` writes each micro-batch to a
folder of its own and never touches the others.  A batch that is replayed after
a stop replaces just its own folder, so a stop at any moment loses nothing.
Readers take each key's row from the newest batch that has it.

``merge`` folds finished batches into one table, so that readers need not go
through all of them.  It deletes nothing: the batches it covers are no longer
read, and whoever owns the table may remove them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = T.StructField("batch_id", T.LongType())
MERGE_SCHEMA = T.StructType([T.StructField("up_to", T.LongType()), T.StructField("folder", T.StringType())])


def stream_source_path(path: str) -> str:
    """A glob naming exactly ``path``, so one file or a folder can be streamed.

    The file stream source needs a folder or a pattern; turning the last
    character into a one-character class keeps the match to the same entry.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class KeyedUpsert:
    """A Parquet table under ``path`` that holds the newest row of each key.

    A table belongs to one stream: its batch ids tell which row is newer, so a
    stream that starts over with an empty checkpoint needs a new table.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path
        self.keys = keys
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the newest batch."""
        return self._newest(self._rows(spark)).select(*self.schema.names)

    def merge(self, spark: SparkSession) -> None:
        """Write the newest rows of all finished batches as one table.

        May run beside the stream: a batch starts only when the one before it is
        finished, so every batch but the newest is whole.
        """
        rows = self._rows(spark)
        newest = rows.agg(F.max("batch_id")).first()[0]
        if newest is None or newest == 0:
            return
        folder = f"{self.path}/merged/{uuid.uuid4().hex}"
        self._newest(rows.where(F.col("batch_id") < newest)).write.parquet(folder)
        # Readers follow this record, so they see the merged table only once it is whole.
        spark.createDataFrame([(newest - 1, folder)], MERGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/merges")

    def _rows(self, spark: SparkSession) -> DataFrame:
        """Rows of the last merged table and of the batches after it, with the batch each is from."""
        stored = T.StructType([*self.schema.fields, BATCH])
        changes = spark.read.schema(stored).parquet(f"{self.path}/changes")
        merged = self._last_merge(spark)
        if merged is None:
            return changes
        return changes.where(F.col("batch_id") > merged["up_to"]).unionByName(spark.read.schema(stored).parquet(merged["folder"]))

    def _last_merge(self, spark: SparkSession) -> Row | None:
        try:
            return spark.read.schema(MERGE_SCHEMA).parquet(f"{self.path}/merges").orderBy(F.desc("up_to")).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [name for name in self.schema.names if name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct("batch_id", *values)).alias("newest"))
        return newest.select(*self.keys, "newest.*")
