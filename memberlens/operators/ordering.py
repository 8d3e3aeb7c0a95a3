"""Gap-free row numbers in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order keys (a normal
distributed sort) and staged as a table, which fixes each row's partition and its
index inside it.  A row's position is its partition's offset - the row count
of all earlier partitions, from a table with one row per partition - plus its
index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import materialize

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], position: str = "position", parts: int | None = None) -> DataFrame:
    """``df`` with a 1-based, gap-free ``position`` column following ``order``."""
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mid"))
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition, so always small enough to broadcast.
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")).alias("__offset"),
    )
    index = F.col("__mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return ordered.join(F.broadcast(offsets), on="__part", how="inner").select(
        (F.col("__offset") + index + F.lit(1)).cast("long").alias(position), *df.columns
    )
