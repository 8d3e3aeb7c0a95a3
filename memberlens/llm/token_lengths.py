"""Exact token-length statistics of a corpus from one small histogram.

Documents are counted by their encoded length; suffix sums over that histogram
then give, for every context limit, how many documents and tokens fit, how many
tokens remain after truncation, and every quantile - without another pass over
the texts.  The histogram has one row per distinct length, so it is bounded by
the longest document, not by the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import materialize

BLOCK = 4096


def length_histogram(documents: DataFrame, length: Column) -> DataFrame:
    """Documents per encoded length: ``n_tokens``, ``n_docs``.  A null length counts as 0."""
    return documents.groupBy(F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))


def context_table(histogram: DataFrame) -> DataFrame:
    """For each length as a context limit, what fits and what truncation keeps.

    Columns: ``context_limit``, ``n_docs`` (of exactly that length), ``docs_longer``,
    ``tokens_total``, ``tokens_truncated`` (all documents cut to the limit) and
    ``share_within`` (documents no longer than the limit: the limit is the
    quantile of that share).  An empty histogram gives an empty table.
    """
    # Written once: both steps below read it, and the texts must not be encoded twice.
    histogram = materialize(histogram)
    sizes = histogram.withColumns({"block": F.floor(F.col("n_tokens") / BLOCK), "tokens": F.col("n_tokens") * F.col("n_docs")})
    # Suffix sums in two steps: over whole blocks (a handful of rows), then inside each block.
    blocks = sizes.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_docs").over(every).alias("all_docs"),
        F.sum("block_tokens").over(every).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_docs") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))
    longer_tokens = F.col("later_tokens") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        sizes.join(blocks, "block")
        .withColumns({"docs_longer": longer, "longer_tokens": longer_tokens})
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_docs",
            "docs_longer",
            F.col("all_tokens").alias("tokens_total"),
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_truncated"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any limit, whether or not a document has that length: ``docs_longer``, ``tokens_truncated``."""
    return histogram.agg(
        F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("n_docs"))), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("tokens_truncated"),
    )
