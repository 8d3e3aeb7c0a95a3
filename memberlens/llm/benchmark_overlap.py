"""Find benchmark passages in training documents with a positional inverted index.

The index holds (word, document, position).  For each benchmark item the rarest
words of every window, and for near matches of the whole item, are looked up first;
their positions, less their offset in the item, must agree on one alignment of item
and document.  Only such alignments are compared word by word.  Postings are counted by
alignment before they are shuffled.

Only built-in SQL functions run.  Null and empty texts have no words and no
hits; repeated items and documents are treated one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import materialize

WINDOW_WORDS = 10
ANCHORS = 2
NEAR_SHARE = 0.8
# The texts to compare are told from the others by a bit map of so many places.
MAP_PLACES = 1 << 26
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters a-z and all characters beyond ASCII."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), "")


def benchmark_passages(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct word sequences of the benchmark with the ids of the items that have them."""
    return (
        benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("passage"))
        .where(F.size("passage") > 0)
        .groupBy("passage")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("passage_id", F.xxhash64("passage"))
    )


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The index entries of the given words: ``term`` (a word's hash), ``doc_id``, ``position``."""
    entries = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "word"))
    return entries.select("doc_id", "position", F.xxhash64("word").alias("term")).join(terms, "term", "left_semi")


def _anchors(passages: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """Per passage, the positions of rare words by which it is looked up; ``needed`` of them must align.

    For exact matches these are the rarest words of each window.  A window with a word
    that no document has can't occur and gets none.  A near match may miss some words:
    of as many words and ``ANCHORS`` more, at least ``ANCHORS`` are in place, so the rarest
    ones of the passage are taken, and words that no document has count among the missed.
    """
    terms = passages.select("passage_id", F.size("passage").alias("length"), F.posexplode("passage").alias("offset", "word"))
    terms = terms.select("passage_id", "length", "offset", F.xxhash64("word").alias("term"))
    vocabulary = terms.select("term").distinct()
    counts = (
        documents.select(F.explode(words(F.col("text"))).alias("word"))
        .select(F.xxhash64("word").alias("term"))
        .join(vocabulary, "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    first, last = F.greatest(F.lit(0), F.col("offset") - (window - 1)), F.least("offset", F.greatest(F.lit(0), F.col("length") - window))
    terms = terms.join(counts, "term", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    in_window = terms.where("frequency > 0").withColumn("start", F.explode(F.sequence(first, last)))
    by_window = Window.partitionBy("passage_id", "start")
    size = F.least(F.col("length"), F.lit(window))
    exact = (
        in_window.withColumns(
            {"present": F.count(F.lit(1)).over(by_window), "rank": F.row_number().over(by_window.orderBy("frequency", "offset"))}
        )
        .where((F.col("present") == size) & (F.col("rank") <= ANCHORS))
    )
    missed = F.col("length") - F.ceil(NEAR_SHARE * F.col("length"))
    by_passage = Window.partitionBy("passage_id").orderBy("frequency", "offset")
    near = terms.withColumn("rank", F.row_number().over(by_passage)).where(
        (missed > 0) & (F.col("rank") <= missed + ANCHORS) & (F.col("frequency") > 0)
    )
    columns = ["passage_id", "term", "offset", F.least(F.lit(ANCHORS), "length").alias("needed")]
    return exact.select(*columns).union(near.select(*columns)).distinct()


def _aligned_run(passage: Column, document: Column, shift: Column) -> Column:
    """For each word of a passage laid over a document at ``shift``: '1' where they agree, else '0'."""
    before = F.greatest(F.lit(0), -shift)
    laid = F.slice(document, shift + before + 1, F.size(passage) - before)
    agree = F.zip_with(F.slice(passage, before + 1, F.size(passage)), laid, lambda a, b: F.when(a == b, "1").otherwise("0"))
    return F.concat(F.repeat(F.lit("0"), before), F.array_join(agree, ""))


def _marked(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with ``_marked``, which is true for every ``doc_id`` of ``found`` and for few others.

    The bit map has a fixed size, so it can be sent to the texts however many ids are found.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_PLACES)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = found.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    mark = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return (
        documents.withColumn("_bucket", bucket)
        .join(F.broadcast(maps), "_bucket", "left")
        .withColumn("_marked", mark)
        .drop("_bucket", "_bits")
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, matches_only: bool = False) -> DataFrame:
    """Per document (``doc_id``, ``text``): which of its words lie in a benchmark passage, and in whose.

    A passage occurs where ``window`` consecutive words of it (all, if it has
    fewer) stand in the document.  Adds ``n_words``, ``hit_positions`` (sorted word
    positions), ``hit_items`` (ids as text, sorted) and ``near_items`` (items with at
    least ``NEAR_SHARE`` of their words in place on one alignment, exact or not).
    With ``matches_only`` documents that share no rare words with an item are left out.
    """
    passages = benchmark_passages(benchmark)
    # Written first, so that its true size decides how the index is joined with it.
    anchors = materialize(_anchors(passages, documents, window))
    alignments = (
        _postings(documents, anchors.select("term").distinct())
        .join(anchors, "term")
        .groupBy("doc_id", "passage_id", (F.col("position") - F.col("offset")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("found"), F.min("needed").alias("needed"))
        .where(F.col("found") >= F.col("needed"))
        .join(passages, "passage_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("passage", "items", "shift")).alias("_alignments"))
    )
    alignments = materialize(alignments)
    # Few documents have any; only their texts are joined, the others never leave the scan.
    marked = _marked(documents, alignments)
    aligned = marked.where("_marked").join(alignments, "doc_id", "inner" if matches_only else "left")
    if not matches_only:
        aligned = aligned.unionByName(marked.where("not _marked"), allowMissingColumns=True)
    compared = (
        aligned.withColumn("_words", words(F.col("text")))
        .withColumn(
            "_runs",
            F.transform(
                F.coalesce("_alignments", F.array()),
                lambda a: F.struct(a["items"], a["shift"], _aligned_run(a["passage"], F.col("_words"), a["shift"]).alias("agree")),
            ),
        )
        .withColumn("_hits", F.transform("_runs", lambda r: F.struct(r["items"], _hit_positions(r, window).alias("positions"))))
    )
    near = F.filter("_runs", lambda r: F.length(F.replace(r["agree"], F.lit("0"), F.lit(""))) >= NEAR_SHARE * F.length(r["agree"]))
    return compared.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "hit_positions": F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda h: h["positions"])))),
            "hit_items": _item_ids(F.filter("_hits", lambda h: F.size(h["positions"]) > 0)),
            "near_items": _item_ids(near),
        }
    ).drop("_marked", "_alignments", "_words", "_runs", "_hits")


def _item_ids(found: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda f: f["items"]))))


def _hit_positions(run: Column, window: int) -> Column:
    """Document positions of the words inside a full window of agreement."""
    length = F.length(run["agree"])
    size = F.least(length, F.lit(window))
    starts = F.filter(
        F.sequence(F.lit(0), length - size), lambda at: F.substring(run["agree"], at + 1, size) == F.repeat(F.lit("1"), size)
    )
    return F.flatten(F.transform(starts, lambda at: F.sequence(run["shift"] + at, run["shift"] + at + size - 1)))
