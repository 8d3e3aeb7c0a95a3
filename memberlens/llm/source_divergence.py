"""Measure how far the vocabulary of each source departs from the others of its language.

Per language, the counts of terms by source form a matrix.  Most of it is zero, and
smoothing gives all zeros of a source one share.  Each strip of the matrix (some
terms, all sources) is held as a quadtree.  Pairs of quadrants over the same terms
are walked down together: two that are all zero are priced by one multiplication,
others are split until they are leaves, whose cells are compared one by one.

Terms are runs of letters: A-Z in lower case, a-z and everything outside ASCII.  Only
terms in at least ``LEAST_DOCUMENTS`` documents of a language count.  Shares are whole
numbers of a billion, so all results are exact whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.word_hashing import text_buffer
from memberlens.session import materialize

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SHARES = 1_000_000_000

# A task compares about this many cells of a matrix; a leaf has LEAF x LEAF cells.
STRIP_CELLS = 1 << 22
LEAF = 8
# Terms are counted in pieces of about so many bytes of text.
PIECE_BYTES = 8 << 20

PIECE = "lang string, term string, docs long, count long, cells array<struct<source: string, count: long>>"
# Letters in lower case; every other character is 0.
_LETTERS = np.array([code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 0 for code in range(256)], dtype=np.uint8)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, bounds = text_buffer(batch["text"])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + PIECE_BYTES, side="right")) - 1)
            yield _count_piece(batch.slice(low, high - low))
            low = high


def _count_piece(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term of a language by source; a null term has the sources themselves."""
    langs, sources = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
    many = len(sources.dictionary)
    group = langs.indices.to_numpy().astype(np.int64) * many + sources.indices.to_numpy()
    order = np.argsort(group, kind="stable")
    place = np.empty(len(group), dtype=np.int64)
    place[order] = np.arange(len(group))

    terms, document = _terms(rows["text"])
    # Documents are numbered by language and source, so sorted pairs have each cell's documents side by side.
    pairs, uses = np.unique(terms.indices.to_numpy().astype(np.int64) * len(group) + place[document], return_counts=True)
    term, cell_group = pairs // len(group), group[order][pairs % len(group)]
    cuts = _changes(term, cell_group)
    count, docs = np.add.reduceat(uses, cuts) if len(cuts) else uses, np.diff(np.append(cuts, len(pairs)))
    # Every source of the piece is named once under a null term.
    present = np.unique(group)
    term = np.concatenate([term[cuts], np.full(len(present), -1)])
    cell_group = np.concatenate([cell_group[cuts], present])
    count, docs = (np.concatenate([values, np.zeros(len(present), dtype=np.int64)]) for values in (count, docs))
    starts = _changes(term, cell_group // many)
    cells = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(cell_group % many)), pa.array(count)], ["source", "count"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(term)), pa.int32()), cells)
    names = terms.dictionary.take(pa.array(term[starts], mask=term[starts] < 0)).cast(pa.string())
    return pa.record_batch({
        "lang": langs.dictionary.take(pa.array(cell_group[starts] // many)),
        "term": names,
        **{name: pa.array(np.add.reduceat(values, starts)) for name, values in (("docs", docs), ("count", count))},
        "cells": lists,
    })


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the text that each is in."""
    data, bounds = text_buffer(texts)
    data = _LETTERS[data]
    inside = data > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    starts[begins] = inside[begins]
    first = np.flatnonzero(starts)
    letters = data[inside]
    offsets = np.append(np.cumsum(inside)[first] - 1, len(letters)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.searchsorted(bounds, first, side="right") - 1


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row always does."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1])


def term_cells(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How often each source of a language has each term that is in enough of the language's documents.

    ``everywhere`` is the term's count in the language.  A null term, counted 0 times, names every source.
    """
    named = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # All that follows is grouped by language and term first, so only this window shuffles.
    same_term = Window.partitionBy("lang", "term")
    pieces = named.mapInArrow(_count, PIECE).withColumns(
        {"in_docs": F.sum("docs").over(same_term), "everywhere": F.sum("count").over(same_term)}
    )
    terms = pieces.where((F.col("in_docs") >= least_documents) | F.col("term").isNull())
    cells = terms.select("lang", "term", "everywhere", F.inline("cells"))
    return cells.groupBy("lang", "term", "everywhere", "source").agg(F.sum("count").alias("count"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 and the smoothed share of a count, in billionths; decimals, as the product may pass 64 bits."""
    smoothed = (count + 1).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)")
    return 1 + F.call_function("div", smoothed, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of ``documents`` (``lang``, ``source``, ``text``) departs from the others of its language.

    Per ``lang`` and ``source``, rows of two parts with ``item``, ``value`` and ``rank`` (greatest
    value first, then by item): ``pair`` has every other source, ``term`` the terms that
    the source uses more than its language does, the ``top_terms`` strongest.  The value
    is the squared difference of the two shares over the other's share.  Null columns
    count as empty texts.  A language of one source has no pairs; without documents there
    are no rows.
    """
    found = materialize(term_cells(documents, least_documents))
    cells = found.where("term is not null")
    terms = cells.select("lang", "term", "everywhere").distinct()
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = materialize(totals.join(langs, "lang", "left").fillna(0, ["terms", "lang_total"]))
    return _ranked(_pair_values(cells, groups), "pair").unionByName(_ranked(_term_values(cells, groups), "term", top_terms))


def _ranked(values: DataFrame, part: str, limit: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _term_values(cells: DataFrame, groups: DataFrame) -> DataFrame:
    joined = cells.join(groups, ["lang", "source"])
    shares = joined.withColumns(
        {"p": _share(F.col("count"), F.col("total"), F.col("terms")), "q": _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))}
    )
    return shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))


def _pair_values(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The value of every ordered pair of sources, summed over all kept terms."""
    zero = groups.withColumn("zero", _share(F.lit(0), F.col("total"), F.col("terms")))
    # Sources of a language are numbered, the largest first, so that the zeros lie together.
    numbered = zero.withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "source")) - 1)
    numbered = materialize(numbered)
    strips = numbered.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count(F.lit(1)) / STRIP_CELLS)).cast("int").alias("strips"))
    strip = F.pmod(F.xxhash64("term"), "strips").cast("int").alias("strip")
    cells = cells.join(strips, "lang").join(numbered, ["lang", "source"])
    cells = cells.select("lang", strip, "row", F.xxhash64("term").alias("column"), _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"))
    # Every strip also gets each source's share of an absent term, as a row without a column.
    absent = numbered.join(strips, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("strip"), "row", F.lit(None).cast("long").alias("column"), F.col("zero").alias("share")
    )
    sums = cells.unionByName(absent).groupBy("lang", "strip").applyInArrow(_compare_strip, "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    first = numbered.select("lang", F.col("row").alias("a"), "source")
    second = numbered.select("lang", F.col("row").alias("b"), F.col("source").alias("item"))
    return sums.join(first, ["lang", "a"]).join(second, ["lang", "b"]).select("lang", "source", "item", "value")


class CountTree:
    """A matrix of shares as a quadtree over rows and columns, cells without a count being zero."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, absent: np.ndarray, width: int) -> None:
        self.absent, self.width = absent, width
        self.height = len(absent)
        levels = max(0, int(np.ceil(np.log2(max(self.height, width, 1) / LEAF))))
        down, across = -(-self.height // LEAF), -(-width // LEAF)
        # Only leaves with a count are stored; the levels above tell which quadrants have any.
        places = (rows // LEAF) * across + columns // LEAF
        filled, at = np.unique(places, return_inverse=True)
        self.leaf = np.full((down, across), -1, dtype=np.int64)
        self.leaf.flat[filled] = np.arange(len(filled))
        padded = np.concatenate([absent, np.ones(down * LEAF - self.height, dtype=np.int64)]).reshape(down, LEAF)
        self.cells = np.repeat(padded[filled // across][:, :, None], LEAF, axis=2)
        self.cells[at, rows % LEAF, columns % LEAF] = shares
        self.absent_leaf = padded
        self.any = [self.leaf >= 0]
        for _ in range(levels):
            below = self.any[-1]
            below = np.pad(below, [(0, below.shape[0] % 2), (0, below.shape[1] % 2)])
            self.any.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])

    def pair_sums(self) -> np.ndarray:
        """For each ordered pair of rows, the gaps of their cells summed over all columns."""
        size = len(self.leaf) * LEAF
        # Columns in which both quadrants of a pair are zero, counted by pairs of leaf rows.
        zeros = np.zeros((len(self.leaf), len(self.leaf)), dtype=np.int64)
        sums = np.zeros((size, size), dtype=np.int64)
        top = len(self.any) - 1
        across = np.arange(self.any[top].shape[1])
        pairs = np.stack([grid.ravel() for grid in np.meshgrid(*[np.arange(self.any[top].shape[0])] * 2, across, indexing="ij")])
        for level in range(top, -1, -1):
            a, b, column = pairs
            used = self.any[level][a, column] | self.any[level][b, column]
            self._price(zeros, pairs[:, ~used], level)
            pairs = pairs[:, used]
            if level:
                children = 2 * pairs[:, :, None] + np.stack(np.meshgrid([0, 1], [0, 1], [0, 1], indexing="ij")).reshape(3, 1, 8)
                pairs = children.reshape(3, -1)
                height, width = self.any[level - 1].shape
                pairs = pairs[:, (pairs[0] < height) & (pairs[1] < height) & (pairs[2] < width)]
        self._compare(sums, pairs)
        rows = np.repeat(np.repeat(zeros, LEAF, axis=0), LEAF, axis=1)
        absent = self.absent_leaf.ravel()
        sums += rows * _gaps(absent[:, None], absent[None, :])
        return sums[: self.height, : self.height]

    def _price(self, zeros: np.ndarray, pairs: np.ndarray, level: int) -> None:
        """Add the columns of all-zero quadrant pairs to every pair of leaf rows in them."""
        reach, (height, _) = 1 << level, self.any[level].shape
        a, b, column = pairs
        columns = np.minimum(self.width, (column + 1) * reach * LEAF) - column * reach * LEAF
        here = np.zeros((height, height), dtype=np.int64)
        np.add.at(here, (a, b), columns)
        above = np.arange(len(zeros)) // reach
        zeros += here[np.ix_(above, above)]

    def _compare(self, sums: np.ndarray, pairs: np.ndarray) -> None:
        for low in range(0, pairs.shape[1], 4096):
            a, b, column = pairs[:, low : low + 4096]
            inside = column[:, None] * LEAF + np.arange(LEAF) < self.width
            gaps = _gaps(self._leaves(a, column)[:, :, None, :], self._leaves(b, column)[:, None, :, :])
            blocks = (gaps * inside[:, None, None, :]).sum(axis=3)
            np.add.at(sums.reshape(len(self.leaf), LEAF, len(self.leaf), LEAF), (a, slice(None), b), blocks)

    def _leaves(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        at = self.leaf[row, column]
        absent = np.repeat(self.absent_leaf[row][:, :, None], LEAF, axis=2)
        return np.where((at >= 0)[:, None, None], self.cells[at] if len(self.cells) else absent, absent)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_strip(strip: pa.Table) -> pa.Table:
    """All pairs of sources over the terms of one strip."""
    row, share = (strip[name].to_numpy().astype(np.int64) for name in ("row", "share"))
    absent = np.asarray(strip["column"].is_null())
    zero = np.ones(row.max() + 1, dtype=np.int64)
    zero[row[absent]] = share[absent]
    names, column, uses = np.unique(strip["column"].drop_null().to_numpy(), return_inverse=True, return_counts=True)
    # Terms that most sources use come first, so that the zeros lie together.
    place = np.empty(len(names), dtype=np.int64)
    place[np.argsort(-uses, kind="stable")] = np.arange(len(names))
    sums = CountTree(row[~absent], place[column], share[~absent], zero, len(names)).pair_sums()
    a, b = np.nonzero(~np.eye(len(zero), dtype=bool))
    lang = pa.array([strip["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "value": pa.array(sums[a, b])})
