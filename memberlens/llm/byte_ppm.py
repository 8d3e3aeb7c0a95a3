"""Score texts by prediction by partial matching over bytes, learnt from the whole corpus.

The byte-context trie of order five is kept as counts of six-byte runs: a run's
last byte is the symbol, the bytes before it are its context, and shorter contexts
are the run's suffixes.  A symbol is coded in the longest context that has seen it.
Each context that has not costs an escape (half of the distinct symbols it has, of
its count), and the symbols it has seen are excluded from the shorter contexts.

Neither the trie nor the vocabulary is ever in one place.  Documents are taken in
chunks; a chunk asks for the runs and words that it holds, the answers are computed
where each part of the counts lies, and come back to the chunk.  What one task
holds is bounded by a chunk, a part of the counts, or one two-byte context.

Texts are lower-cased (A-Z).  Null and empty texts have only their end.  Document
ids must not repeat; with no training text, all bytes are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.word_hashing import lowered, text_buffer, text_parts, word_hashes
from memberlens.session import materialize, small_batches

ORDER = 5
CHUNK_DOCUMENTS = 8192
BLOCK = 1 << 19
# Marks the bytes before a text and its end; no UTF-8 text contains it.
EDGE = 255
# Word keys have the top bit set, byte runs do not.
WORD = np.uint64(1 << 63)

ASKED = "chunk long, part int, keys binary, counts binary"
COUNTED = "context int, keys binary, counts binary, tokens long, types long"
PRICED = "part int, keys binary, prices binary"
ANSWERED = "chunk long, keys binary, prices binary, counts binary"
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_documents(documents: DataFrame, trained: Column) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``); learn from those where ``trained`` is true.

    ``score`` is the log10 probability of the lower-cased text and its end.
    ``base_score`` is that of its words and end under a smoothed unigram model of the
    same training texts; ``n_known`` of its ``n_tokens`` occur in them, and
    ``train_tokens`` is how many they hold.
    """
    chunked = _chunks(documents.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained")))
    # A part of the counts is about as large as what a chunk asks for.
    parts = max(8, documents.count() // CHUNK_DOCUMENTS)
    with small_batches(documents.sparkSession):
        asked = materialize(chunked.mapInArrow(_Asking(parts), ASKED))
    counted = materialize(asked.groupBy("part").applyInArrow(_count_part, COUNTED))
    totals = counted.agg(F.sum("tokens"), F.sum("types")).first()
    endings = documents.where(trained).count()
    tokens, types = (totals[0] or 0) + endings, (totals[1] or 0) + bool(endings)

    runs = counted.where(F.col("context") >= 0)
    pairs = np.zeros((256, 256), dtype=np.int64)
    for row in runs.groupBy("context").applyInArrow(_count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]  # at most 65,536 rows
    pricing, scoring = _Pricing(pairs, parts), _Scoring(tokens, types, endings)

    def price(table: pa.Table) -> pa.Table:
        return pricing.apply(table)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return scoring.apply(texts, answers)

    priced = runs.groupBy("context").applyInArrow(price, PRICED)
    answered = asked.groupBy("part").cogroup(priced.groupBy("part")).applyInArrow(_answer_part, ANSWERED)
    scored = chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, SCORED)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def _chunks(documents: DataFrame) -> DataFrame:
    """Deal documents into chunks of neighbouring ids.

    Ids mostly follow the storage order, so that a task meets few chunks.  A range
    of ids that is much fuller than the others is split by a hash.
    """
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * CHUNK_DOCUMENTS // max(rows, 1))
    spread = F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)).cast("long")
    full = documents.groupBy(spread.alias("range")).count().where(F.col("count") > 2 * CHUNK_DOCUMENTS)
    full = full.select("range", F.ceil(F.col("count") / CHUNK_DOCUMENTS).alias("splits"))
    split = F.pmod(F.xxhash64("doc_id"), F.coalesce("splits", F.lit(1)))
    # At most one row for every two chunks' worth of documents, none if ids are even.
    return documents.withColumn("range", spread).join(F.broadcast(full), "range", "left").select(
        "doc_id", "text", "trained", (F.col("range") * (1 << 20) + split).alias("chunk")
    )


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Blocks of the column's byte runs, one for each byte and end.

    With each block come the number of its first text and where each of its texts starts in it.
    """
    data, bounds = text_buffer(texts)
    data, count = lowered(data), len(bounds) - 1
    laid = np.full(len(data) + (count + 1) * ORDER + 8, EDGE, dtype=np.uint8)
    starts = bounds[:-1] + ORDER * np.arange(1, count + 1)
    ends = starts + np.diff(bounds)
    for start, end, low, high in zip(starts, ends, bounds[:-1], bounds[1:], strict=True):
        laid[start:end] = data[low:high]
    # Where each text's runs start among all runs.
    first_run = bounds + np.arange(count + 1)
    size = len(data) + (count + 1) * ORDER
    del data
    done = 0
    for low in range(ORDER, size, BLOCK):
        high = min(size, low + BLOCK)
        # The eight bytes from a run's first one on, less the two behind the run.
        run = np.ndarray(high - low, ">u8", laid, low - ORDER, (1,)).astype(np.uint64) >> np.uint64(16)
        counts = laid[low:high] != EDGE
        first, last = np.searchsorted(ends, [low, high])
        counts[ends[first:last] - low] = True
        run = run[counts]
        if len(run):
            text = int(np.searchsorted(first_run, done, side="right")) - 1
            until = int(np.searchsorted(first_run, done + len(run)))
            yield run, text, np.maximum(first_run[text:until] - done, 0)
        done += len(run)


def _sum_by(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and each array's sums for them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], *(np.add.reduceat(w[order], first) if len(first) else w[:0] for w in weights)


def _distinct(keys: np.ndarray, weight: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], weight * np.diff(np.concatenate([first, [len(keys)]]))


def _keys(texts: pa.Array, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct runs and words of a column, and how often its training texts have each."""
    keys, counts = [], []
    for run, text, starts in _runs(texts):
        learn = np.repeat(trained[text : text + len(starts)], np.diff(np.append(starts, len(run))))
        for part, weight in ((run[learn], 1), (run[~learn], 0)):
            found, n = _distinct(part, weight)
            keys.append(found)
            counts.append(n)
    words, bounds = word_hashes(texts)
    learn = np.repeat(trained, np.diff(bounds))
    for part, weight in ((words[learn], 1), (words[~learn], 0)):
        found, n = _distinct(part | WORD, weight)
        keys.append(found)
        counts.append(n)
    return _sum_by(np.concatenate(keys), np.concatenate(counts))


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % parts


def _split(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each part, the places of its keys, in key order."""
    part = _part_of(keys, parts)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for number in range(parts):
        if bounds[number] < bounds[number + 1]:
            yield number, order[bounds[number] : bounds[number + 1]]


class _Asking:
    """Counts each chunk's runs and words; sends them to the part that has their totals."""

    PART_BYTES = 2 << 20

    def __init__(self, parts: int) -> None:
        self.parts = parts

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            chunks = batch["chunk"].to_numpy(zero_copy_only=False)
            met = set(np.unique(chunks).tolist())
            for chunk in [c for c in held if c not in met]:
                yield self._ask(chunk, *held.pop(chunk))
            for chunk in met:
                for part in text_parts(batch.filter(pa.array(chunks == chunk)), self.PART_BYTES):
                    keys, counts = _keys(part["text"], part["trained"].to_numpy(zero_copy_only=False))
                    if chunk in held:
                        keys, counts = _sum_by(np.concatenate([held[chunk][0], keys]), np.concatenate([held[chunk][1], counts]))
                    held[chunk] = keys, counts
            if sum(len(keys) for keys, _ in held.values()) > 4_000_000:
                for chunk in list(held):
                    yield self._ask(chunk, *held.pop(chunk))
        for chunk in list(held):
            yield self._ask(chunk, *held.pop(chunk))

    def _ask(self, chunk: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        rows = [(chunk, part, _pack(keys[at], True), _pack(counts[at])) for part, at in _split(keys, self.parts)]
        return _batch(rows, ("chunk", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()))


def _batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Numbers as bytes that compress well: steps instead of rising values, and equal places of all numbers together."""
    if rising and len(values):
        values = np.concatenate([values[:1], np.diff(values)])
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def _unpack(packed: pa.Scalar, kind: type, rising: bool = False) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(size, -1)
    values = np.ascontiguousarray(data.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def _read(column: pa.ChunkedArray, kind: type, rising: bool = False) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *(_unpack(row, kind, rising) for row in column)])


def _count_part(asked: pa.Table) -> pa.Table:
    """Totals of a part: its runs by their two-byte context, and for its words how many there are."""
    keys, counts = _sum_by(_read(asked["keys"], np.uint64, True), _read(asked["counts"], np.int64))
    words = np.searchsorted(keys, WORD)
    rows = [(-1, b"", b"", int(counts[words:].sum()), int((counts[words:] > 0).sum()))]
    keys, counts = keys[:words], counts[:words]
    context = (keys >> np.uint64(8)) & np.uint64(0xFFFF)
    order = np.argsort(context, kind="stable")
    found, first = np.unique(context[order], return_index=True)
    for value, at in zip(found, np.split(order, first[1:]) if len(order) else [], strict=True):
        rows.append((int(value), _pack(keys[at], True), _pack(counts[at]), 0, 0))
    fields = ("context", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64())
    return pa.Table.from_batches([_batch(rows, *fields)])


def _count_pairs(runs: pa.Table) -> pa.Table:
    pair, n = _sum_by(_read(runs["keys"], np.uint64, True) & np.uint64(0xFFFF), _read(runs["counts"], np.int64))
    return pa.table({"pair": pair.astype(np.int32), "n": n})


class _Pricing:
    """The log10 probability of every run's last byte after the bytes before it."""

    def __init__(self, pairs: np.ndarray, parts: int) -> None:
        self.pairs, self.parts = pairs, parts

    def apply(self, runs: pa.Table) -> pa.Table:
        keys, counts = _sum_by(_read(runs["keys"], np.uint64, True), _read(runs["counts"], np.int64))
        prices = self.prices(keys, counts)
        rows = [(part, _pack(keys[at], True), _pack(prices[at])) for part, at in _split(keys, self.parts)]
        return pa.Table.from_batches([_batch(rows, ("part", pa.int32()), ("keys", pa.binary()), ("prices", pa.binary()))])

    def prices(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``keys`` share their last two context bytes; all runs with that context are among them."""
        price, open_ = np.zeros(len(keys)), np.ones(len(keys), dtype=bool)
        longer: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        for order in range(ORDER, -1, -1):
            symbols, context, seen = self._level(keys, counts, order)
            n = seen[symbols]
            total, types = np.bincount(context, seen), np.bincount(context, seen > 0)
            here = context[symbols]
            left, left_types = total[here], types[here]
            if longer is not None:
                # What the longer context has seen is excluded here.
                up_symbols, up_context, up_seen = longer
                shorter = np.zeros(len(up_seen), dtype=np.int64)
                shorter[up_symbols] = n
                excluded = np.bincount(up_context, np.where(up_seen > 0, shorter, 0))
                excluded_types = np.bincount(up_context, up_seen > 0)
                left = left - excluded[up_context[up_symbols]]
                left_types = left_types - excluded_types[up_context[up_symbols]]
            hit, miss = open_ & (n > 0), open_ & (n == 0) & (left > 0)
            price[hit] += np.log10((2 * n[hit] - 1) / (2 * left[hit]))
            price[miss] += np.log10(left_types[miss] / (2 * left[miss]))
            open_ &= ~hit
            longer = symbols, context, seen
        price[open_] -= np.log10(max(1, 256 - int((self.pairs.sum(axis=0) > 0).sum())))
        return price.astype(np.float32)

    def _level(self, keys: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's (context, symbol) of this order; the context and count of each of those."""
        if order >= 2:
            suffixes, symbols = np.unique(keys & np.uint64((1 << (8 * order + 8)) - 1), return_inverse=True)
            return symbols, np.unique(suffixes >> np.uint64(8), return_inverse=True)[1], np.bincount(symbols, counts).astype(np.int64)
        # One- and zero-byte contexts reach beyond these keys; all 256 symbols stand for them.
        last = int(keys[0] >> np.uint64(8)) & 255
        seen = self.pairs[last] if order == 1 else self.pairs.sum(axis=0)
        return (keys & np.uint64(255)).astype(np.int64), np.zeros(256, dtype=np.int64), seen


def _answer_part(asked: pa.Table, priced: pa.Table) -> pa.Table:
    """For each chunk, the prices of its runs and the training counts of its words in this part."""
    keys, counts = _sum_by(_read(asked["keys"], np.uint64, True), _read(asked["counts"], np.int64))
    runs = _read(priced["keys"], np.uint64, True)
    order = np.argsort(runs)
    runs, prices = runs[order], _read(priced["prices"], np.float32)[order]
    rows = []
    for chunk, wanted in zip(asked["chunk"], asked["keys"], strict=True):
        wanted = _unpack(wanted, np.uint64, True)
        wanted_runs, wanted_words = np.split(wanted, [np.searchsorted(wanted, WORD)])
        found, known = prices[np.searchsorted(runs, wanted_runs)], counts[np.searchsorted(keys, wanted_words)]
        rows.append((chunk.as_py(), _pack(wanted, True), _pack(found), _pack(known)))
    fields = ("chunk", pa.int64()), ("keys", pa.binary()), ("prices", pa.binary()), ("counts", pa.binary())
    return pa.Table.from_batches([_batch(rows, *fields)])


class _Lookup:
    """Finds the values of many keys, all of which it holds, without sorting them.

    A key that has a place of a table to itself needs no comparison; the others go on to a smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.tables: list[tuple[np.uint64, np.uint64, np.ndarray]] = []
        factor = 0x9E3779B97F4A7C15
        # A chunk read by several tasks has asked for some keys more than once.
        keys, first = np.unique(keys, return_index=True)
        values = values[first]
        while len(keys):
            bits = max(8, int(len(keys)).bit_length() + 1)
            level = np.uint64(factor), np.uint64(64 - bits)
            place = self._places(keys, *level)
            shared = np.bincount(place, minlength=1 << bits)[place] > 1
            table = np.full(1 << bits, np.nan)
            table[place[~shared]] = values[~shared]
            self.tables.append((*level, table))
            keys, values = keys[shared], values[shared]
            factor = factor * 0xD1342543DE82EF95 % (1 << 64)

    @staticmethod
    def _places(keys: np.ndarray, factor: np.uint64, shift: np.uint64) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * factor >> shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), np.nan), None
        for level in self.tables:
            values = level[2][self._places(keys, *level[:2])]
            if left is None:
                found = values
            else:
                found[left] = values
            missing = np.flatnonzero(np.isnan(values))
            keys, left = keys[missing], missing if left is None else left[missing]
            if not len(keys):
                break
        return found


class _Scoring:
    """Adds up what a chunk's texts cost, run by run and word by word."""

    SLICE = 1000

    def __init__(self, tokens: int, types: int, endings: int) -> None:
        self.tokens, self.types, self.endings = tokens, types, endings

    def apply(self, documents: pa.Table, answers: pa.Table) -> pa.Table:
        keys = _read(answers["keys"], np.uint64, True)
        prices = _Lookup(keys[keys < WORD], _read(answers["prices"], np.float32))
        counts = _Lookup(keys[keys >= WORD], _read(answers["counts"], np.int64))
        scored = [self._score(batch, prices, counts) for batch in documents.to_batches(max_chunksize=self.SLICE)]
        return pa.Table.from_batches(scored, schema=_SCORE_SCHEMA)

    def _score(self, batch: pa.RecordBatch, prices: _Lookup, counts: _Lookup) -> pa.RecordBatch:
        texts, size = batch["text"], batch.num_rows
        score = np.zeros(size)
        for run, text, starts in _runs(texts):
            score[text : text + len(starts)] += np.add.reduceat(prices(run), starts)
        found, bounds = word_hashes(texts)
        text = np.repeat(np.arange(size), np.diff(bounds))
        known = counts(found | WORD)
        whole = self.tokens + 0.5 * (self.types + 1)
        base = np.bincount(text, np.log10((known + 0.5) / whole), minlength=size) + np.log10((self.endings + 0.5) / whole)
        n_known = np.bincount(text, known > 0, minlength=size).astype(np.int64) + (self.endings > 0)
        n_tokens = np.diff(bounds).astype(np.int64) + 1
        return pa.record_batch([batch["doc_id"], pa.array(n_tokens), pa.array(n_known), pa.array(base), pa.array(score)], schema=_SCORE_SCHEMA)


_SCORE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)
