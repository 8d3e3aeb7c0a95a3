"""Link texts whose word-shingle sets have a Jaccard similarity of 0.75 or more.

Texts with equal sets are one set from the start.  Then sets without a partner are
set aside: in one order of all shingles, rare ones first, two similar sets have several
of their first shingles in common, so a set with fewer shared ones is linked with
nothing.  That takes eight bytes for each of these shingles, and neither texts nor
whole sets move.

The join of the sets left is size-aware.  Small sets are keyed by pairs of their
rarest shingles: two similar sets share such a pair.  Large sets, for which pairs
would be too many, are keyed by single rare shingles, whose inverted lists are
scanned.  The boundary is where both cost the same for this corpus.  "Rare" follows
a count sketch of fixed size; any order is exact, a good one keeps common passages
out of the keys.

Lists are scanned three times.  First each set is compared with neighbours and with
the middle of its list, which joins large groups of near copies at linear cost; sets
that are still apart then meet other partners in each list, at linear cost again.  Then
all pairs are compared that are not connected yet and whose sizes, places in the
lists and parities still allow the similarity.  No pair is left out, so components
are exact.

Words are runs of non-whitespace, A-Z in lower case.  A text of fewer than five
words is one shingle; null and wordless texts have none and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from memberlens.operators.components import connected_components
from memberlens.llm.word_hashing import mix, text_parts, word_hashes
from memberlens.session import materialize, small_batches

SHINGLE_WORDS = 5
SKETCH_BITS = 20
SLICE_BITS = 14
# The texts to compare are picked out in the scan by a filter of so many bits.
FILTER_BITS = 1 << 26
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)

# Each of a set's parity bits tells whether an odd number of its shingles falls on that bit.
PARITY_BITS = 256
PARITIES = [f"odd_{n}" for n in range(PARITY_BITS // 64)]
SUMMARY = "doc_id long, n_shingles long, low long, high long, slice int, counts binary"
ENTRY = f"key long, set_id long, size int, place int, small boolean, {' long, '.join(PARITIES)} long"
PAIR = "a long, b long"

# A set of n shows n // SPARE more of its first shingles than the one that a similar set must share.
SPARE = 8
PART_BYTES = 1 << 19
BUCKET_SHINGLES = 1_000_000
_LOW_HALF = np.uint64(0xFFFFFFFF)


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words, bounds = word_hashes(batch["text"])
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for place, factor in enumerate(_PLACES):
        runs += words[place : place + len(runs)] * factor
    runs = mix(runs)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= SHINGLE_WORDS:
            yield np.unique(runs[low : high - SHINGLE_WORDS + 1])
        elif high > low:
            yield mix((words[low:high] * _PLACES[: high - low]).sum(keepdims=True) + np.uint64(high - low))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _overlap_needed(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """The least intersection of sets of these sizes that is three quarters of their union."""
    return -(-3 * (a + b) // 7)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A set's parity bits as 64-bit numbers."""
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size and fingerprint; then this task's share of the count sketch, in slices."""
    sketch = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    for batch in batches:
        for part in text_parts(batch, PART_BYTES):
            sets = list(shingle_sets(part))
            sizes = np.array([len(shingles) for shingles in sets], dtype=np.int64)
            # A closing zero gives empty sets at the end a place to sum from.
            every = np.concatenate([*sets, np.zeros(1, dtype=np.uint64)])
            sketch += np.bincount((every[:-1] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(sketch))
            starts = np.cumsum(sizes) - sizes
            low_print, high_print = (np.add.reduceat(v, starts).view(np.int64) for v in (every, mix(every * _PLACES[0])))
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            columns = part["doc_id"], pa.array(sizes), pa.array(low_print), pa.array(high_print), *none
            yield pa.RecordBatch.from_arrays(list(columns), [field.split()[0] for field in SUMMARY.split(", ")])
    parts = [(*[None] * 4, at, part.tobytes()) for at, part in enumerate(np.split(sketch, 1 << (SKETCH_BITS - SLICE_BITS))) if part.any()]
    yield _rows(parts, SUMMARY)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}


def _rows(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    names, kinds = zip(*(part.split() for part in ddl.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def _add_slices(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer(), dtype=np.int64) for part in parts["counts"])
    return pa.table({"slice": pa.array([parts["slice"][0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def _rare_first(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A set's shingles in the order that all sets share."""
    return shingles[np.argsort(levels[shingles >> np.uint64(64 - SKETCH_BITS)], kind="stable")]


class _FirstShingles:
    """Deals the first shingles of the picked texts' sets into buckets.

    An item holds half of a shingle and half of its set's fingerprint.  Halves that are
    equal by chance can only keep a set that has no partner.
    """

    FLUSHED = 250_000

    def __init__(self, levels: np.ndarray, bits: np.ndarray, buckets: int) -> None:
        self.levels, self.bits, self.buckets = levels, bits, buckets

    def items(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for part in text_parts(_picked(batch, self.bits), PART_BYTES):
                for shingles in shingle_sets(part):
                    size = len(shingles)
                    if size > 1:
                        first = _rare_first(shingles, self.levels)[: size // 4 + 1 + size // SPARE]
                        held.append((first, np.full(len(first), shingles.sum() & _LOW_HALF)))
                        count += len(first)
                if count > self.FLUSHED:
                    yield self._dealt(held)
                    held, count = [], 0
        if held:
            yield self._dealt(held)

    def _dealt(self, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        shingles, sets = map(np.concatenate, zip(*held, strict=True))
        bucket = ((shingles >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        bucket, items = bucket[order], ((shingles << np.uint64(32)) | sets)[order]
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        return _rows([(int(bucket[low]), items[low:high].tobytes()) for low, high in zip(cuts[:-1], cuts[1:], strict=True)], "bucket int, items binary")


def _shared_items(bucket: pa.Table) -> pa.Table:
    """The set of every item in this bucket whose shingle another item has too."""
    items = np.sort(np.concatenate([np.frombuffer(part.as_buffer(), dtype=np.uint64) for part in bucket["items"]]))
    same = (items[1:] >> np.uint64(32)) == (items[:-1] >> np.uint64(32))
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return pa.table({"half": (items[shared] & _LOW_HALF).astype(np.int64)})


def _texts_with_partners(documents: DataFrame, sets: DataFrame, levels: np.ndarray, n_shingles: int) -> DataFrame:
    """One text of each set that may be similar to another set, and of few others.

    Similar sets of sizes m <= n have at least 3 n / 4 shingles in common, so the first
    1 + m // SPARE of these are among the first n // 4 + 1 + n // SPARE of either.
    """
    dealt = _FirstShingles(levels, _filter_of(sets.select(F.col("set_id").alias("doc_id"))), 1 + n_shingles // BUCKET_SHINGLES)
    texts = documents.where("doc_id is not null").select("doc_id", "text", _filter_place().alias("place"))
    shared = texts.mapInArrow(dealt.items, "bucket int, items binary").groupBy("bucket").applyInArrow(_shared_items, "half long")
    shared = shared.groupBy("half").agg(F.count(F.lit(1)).alias("n_shared"))
    halves = sets.select(F.col("set_id").alias("doc_id"), "n_shingles", F.col("low").bitwiseAND(F.lit(int(_LOW_HALF))).alias("half"))
    met = halves.join(shared, "half").where(f"n_shared >= 1 + (n_shingles - n_shingles div 4) div {SPARE}")
    return texts.mapInArrow(_PickedTexts(_filter_of(met)).rows, "doc_id long, text string")


class _Keys:
    """Turns a set into keys that every similar set shares at least one of."""

    def __init__(self, levels: np.ndarray, small_size: int) -> None:
        self.levels, self.small_size = levels, small_size

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of each text's set, under the text's id."""
        for batch in batches:
            for part in text_parts(batch, PART_BYTES):
                columns: list[list[np.ndarray]] = [[] for _ in ENTRY.split(", ")]
                for doc, shingles in zip(part["doc_id"].to_pylist(), shingle_sets(part), strict=True):
                    odd = _parities(shingles)
                    for keys, places, small in self._keys(shingles):
                        n = len(keys)
                        same = (np.full(n, value) for value in odd)
                        values = keys.view(np.int64), np.full(n, doc), np.full(n, len(shingles), np.int32), places.astype(np.int32), np.full(n, small), *same
                        for column, value in zip(columns, values, strict=True):
                            column.append(value)
                if columns[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], [field.split()[0] for field in ENTRY.split(", ")])

    def _keys(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        size = len(shingles)
        least = -(-3 * size // 4)
        if least < 2:
            return
        rare = _rare_first(shingles, self.levels)
        if size <= self.small_size:
            first, second = np.triu_indices(size - least + 2, 1)
            yield mix(rare[first] * _PLACES[1] + rare[second]), second - 1, True
        if 4 * size > 3 * self.small_size:
            places = np.arange(size - least + 1)
            yield rare[places], places, False


def small_size_boundary(sketch: np.ndarray) -> int:
    """The size up to which a set's pairs of rare shingles cost less than scanning its inverted lists.

    A set of n has n / 4 + 1 lists and about half the square of that in pairs; the
    sketch tells how many other sets a list holds on average.
    """
    counts = sketch[sketch > 0].astype(np.float64)
    expected = max(0.0, (counts**2).sum() / counts.sum() / max(1.0, np.median(counts)) - 1) if len(counts) else 0.0
    return int(4 * min(8.0, 1 + 2 * (1 + expected)))


def _whole_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The entries of batches sorted by key, cut between keys, without keys that only one set has.

    ``list`` numbers the keys of a block from 0.
    """
    held: dict[str, np.ndarray] = {}
    for table in _then_none(_gathered(batches)):
        if table is not None:
            values = {name: table[name].to_numpy() for name in table.column_names}
            held = {name: np.concatenate([held[name], added]) for name, added in values.items()} if held else values
        if not held or not len(held["key"]):
            continue
        keys = held["key"]
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        end = len(keys) if table is None else cuts[-1]
        lengths = np.diff(np.concatenate([cuts, [len(keys)]]))
        shared = np.repeat(lengths > 1, lengths)
        shared[end:] = False
        if shared.any():
            block = {name: values[shared] for name, values in held.items()}
            yield block | {"list": np.unique(block["key"], return_inverse=True)[1]}
        held = {name: values[end:] for name, values in held.items()}


def _gathered(batches: Iterable[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.Table]:
    """The batches in tables of at least so many rows, but for the last one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(part.num_rows for part in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _then_none(tables: Iterable[pa.Table]) -> Iterator[pa.Table | None]:
    yield from tables
    yield None


def _possible(run: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, small_size: int) -> np.ndarray:
    """Whether the pairs can be similar, if this is the first key that they share."""
    sizes, left = run["size"].astype(np.int64), run["size"].astype(np.int64) - run["place"]
    fits = np.minimum(left[a], left[b]) >= _overlap_needed(sizes[a], sizes[b])
    # Every bit in which two sets differ takes a shingle that only one of them has.
    differ = sum(np.bitwise_count((run[name][a] ^ run[name][b]).view(np.uint64)).astype(np.int64) for name in PARITIES)
    fits &= differ <= sizes[a] + sizes[b] - 2 * _overlap_needed(sizes[a], sizes[b])
    # Pairs of two small sets are found by their own keys.
    return fits & (run["small"][a] | (np.maximum(sizes[a], sizes[b]) > small_size))


def _pair_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
    joined = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(joined[:, 0])), pa.array(np.ascontiguousarray(joined[:, 1]))], ["a", "b"])


class _Scan:
    """Reads inverted lists and gives the pairs to compare."""

    BATCH = 500_000

    def __init__(self, small_size: int, every: bool) -> None:
        self.small_size, self.every = small_size, every

    def pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for block in _whole_lists(batches):
            for a, b in self._unconnected(block) if self.every else self._nearby(block):
                keep = _possible(block, a, b, self.small_size)
                if "component" in block:
                    keep &= block["component"][a] != block["component"][b]
                if keep.any():
                    ids = np.stack([block["set_id"][a[keep]], block["set_id"][b[keep]]], axis=1)
                    held.append(np.sort(ids, axis=1))
                    count += len(ids)
                if count > self.BATCH:
                    yield _pair_batch(held)
                    held, count = [], 0
        yield _pair_batch(held)

    @staticmethod
    def _nearby(block: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each entry of a list with the next one and with the middle one, in two orders."""
        sets = block["set_id"].astype(np.uint64)
        if "component" in block:
            # Every list has an order of its own, so that a set meets other partners in each.
            orders = (mix(sets * _PLACES[0] + block["key"].astype(np.uint64)),)
        else:
            orders = (block["size"], mix(sets))
        for by in orders:
            order = np.lexsort((block["set_id"], by, block["list"]))
            lists = block["list"][order]
            same = lists[1:] == lists[:-1]
            yield order[:-1][same], order[1:][same]
            starts = np.searchsorted(lists, np.arange(lists[-1] + 1))
            middle = order[(starts + np.append(starts[1:], len(lists))) // 2][lists]
            apart = middle != order
            yield order[apart], middle[apart]

    @staticmethod
    def _unconnected(block: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a list that lie in different components and are close enough in size."""
        order = np.lexsort((block["size"], block["list"]))
        lists, groups = block["list"][order], block["component"][order]
        starts = np.searchsorted(lists, np.arange(lists[-1] + 2))
        mixed = np.minimum.reduceat(groups, starts[:-1]) != np.maximum.reduceat(groups, starts[:-1])
        for low, high in zip(starts[:-1][mixed], starts[1:][mixed], strict=True):
            sizes = block["size"][order[low:high]].astype(np.int64)
            ends = np.searchsorted(sizes, 4 * sizes // 3, side="right") + low
            for at, end in enumerate(ends, start=low):
                others = order[at + 1 : end][groups[at + 1 : end] != groups[at]]
                if len(others):
                    yield np.full(len(others), order[at]), others


def _filter_place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def _filter_of(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets all the given ``doc_id`` through, and few others."""
    place = _filter_place() + 1
    buckets = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in buckets.toLocalIterator():  # at most FILTER_BITS
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[(row["bucket"] - 1) * len(part) : row["bucket"] * len(part)] = part
    return bits


def _picked(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The texts that a filter lets through."""
    place = batch["place"].to_numpy()
    return batch.filter(pa.array((bits[place >> 3] >> (place & 7) & 1).astype(bool)))


class _PickedTexts:
    """The texts that a filter lets through, or their shingle sets."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _picked(batch, self.bits).select(["doc_id", "text"])

    def sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _set_rows(_picked(batch, self.bits))


def _set_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batch, PART_BYTES):
        yield _rows([(doc, s.tobytes()) for doc, s in zip(part["doc_id"].to_pylist(), shingle_sets(part), strict=True)], "set_id long, shingles binary")


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    found = []
    for left, right in zip(a, b, strict=True):
        left, right = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (left, right))
        both = np.sort(np.concatenate([left, right]))
        common = int((both[1:] == both[:-1]).sum())
        found.append(100 * common >= 75 * (len(left) + len(right) - common))
    return pa.array(found, pa.bool_())


def similar_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs of set ids whose texts' shingle sets are similar enough; no other text leaves the scan."""
    pairs = materialize(pairs.distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.where("doc_id is not null").select("doc_id", "text", _filter_place().alias("place"))
    sets = texts.mapInArrow(_PickedTexts(_filter_of(wanted)).sets, "set_id long, shingles binary")
    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.join(first, "a").join(second, "b").where(_similar("shingles_a", "shingles_b")).select("a", "b")


def _linked_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Written tables: each text's set by size and fingerprint, the id of each set, and the component of each linked one."""
    summary = materialize(documents.mapInArrow(_summaries, SUMMARY))
    sketch = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    slices = summary.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(_add_slices, "slice int, counts binary")
    for row in slices.collect():  # the sketch's fixed size
        sketch[row["slice"] << SLICE_BITS : (row["slice"] + 1) << SLICE_BITS] = np.frombuffer(row["counts"], dtype=np.int64)
    small_size = small_size_boundary(sketch)
    levels = (np.log2(np.maximum(sketch, 1) / max(1.0, float(np.median(sketch))) + 1) * 8).astype(np.uint8)

    sets = materialize(summary.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("set_id")))
    texts = materialize(_texts_with_partners(documents, sets, levels, int(sketch.sum())))
    entries = materialize(_shared(texts.mapInArrow(_Keys(levels, small_size).entries, ENTRY)))
    links = similar_pairs(_by_key(entries).mapInArrow(_Scan(small_size, False).pairs, PAIR), texts)
    groups = materialize(connected_components(links))
    for every in (False, True):
        labelled = entries.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
        more = similar_pairs(_by_key(labelled).mapInArrow(_Scan(small_size, every).pairs, PAIR), texts)
        spanning = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = materialize(connected_components(spanning.unionByName(more)))
    return summary, sets, groups


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``; ids must not repeat): ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest document id that links lead to, the document's own included.
    """
    documents = documents.select("doc_id", "text")
    with small_batches(documents.sparkSession):
        summary, sets, groups = _linked_sets(documents)
    members = summary.where("doc_id is not null").join(sets, ["n_shingles", "low", "high"], "left")
    found = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "set_id", "doc_id").alias("component_id"))


def _by_key(entries: DataFrame) -> DataFrame:
    return entries.repartition("key").sortWithinPartitions("key")


def _shared(entries: DataFrame) -> DataFrame:
    """Only the entries of keys that more than one set has."""
    return _by_key(entries).mapInArrow(_keep_shared, ENTRY)


def _keep_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _whole_lists(batches):
        del block["list"]
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in block.values()], list(block))
