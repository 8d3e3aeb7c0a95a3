"""Group near copies among embeddings with an inverted multi-index.

Each vector is scaled to length one and cut in two halves.  Each half has a codebook
of its own, learned from a bounded sample; the pair of nearest codewords names the
vector's cell in the product grid.  A partner may lie in another cell.  So every
vector visits cells in the order of the least squared move that would bring it there
(the sum of one cost per half, walked by the multi-sequence method), until as many
partners as ``target_recall`` asks for are expected behind it.  What it meets is
verified by cosine in double precision.

Equal vectors are one vector with a number of copies.  Cells are cut into blocks of
bounded size, and so are their visitors, so a crowded cell is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from memberlens.operators.components import connected_components
from memberlens.session import materialize

THRESHOLD = 0.93
TARGET_RECALL = 0.999
# The codebooks are learned from at most this many vectors.
SAMPLE = 20_000
# A cell of the largest label holds about so many vectors; a task compares blocks of BLOCK with VISITORS.
CELL = 2000
BLOCK, VISITORS = 4096, 65_536
MOST_CODEWORDS = 256


@dataclass
class CellIndex:
    """Two codebooks (codewords x half the dimension) and the greatest squared move to a visited cell."""

    books: list[np.ndarray]
    reach: float

    def home(self, units: np.ndarray) -> np.ndarray:
        """The cell of each vector of length one."""
        first, second = (_distances(half, book).argmin(axis=1) for half, book in zip(_halves(units), self.books, strict=True))
        return first * len(self.books[1]) + second

    def costs(self, units: np.ndarray) -> list[np.ndarray]:
        """Per half, the squared distance from each vector to the border of each codeword's region; 0 at home."""
        result = []
        for half, book in zip(_halves(units), self.books, strict=True):
            distances = _distances(half, book)
            nearest = distances.argmin(axis=1)
            apart = np.sqrt(np.maximum(_distances(book, book), 1e-30))[nearest]
            result.append(((distances - distances.min(axis=1, keepdims=True)) / (2 * apart)) ** 2)
        return result

    def visits(self, units: np.ndarray) -> Iterator[list[int]]:
        """For each vector the cells within reach, nearest first."""
        for first, second in zip(*self.costs(units), strict=True):
            yield [a * len(self.books[1]) + b for a, b in multi_sequence(first, second, self.reach)]


def multi_sequence(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Pairs of places by rising sum of their costs, up to ``limit``; both lists are walked only as far as needed."""
    orders = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    waiting = [(first[orders[0][0]] + second[orders[1][0]], 0, 0)]
    while waiting:
        cost, a, b = heapq.heappop(waiting)
        if cost > limit:
            return
        yield orders[0][a], orders[1][b]
        # Each pair is reached from the one before it in the second list, or in the first if there is none.
        if b + 1 < len(second):
            heapq.heappush(waiting, (first[orders[0][a]] + second[orders[1][b + 1]], a, b + 1))
        if b == 0 and a + 1 < len(first):
            heapq.heappush(waiting, (first[orders[0][a + 1]] + second[orders[1][0]], a + 1, 0))


def _halves(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (units.shape[1] + 1) // 2
    return units[:, :middle], units[:, middle:]


def _distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ book.T + (book**2).sum(axis=1), 0)


def _codebook(points: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    """k-means; a codeword that loses all its points stays where it is."""
    book = points[chance.choice(len(points), size, replace=False)]
    for _ in range(15):
        nearest = _distances(points, book).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def fit_index(sample: np.ndarray, codewords: int, threshold: float, target_recall: float) -> CellIndex:
    """Learn codebooks from vectors of length one and set the reach for the target recall.

    The reach is measured on made-up partners of the sample in random directions, each
    exactly at the threshold, where partners are hardest to find.
    """
    chance = np.random.default_rng(11)
    index = CellIndex([_codebook(half, min(codewords, len(sample)), chance) for half in _halves(sample)], 0.0)
    aside = chance.standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-30)
    cells = index.home(threshold * sample + np.sqrt(1 - threshold**2) * aside)
    first, second = index.costs(sample)
    rows = np.arange(len(sample))
    moves = first[rows, cells // len(index.books[1])] + second[rows, cells % len(index.books[1])]
    index.reach = float(np.quantile(moves, target_recall, method="higher"))
    return index


def _units(vectors: pa.Array) -> np.ndarray:
    """List column to a matrix of vectors of length one, in double precision."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label whose cosine is at least ``threshold`` are linked; ``n_links``
    counts the others linked with a vector, ``component_id`` is the smallest id that links lead
    to and ``kept`` tells whether it is the vector's own.  Vectors without a label, an id
    or a direction (null, zero, or with a null or non-finite component), and those of another
    length than most, are linked with nothing.  A repeated row is one more vector; different
    vectors of one id share their links.
    """
    vector = F.col("embedding")
    usable = _comparable(vector) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    length = vectors.where(usable).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    # Two hashes tell equal vectors.
    digest = F.struct(F.col("label").cast("string"), F.xxhash64(vector), F.xxhash64(F.reverse(vector), F.lit(1)))
    usable &= F.size(vector) == (length["n"] if length else 0)
    rows = vectors.select("vec_id", "label", vector, F.when(usable, digest).alias("digest"))
    distinct = rows.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").cast("string").alias("label"), F.first("embedding").alias("embedding")
    )
    distinct = materialize(distinct)
    found = distinct.select("digest", "id", "copies", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    if length:
        met = materialize(_meetings(_placed(distinct, threshold, target_recall)).mapInArrow(_Compare(threshold), MET))
        links = met.groupBy("id").agg(F.sum("links").alias("links"))
        groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
        found = found.select("digest", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    found = found.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    joined = rows.select("vec_id", "digest").join(found, "digest", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def _placed(distinct: DataFrame, threshold: float, target_recall: float) -> DataFrame:
    """Each vector with its cell and the later cells that it visits; the earlier ones' vectors visit it."""
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = distinct.orderBy(F.xxhash64("digest"), "id").limit(SAMPLE).select("embedding").toArrow()
    codewords = int(min(MOST_CODEWORDS, np.ceil(np.sqrt(most / CELL))))
    index = fit_index(_units(sample["embedding"]), codewords, threshold, target_recall)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch["embedding"])
            homes = index.home(units)
            later = [[cell for cell in cells if cell > home] for cells, home in zip(index.visits(units), homes.tolist(), strict=True)]
            added = pa.array(homes, pa.int32()), pa.array(later, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "home", "later"])

    columns = distinct.select("label", "id", "copies", "embedding")
    cells = StructField("home", IntegerType()), StructField("later", ArrayType(IntegerType()))
    return materialize(columns.mapInArrow(place, StructType([*columns.schema, *cells])))


def _meetings(placed: DataFrame) -> DataFrame:
    """Blocks of vectors, each followed by the vectors to compare with it; ``meeting`` tells blocks apart."""
    visits = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "later")))
    blocks = placed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    parts = visits.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / VISITORS).cast("int").alias("parts"))
    cells = materialize(blocks.join(parts, ["label", "cell"]))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def one_of(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), count)

    residents = placed.withColumn("cell", F.col("home")).join(cells, ["label", "cell"]).withColumns({"block": one_of("blocks", 1), "part": each("parts")})
    visitors = visits.join(cells, ["label", "cell"]).withColumns({"block": each("blocks"), "part": one_of("parts", 2)})
    meeting = F.concat_ws("/", "cell", "block", "part", "label").alias("meeting")
    both = [
        side.select(meeting, F.lit(visits).alias("visits"), (F.col("home") == F.col("cell")).alias("at_home"), "id", "copies", "embedding")
        for side, visits in ((residents, False), (visitors, True))
    ]
    return both[0].unionByName(both[1]).repartition("meeting").sortWithinPartitions("meeting", "visits")


MET = "id long, links long, root long"


class _Compare:
    """Compares the vectors of each block with its visitors; of two in one cell the one with the smaller id visits.

    For each linked vector: how many it is linked with, and a vector that links lead to.
    """

    VISITORS_AT_ONCE = 1024

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, block = None, []
        for batch in batches:
            names = batch["meeting"].to_numpy(zero_copy_only=False)
            visits = batch["visits"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((names[1:] != names[:-1]) | (visits[1:] != visits[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(names)], strict=True):
                if low == high:
                    continue
                if names[low] != meeting:
                    meeting, block = names[low], []
                if not visits[low]:
                    block.append(self._read(batch.slice(low, high - low)))
                    continue
                if len(block) > 1:
                    block = [tuple(map(np.concatenate, zip(*block, strict=True)))]
                for start in range(low, high, self.VISITORS_AT_ONCE):
                    yield self._links(block[0], self._read(batch.slice(start, min(self.VISITORS_AT_ONCE, high - start))))

    @staticmethod
    def _read(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return *(rows[name].to_numpy(zero_copy_only=False) for name in ("id", "copies", "at_home")), _units(rows["embedding"])

    def _links(self, block: tuple[np.ndarray, ...], visitors: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        (ids, copies, _, units), (other_ids, other_copies, at_home, other_units) = block, visitors
        near = (other_units @ units.T >= self.threshold) & (~at_home[:, None] | (other_ids[:, None] < ids))
        others, here = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(others, here)]
        nodes = np.concatenate([other_ids[others], ids[here]])
        links = np.concatenate([near @ copies[here], other_copies[others] @ near])
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64)), pa.array(_roots(near, nodes))], ["id", "links", "root"])


def _roots(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each row and each column of ``near`` is connected with; ``nodes`` names rows, then columns."""
    rows, columns = nodes[: len(near)], nodes[len(near) :]
    greatest = np.iinfo(np.int64).max
    while len(nodes):
        lower = np.minimum(rows, np.where(near, columns, greatest).min(axis=1))
        columns = np.minimum(columns, np.where(near, lower[:, None], greatest).min(axis=0))
        if (lower == rows).all():
            break
        rows = lower
    return np.concatenate([rows, columns])
