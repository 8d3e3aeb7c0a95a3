"""Approximate nearest neighbours by cosine: an NN-descent graph and greedy search on it.

Equal vectors are one node with many members, so copies cost nothing.  The graph
starts from small blocks of vectors on the same side of random planes.  Then, round
after round, the neighbours of each node are compared with each other (a neighbour's
neighbour is likely a neighbour) until hardly any list improves.  A search walks
from a query's entry nodes to the neighbours of its best nodes until none is better.

Every valid vector is indexed.  Vectors that are null, all zero or have a null or
non-finite component take no part.  Ties go to the smaller id.  All vectors must have
the same length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from memberlens.session import materialize

NEIGHBOURS = 28
BLOCK_NODES = 600
PLANES = 4
ROUNDS = 8
SETTLED = 0.01
BEAM = 200
WIDTH = 40
EDGE = "node long, neighbour long, score double"


def valid_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", _unit(_matrix(a)), _unit(_matrix(b))))


def _edges(node: list[np.ndarray], neighbour: list[np.ndarray], score: list[np.ndarray]) -> pa.Table:
    kinds = np.int64, np.int64, np.float64
    return pa.table({
        name: np.concatenate([np.zeros(0, dtype=kind), *parts])
        for name, kind, parts in zip(("node", "neighbour", "score"), kinds, (node, neighbour, score), strict=True)
    })


def _link_block(block: pa.Table) -> pa.Table:
    """Each node's nearest others in a block of bounded size."""
    ids, unit = block["node"].to_numpy(), _unit(_matrix(block["vector"]))
    if len(ids) < 2:
        return _edges([], [], [])
    near = unit @ unit.T
    np.fill_diagonal(near, -np.inf)
    take = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-near, take - 1, axis=1)[:, :take]
    return _edges([np.repeat(ids, take)], [ids[best].ravel()], [np.take_along_axis(near, best, axis=1).ravel()])


def _compare_neighbours(table: pa.Table) -> pa.Table:
    """For many centres at once: pairs of a centre's neighbours that improve one of their own lists."""
    order = np.argsort(table["centre"].to_numpy(), kind="stable")
    centre, ids, floor = (table[name].to_numpy()[order] for name in ("centre", "node", "floor"))
    unit = _unit(_matrix(table["vector"]))[order]
    cuts = np.flatnonzero(np.concatenate([[True], centre[1:] != centre[:-1], [True]]))
    node, neighbour, score = [], [], []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        near = unit[low:high] @ unit[low:high].T
        np.fill_diagonal(near, -np.inf)
        left, right = np.nonzero(near > floor[low:high, None] + 1e-12)
        node.append(ids[low + left])
        neighbour.append(ids[low + right])
        score.append(near[left, right])
    return _edges(node, neighbour, score)


def _best(edges: DataFrame, by: str, keep: int) -> DataFrame:
    first = Window.partitionBy(by).orderBy(F.desc("score"), "neighbour")
    return edges.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep).drop("rank")


def _side(normals: np.ndarray) -> Callable[[str], Column]:
    """Numbers the cell between planes in which a vector lies."""

    @F.arrow_udf("long")
    def side(vectors: pa.Array) -> pa.Array:
        return pa.array(((_matrix(vectors) @ normals) > 0) @ (1 << np.arange(normals.shape[1], dtype=np.int64)))

    return side


def _blocks(nodes: DataFrame, count: int, dimensions: int) -> DataFrame:
    """Nodes with block keys: the sides of random planes they lie on; a crowded side is split by a hash."""
    # All nodes of a small table are one block, without a plane that would keep opposite vectors apart.
    planes = int(np.ceil(np.log2(max(1, count / BLOCK_NODES))))
    random = np.random.default_rng(7)
    dealt = None
    for turn in range(PLANES):
        normals = random.standard_normal((dimensions, planes))

        part = nodes.select("node", "vector", F.lit(turn).alias("turn"), _side(normals)("vector").alias("side"))
        dealt = part if dealt is None else dealt.unionByName(part)
    dealt = materialize(dealt)
    crowds = dealt.groupBy("turn", "side").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK_NODES)).alias("splits"))
    return dealt.join(crowds, ["turn", "side"]).withColumn("split", F.pmod(F.xxhash64("node", "turn"), "splits"))


def build_graph(nodes: DataFrame) -> DataFrame:
    """The nearest-neighbour lists (``node``, ``neighbour``, ``score``) of ``nodes`` (``node``, ``vector``)."""
    count = nodes.count()
    first = nodes.first()
    if first is None:
        return nodes.sparkSession.createDataFrame([], EDGE)
    blocks = _blocks(nodes, count, len(first["vector"]))
    found = blocks.select("turn", "side", "split", "node", "vector").groupBy("turn", "side", "split").applyInArrow(_link_block, EDGE)
    graph = materialize(_best(found.groupBy("node", "neighbour").agg(F.max("score").alias("score")), "node", NEIGHBOURS))
    buckets = max(8, count // 2000)
    for _ in range(ROUNDS):
        # A popular node lists only its best admirers, so no comparison grows with its fame.
        admirers = _best(graph.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "score"), "node", NEIGHBOURS)
        around = graph.unionByName(admirers).select(F.col("node").alias("centre"), F.col("neighbour").alias("node")).distinct()
        floors = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= NEIGHBOURS, F.min("score")).otherwise(-2.0).alias("floor"))
        known = nodes.join(floors, "node", "left").withColumn("floor", F.coalesce("floor", F.lit(-2.0)))
        members = around.join(known, "node").withColumn("bucket", F.pmod(F.xxhash64("centre"), F.lit(buckets)))
        better = members.select("bucket", "centre", "node", "floor", "vector").groupBy("bucket").applyInArrow(_compare_neighbours, EDGE)
        merged = graph.withColumn("new", F.lit(0)).unionByName(better.withColumn("new", F.lit(1)))
        merged = merged.groupBy("node", "neighbour").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        merged = materialize(_best(merged, "node", NEIGHBOURS))
        changed = merged.agg(F.sum("new")).first()[0] or 0
        graph = merged.drop("new")
        if changed <= SETTLED * NEIGHBOURS * count:
            break
    return graph


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, entries: DataFrame) -> DataFrame:
    """The best nodes found for each query: ``query_id``, ``neighbour``, ``score``.

    ``queries`` has ``query_id`` and ``vector``; ``entries`` the nodes (``query_id``,
    ``neighbour``) from which each search starts.
    """
    ways = materialize(graph.select("node", "neighbour").unionByName(
        _best(graph.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "score"), "node", NEIGHBOURS).select("node", "neighbour")
    ).distinct())
    target = nodes.select(F.col("node").alias("neighbour"), F.col("vector").alias("theirs"))

    def scored(pairs: DataFrame) -> DataFrame:
        met = pairs.join(queries, "query_id").join(target, "neighbour")
        return met.select("query_id", "neighbour", cosine("vector", "theirs").alias("score"), F.lit(False).alias("seen"))

    beam = materialize(scored(entries))
    while True:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("seen", F.desc("score"), "neighbour"))
        ranked = materialize(beam.withColumn("open", ~F.col("seen") & (place <= WIDTH)))
        opened = ranked.where("open")
        if opened.isEmpty():
            return beam.drop("seen")
        ahead = opened.select("query_id", F.col("neighbour").alias("node")).join(ways, "node").select("query_id", "neighbour").distinct()
        fresh = scored(ahead.join(ranked, ["query_id", "neighbour"], "left_anti"))
        kept = ranked.select("query_id", "neighbour", "score", (F.col("seen") | F.col("open")).alias("seen"))
        beam = materialize(_best(kept.unionByName(fresh), "query_id", BEAM))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows found for every row where ``is_query`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors = materialize(valid_vectors(vectors).withColumn("is_query", is_query))
    # A query can be a member itself, so one more than asked for is enough of each node.
    members = vectors.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= count + 1)
    members = materialize(members.withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))))
    nodes = materialize(members.where("place = 1").select("node", "vector"))
    asked = vectors.where("is_query").join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "node", "vector")
    asked = materialize(asked)
    found = search_graph(build_graph(nodes), nodes, asked.select("query_id", "vector"), asked.select("query_id", F.col("node").alias("neighbour")))
    rows = found.join(members.select(F.col("node").alias("neighbour"), "vec_id"), "neighbour").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
