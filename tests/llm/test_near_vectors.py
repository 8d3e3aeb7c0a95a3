"""Near copies among made-up vectors against all pairs."""

import numpy as np
import pytest

from memberlens.llm import near_vectors


def plain_groups(rows, threshold=0.93):
    """n_links and component of each row: every pair of usable rows of one label is compared."""
    def unit(vector):
        usable = vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        return np.array(vector) / np.linalg.norm(vector) if usable else None

    units = [None if label is None or vec_id is None else unit(vector) for vec_id, vector, label in rows]
    linked = [
        [n for n, other in enumerate(units) if n != m and one is not None and other is not None and rows[n][2] == rows[m][2] and one @ other >= threshold]
        for m, one in enumerate(units)
    ]
    groups = [row[0] for row in rows]
    for _ in rows:
        groups = [min([groups[m], *(groups[n] for n in others)]) if others else groups[m] for m, others in enumerate(linked)]
    return [(row[0], len(others), group) for row, others, group in zip(rows, linked, groups, strict=True)]


@pytest.mark.parametrize("cell, block, visitors", [(2000, 4096, 65_536), (15, 10, 12)])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, cell, block, visitors):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "VISITORS", visitors)
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((150, 12))
    near = centres[:20].repeat(6, axis=0) + 0.06 * chance.standard_normal((120, 12))
    chain = [[float(np.cos(step / 4)), float(np.sin(step / 4)), *[0.0] * 10] for step in range(12)]
    vectors = [*centres.tolist(), *near.tolist(), *chain, *[centres[0].tolist()] * 30]
    rows = [(1000 - n, vector, n % 2 if n < 150 else (n // 6) % 2) for n, vector in enumerate(vectors)]
    rows += [(1, None, 0), (2, [0.0] * 12, 0), (3, [float("nan")] * 12, 0), (4, [None, *[1.0] * 11], 0), (5, centres[0].tolist(), None), (6, [float("inf")] * 12, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors.near_duplicate_vectors(table).collect()
    assert sorted((row["vec_id"], row["n_links"], row["component_id"]) for row in found) == sorted(plain_groups(rows))
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in found)


def test_odd_tables_have_a_defined_result(spark):
    schema = "vec_id long, embedding array<float>, label string, kept int"
    rows = [(None, [1.0, 0.0], "a", 1), (7, [1.0, 0.0], "a", 1), (7, [1.0, 0.0], "a", 1), (8, [2.0, 0.1], "a", 1), (9, [1.0], "a", 1), (3, [1.0, 0.0], "b", 1)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 0, None, True), (7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False), (9, 0, 9, True), (3, 0, 3, True)], key=str)
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame(rows[:1], schema)).collect()[0]["n_links"] == 0


def test_cells_are_visited_by_rising_cost():
    chance = np.random.default_rng(4)
    first, second = chance.random(9), chance.random(7)
    visited = list(near_vectors.multi_sequence(first, second, 0.8))
    costs = [first[a] + second[b] for a, b in visited]
    assert costs == sorted(costs) and set(visited) == {(a, b) for a in range(9) for b in range(7) if first[a] + second[b] <= 0.8}


def test_the_index_reaches_its_target_recall():
    chance = np.random.default_rng(6)
    units = chance.standard_normal((4000, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = chance.standard_normal(units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    partners = 0.95 * units + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    index = near_vectors.fit_index(units[:2000], 8, 0.93, 0.99)
    visits = list(index.visits(units[2000:]))
    met = np.mean([home in cells for home, cells in zip(index.home(partners[2000:]).tolist(), visits, strict=True)])
    assert met >= 0.98 and np.mean([len(cells) for cells in visits]) < 40
