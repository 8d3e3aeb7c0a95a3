"""Nearest neighbours of a few vectors: every other vector is found, opposite ones too."""

import pytest
from pyspark.sql import functions as F

from memberlens.llm.neighbour_graph import nearest_neighbours


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([(1.0, 0.0), (-1.0, 0.0)], {0: [1], 1: [0]}),
        ([(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)], {0: [1, 3, 2], 1: [0, 2, 3], 2: [1, 3, 0], 3: [0, 2, 1]}),
        ([(1.0, 0.0), (0.0, 0.0), None], {}),
    ],
)
def test_a_small_table_gives_all_candidates(spark, vectors, expected):
    rows = spark.createDataFrame([(n, vector and list(vector)) for n, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in sorted(nearest_neighbours(rows, F.lit(True)).collect(), key=lambda row: (row.query_id, row["rank"])):
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == expected
