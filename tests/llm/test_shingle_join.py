"""Groups of near copies: equal to all pairs near the threshold, and the work kept to texts that may have a partner."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from memberlens.llm import shingle_join
from memberlens.session import BATCH_ROWS, READ_ROWS


def _made_up_text(rng: random.Random, words: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(words)]


def _components(texts: list[list[str]]) -> list[int]:
    sets = [{tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} for words in texts]
    groups = list(range(len(sets)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
    return groups


def test_groups_near_the_threshold_equal_all_pairs(spark):
    # Made-up texts; each has cut, lengthened or changed copies on both sides of the threshold.
    rng = random.Random(5)
    texts = []
    for size in (6, 7, 8, 9, 12, 16, 17, 24, 31, 40, 52, 68, 100, 204, 404):
        words = _made_up_text(rng, size)
        shingles = size - 4
        texts.append(words)
        for missing in {shingles // 4 - 1, shingles // 4, shingles // 4 + 1} - {-1, 0}:
            texts.append(words[missing:])
        for more in {shingles // 3, shingles // 3 + 1} - {0}:
            texts.append(words + _made_up_text(rng, more))
        for changes in range(1, 1 + max(1, shingles // 28) + 1):
            changed = list(words)
            for n in range(changes):
                changed[(2 * n + 1) * size // (2 * changes)] = f"new{rng.randrange(10**6)}"
            texts.append(changed)
    rng.shuffle(texts)
    documents = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {row["doc_id"]: row["component_id"] for row in shingle_join.near_duplicate_groups(documents).collect()}
    expected = _components(texts)
    assert found == dict(enumerate(expected)) and 15 < len(set(expected)) < len(texts)


def test_only_texts_that_may_have_a_partner_are_listed(spark, monkeypatch):
    # Made-up texts without anything in common, and one near copy.
    rng = random.Random(6)
    texts = [_made_up_text(rng, 200) for _ in range(300)]
    texts.append([*texts[0], "more"])
    listed = []

    def counted(entries):
        listed.append({row["set_id"] for row in entries.select("set_id").distinct().collect()})
        return shared(entries)

    shared = shingle_join._shared
    monkeypatch.setattr(shingle_join, "_shared", counted)
    documents = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    groups = {row["doc_id"]: row["component_id"] for row in shingle_join.near_duplicate_groups(documents).collect()}
    assert groups == {n: n % 300 for n in range(301)}
    assert listed == [{0, 300}]


def test_memory_does_not_grow_with_the_batch():
    # One batch of 24 MB of made-up text.
    rng = np.random.default_rng(7)
    texts = [" ".join(map(str, rng.integers(10**6, size=350))) for _ in range(10_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    keys = shingle_join._Keys(np.zeros(1 << shingle_join.SKETCH_BITS, dtype=np.uint8), 20)
    tracemalloc.start()
    rows = sum(part.num_rows for part in keys.entries([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == sum(1 + (350 - 4) // 4 for _ in texts)
    assert peak < 100_000_000


def test_texts_are_read_in_small_batches(spark, monkeypatch):
    summaries = shingle_join._summaries

    def checked(batches):
        def small():
            for batch in batches:
                assert batch.num_rows <= 1000
                yield batch

        return summaries(small())

    monkeypatch.setattr(shingle_join, "_summaries", checked)
    usual = spark.conf.get(BATCH_ROWS)
    documents = spark.range(0, 2500, 1, 1).selectExpr("id as doc_id", "concat('text ', id div 2) as text")
    groups = {row["doc_id"]: row["component_id"] for row in shingle_join.near_duplicate_groups(documents).collect()}
    assert groups == {n: n - n % 2 for n in range(2500)}
    assert spark.conf.get(BATCH_ROWS) == usual


def test_long_texts_are_read_from_files_few_at_a_time(spark, monkeypatch):
    linked_sets, read = shingle_join._linked_sets, []

    def noted(documents):
        read.append(int(spark.conf.get(READ_ROWS)))
        return linked_sets(documents)

    monkeypatch.setattr(shingle_join, "_linked_sets", noted)
    usual = spark.conf.get(READ_ROWS)
    documents = spark.createDataFrame([(1, "one text"), (2, "one text")], "doc_id long, text string")
    assert [row["component_id"] for row in shingle_join.near_duplicate_groups(documents).collect()] == [1, 1]
    assert read[0] <= 512 and spark.conf.get(READ_ROWS) == usual
