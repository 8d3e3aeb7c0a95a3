"""Periodic runs against a version that tries every period, on made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens.llm.periodic_runs import SquareCatcher, find_runs, periodic_runs, strongest_run, without_repeats


def every_run(words, exponent, shortest):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(shortest, exponent * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(chance):
    letters = "abcde"[: chance.choice([1, 2, 3, 5])]
    words = []
    for _ in range(chance.randint(0, 6)):
        unit = chance.choices(letters, k=chance.randint(1, 20))
        words += unit * chance.randint(1, 7) + unit[: chance.randint(0, len(unit))]
    return words


@pytest.mark.parametrize("exponent, shortest", [(2, 1), (3, 6), (4, 6)])
def test_runs_equal_those_of_every_period(exponent, shortest):
    chance = random.Random(exponent)
    for _ in range(400):
        words = made_up_words(chance)
        assert find_runs(words, exponent, shortest) == every_run(words, exponent, shortest)


def test_words_may_arrive_in_pieces():
    chance = random.Random(5)
    for _ in range(100):
        words = [ord(word) for word in made_up_words(chance)]
        catcher = SquareCatcher()
        at = 0
        while at < len(words):
            size = chance.randint(1, 9)
            catcher.append(np.array(words[at : at + size]))
            at += size
        assert catcher.runs() == every_run(words, 4, 6)


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs(["na"] * 200_000) == [(0, 200_000, 1)]


def test_texts_collapse_to_one_period_and_odd_texts_have_no_runs(spark):
    texts = ["say " + "ha Ho\n" * 5 + "end", None, "", " \t", "no repeats here at all today", "a A a A a A a", "x " * 6 + "y z " * 5]
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    found = rows.select("n", periodic_runs(F.col("text")).alias("found")).select("n", "found", strongest_run(F.col("found.runs")).alias("best"))
    read = {row["n"]: ([tuple(run) for run in row["found"]["runs"]], row["found"]["collapsed"], row["best"] and tuple(row["best"])) for row in found.collect()}
    assert read[0] == ([(1, 10, 2)], "say ha Ho end", (1, 10, 2))
    assert read[1] == read[2] == read[3] == ([], "", None)
    assert read[4] == ([], texts[4], None) and read[5] == ([], texts[5], None)
    assert read[6] == ([(0, 6, 1), (6, 10, 2)], "x y z", (0, 6, 1))
    assert rows.limit(0).select(periodic_runs(F.col("text"))).collect() == []


def test_overlapping_runs_drop_a_word_once():
    words = list("aaaaaaab" * 4)
    assert "".join(without_repeats(words, find_runs(words))) == "".join(
        word for at, word in enumerate(words) if not any(start + period <= at < start + length for start, length, period in every_run(words, 4, 6))
    )
