"""Source divergence against plain sums over the whole matrix, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from memberlens.llm import source_divergence as divergence


def plain_divergence(rows, least, top):
    terms, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        terms[lang, source].update(found)
        documents[lang].update(set(found))
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        kept = [term for term, count in documents[lang].items() if count >= least]
        everywhere = sum((terms[lang, source] for source in sources), Counter())
        share = {}
        for name, counts in [(None, everywhere), *((source, terms[lang, source]) for source in sources)]:
            total = sum(counts[term] for term in kept)
            share[name] = {term: 1 + 10**9 * (counts[term] + 1) // (total + len(kept)) for term in kept}
        gap = lambda a, b, term: (share[a][term] - share[b][term]) ** 2 // share[b][term]
        for source in sources:
            pairs = [(-sum(gap(source, other, term) for term in kept), other) for other in sources - {source}]
            strong = [(-gap(source, None, term), term) for term in kept if terms[lang, source][term] and share[source][term] > share[None][term]]
            for part, values, limit in (("pair", pairs, None), ("term", strong, top)):
                ordered = sorted(values, key=lambda value: (value[0], value[1].encode()))[:limit]
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return result


@pytest.mark.parametrize("strip_cells, piece", [(1 << 22, 1 << 24), (150, 40)])
def test_divergence_equals_plain_sums(spark, monkeypatch, strip_cells, piece):
    monkeypatch.setattr(divergence, "STRIP_CELLS", strip_cells)
    monkeypatch.setattr(divergence, "PIECE_BYTES", piece)
    chance = random.Random(3)
    words = [f"{a}{b}" for a in "aàbcdé" for b in "xyzÉW"]
    rows = [
        (lang, f"s{chance.randint(0, sources)}", " ".join(chance.choices(words[: chance.randint(1, 30)], k=chance.randint(0, 12))))
        for lang, sources in (("en", 11), ("de", 3), ("it", 0))
        for _ in range(60)
    ]
    rows += [(None, None, None), ("", "", "Ab1ab AB-ab"), ("en", None, "x"), ("en", "no terms", "12 34"), ("fr", "a", "seul"), ("fr", "b", None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), 3, 5)
    listed = [tuple(row) for row in found.collect()]
    assert len(listed) == len(set(listed)) and set(listed) == plain_divergence(rows, 3, 5)
    assert found.sparkSession.createDataFrame([], "lang string, source string, text string").transform(divergence.source_divergence).count() == 0


@pytest.mark.parametrize("height, width, filled", [(1, 1, 0.5), (3, 40, 0.1), (20, 500, 0.02), (37, 9, 0.6), (70, 1, 0.0), (5, 0, 0.0)])
def test_the_tree_prices_every_pair_of_rows(height, width, filled):
    chance = np.random.default_rng(7)
    absent = chance.integers(1, 1000, height)
    row, column = np.nonzero(chance.random((height, width)) < filled)
    shares = chance.integers(1000, 10**9, len(row))
    full = np.repeat(absent[:, None], width, axis=1)
    full[row, column] = shares
    expected = ((full[:, None] - full[None]) ** 2 // full[None]).sum(axis=2) if width else np.zeros((height, height))
    assert (divergence.CountTree(row, column, shares, absent, width).pair_sums() == expected).all()
