"""Tag toxic spans with a linear-chain conditional random field, and score documents by them.

Only whole documents carry labels.  Token labels are drawn from them: a word of a
toxic document is toxic if it, or its beginning, is found in toxic documents and
hardly in others.  The field then learns from those tokens, with the spelling of
each word as features, so that it also tags words that no labelled text has.

Forward-backward marginals run over every word of a text.  The document's score is
the largest of them, and the words above one half are its offending spans.  Texts
of any length are tagged whole.  A null, empty or wordless text scores 0 and has no
spans; without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The field is fitted to at most so many texts of each label, none longer than this.
SAMPLE_PER_LABEL = 1200
SAMPLE_CHARS = 20_000

FEATURES = 1 << 18
STRETCH = 64
REMEMBERED = 400_000
_WORD = re.compile(r"[^\W_]+")
TAGGED = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
TAGGED_DDL = "struct<score: double, spans: array<struct<start: int, end: int>>>"


def _beginnings(word: str) -> set[str]:
    return {word + "$", word[:5], word[:4]} if len(word) > 3 else {word + "$"}


def _features(word: str) -> list[int]:
    """Hashed spelling features: the word, its beginnings and ends, and a constant."""
    parts = ("=" + word, "<" + word[:3], "<" + word[:4], "<" + word[:5], ">" + word[-3:], ">" + word[-4:], "")
    return [crc32(part.encode()) & (FEATURES - 1) for part in parts]


@dataclass
class SpanTagger:
    """A fitted field: feature weights for the toxic state and the scores of state changes."""

    weights: np.ndarray
    changes: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "changes": self.changes, "known": {}}

    def emissions(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set(words)
        new = list(new)
        if new:
            scores = self.weights[np.array([_features(word) for word in new])].sum(axis=1)
            self.known.update(zip(new, scores.tolist(), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.float64, count=len(words))

    def tag(self, texts: Iterable[str | None]) -> list[dict]:
        """The score and offending character spans of each text."""
        texts = [text or "" for text in texts]
        found = [_WORD.findall(text.lower()) for text in texts]
        bounds = np.concatenate([[0], np.cumsum([len(words) for words in found])]).astype(np.int64)
        scores = np.concatenate([np.zeros(0), *(self.emissions(words) for words in found)])
        toxic = marginals(scores, bounds[:-1][np.diff(bounds) > 0], self.changes)
        return [self._spans(text, toxic[low:high]) for text, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True)]

    @staticmethod
    def _spans(text: str, toxic: np.ndarray) -> dict:
        spans: list[dict] = []
        if len(toxic) and toxic.max() >= 0.5:
            lower = text.lower()
            # A few letters change their length in lower case; their texts are matched as they stand.
            for at, match in enumerate(_WORD.finditer(lower if len(lower) == len(text) else text)):
                if at < len(toxic) and toxic[at] >= 0.5:
                    if at and toxic[at - 1] >= 0.5:
                        spans[-1]["end"] = match.end()
                    else:
                        spans.append({"start": match.start(), "end": match.end()})
        return {"score": float(toxic.max()) if len(toxic) else 0.0, "spans": spans}


def marginals(emissions: np.ndarray, starts: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """P(toxic) of every token of many chains laid end to end; ``starts`` are their first tokens.

    A chain step is a 2 x 2 matrix, and a first token's matrix forgets what came
    before.  The whole array is cut into equal blocks that advance side by side: once
    to get each block's product, then again from the right start.
    """
    count = len(emissions)
    if not count:
        return np.zeros(0)
    width = int(np.ceil(np.sqrt(count)))
    blocks = -(-count // width)
    steps = np.zeros((blocks * width, 2, 2))
    steps[:count] = np.exp(changes)
    steps[starts] = 1.0
    weight = np.exp(np.clip(emissions, -30, 30))
    steps[:count, :, 1] *= weight[:, None]
    steps[count:] = np.eye(2)
    steps = steps.reshape(blocks, width, 2, 2)

    def scan(order: Sequence[int], matrices: np.ndarray) -> np.ndarray:
        """Normalised row vectors after each step, for steps taken in ``order`` over blocks in the same direction."""
        product = np.tile(np.eye(2), (blocks, 1, 1))
        for at in order:
            product = product @ matrices[:, at]
            product /= product.max(axis=(1, 2), keepdims=True)
        forward = order[0] == 0
        entry, vector = np.empty((blocks, 2)), np.ones(2)
        for block in range(blocks) if forward else range(blocks - 1, -1, -1):
            entry[block] = vector
            vector = vector @ product[block]
            vector = vector / vector.sum()
        out = np.empty((blocks, width, 2))
        for at in order:
            if not forward:
                out[:, at] = entry
            entry = np.einsum("bi,bij->bj", entry, matrices[:, at])
            entry /= entry.sum(axis=1, keepdims=True)
            if forward:
                out[:, at] = entry
        return out.reshape(-1, 2)[:count]

    ahead = scan(range(width), steps)
    behind = scan(range(width - 1, -1, -1), steps.transpose(0, 1, 3, 2))
    joint = ahead * behind
    return joint[:, 1] / joint.sum(axis=1)


def label_tokens(texts: list[list[str]], toxic: np.ndarray) -> list[np.ndarray]:
    """For each word of each text, whether it is toxic, from the texts' own labels."""
    counts = [Counter(), Counter()]
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label)].update({part for word in set(words) for part in _beginnings(word)})
    rate = max(1, (toxic == 1).sum()) / max(1, len(toxic))
    # A part must be rare in other texts, and rarer there than chance allows among so many parts.
    needed = np.log(len(counts[1]) + 1) + 6

    def tells(part: str, n: int) -> bool:
        others = counts[0][part]
        surprise = n * np.log(n / ((n + others) * rate)) + (others * np.log(others / ((n + others) * (1 - rate))) if others else 0)
        return n >= 4 and n / rate >= 20 * others / (1 - rate) and surprise >= needed

    telling = {part for part, n in counts[1].items() if rate < 1 and tells(part, n)}
    return [
        np.array([bool(label) and not telling.isdisjoint(_beginnings(word)) for word in words], dtype=bool)
        for words, label in zip(texts, toxic, strict=True)
    ]


def fit_tagger(texts: list[str], toxic: np.ndarray, rounds: int = 50, penalty: float = 0.02) -> SpanTagger:
    """Fit the field to labelled texts by its log-likelihood, in stretches of up to 64 words."""
    split = [_WORD.findall(text.lower()) for text in texts]
    labels = label_tokens(split, toxic)
    vocabulary: dict[str, int] = {}
    words = [np.array([vocabulary.setdefault(word, len(vocabulary)) for word in line], dtype=np.int64) for line in split]
    stretches = [(w[at : at + STRETCH], y[at : at + STRETCH]) for w, y in zip(words, labels, strict=True) for at in range(0, len(w), STRETCH)]
    tagger = SpanTagger(np.zeros(FEATURES), np.zeros((2, 2)))
    if not any(y.any() for _, y in stretches):
        tagger.weights[_features("")[-1]] = -30.0
        return tagger
    stretches.sort(key=lambda s: -len(s[0]))
    lengths = np.array([len(w) for w, _ in stretches])
    flat, truth = np.concatenate([w for w, _ in stretches]), np.concatenate([y for _, y in stretches]).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    features = np.array([_features(word) for word in vocabulary])
    follows = np.ones(len(flat), dtype=bool)
    follows[starts] = False
    later = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[later - 1].astype(int), truth[later].astype(int)), 1)
    # State changes are set from their counts; the weights follow the likelihood's gradient.
    tagger.changes = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
    tagger.weights[_features("")[-1]] = 0.0
    mean, square = np.zeros(FEATURES), np.zeros(FEATURES)
    for step in range(1, rounds + 1):
        scores = tagger.weights[features].sum(axis=1)[flat]
        wrong = np.bincount(flat, truth - marginals(scores, starts, tagger.changes), minlength=len(vocabulary))
        slope = np.bincount(features.ravel(), np.repeat(wrong, features.shape[1]), minlength=FEATURES) - penalty * tagger.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        tagger.weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def train_tagger(documents: DataFrame, labels: DataFrame) -> SpanTagger:
    """Fit a tagger to a bounded sample of ``documents`` that ``labels`` (``doc_id``, ``toxic``) covers."""
    chosen = None
    for label in (0, 1):
        ids = labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)
        chosen = ids if chosen is None else chosen.unionByName(ids)
    # At most 2 x SAMPLE_PER_LABEL ids.
    sample = documents.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    rows = sorted(sample.collect())
    return fit_tagger([row["text"] for row in rows], np.array([row["toxic"] for row in rows]))


def toxic_spans(text: Column, tagger: SpanTagger) -> Column:
    """``score`` (0 to 1) and ``spans`` (character offsets, end exclusive) of a text column."""
    shared = {"tagger": tagger}

    @F.arrow_udf(TAGGED_DDL)
    def tag(texts: pa.Array) -> pa.Array:
        tagged: list[dict] = []
        for low in range(0, len(texts), 500):
            tagged.extend(shared["tagger"].tag(texts.slice(low, 500).to_pylist()))
        return pa.array(tagged, TAGGED)

    return tag(text)
