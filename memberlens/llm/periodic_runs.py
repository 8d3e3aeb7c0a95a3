"""Find stretches of text that repeat themselves word for word, and take the repeats out.

A run is a stretch of words with a smallest period that is repeated several times
and that no neighbouring word continues.  Squares (a passage and its immediate
repeat) are caught online.  Whenever a block of a power of two words is complete,
a catcher waits for it to come again, two to four block lengths later.  Each appended
word completes one window per block length, which is compared with the only two
catchers in whose range it lies.  Caught squares that follow each other are one
run.  So a text of n words takes about n log n steps, whatever it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from memberlens.llm.word_hashing import mix

EXPONENT = 4
SHORTEST = 6
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_STEP = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """Reads words (as numbers) in pieces of any length and tells the runs among all words so far.

    Runs have at least ``exponent`` (2 or more) periods and ``shortest`` words.
    Windows are compared by 64-bit hashes.
    """

    def __init__(self, exponent: int = EXPONENT, shortest: int = SHORTEST) -> None:
        self.exponent, self.shortest = exponent, shortest
        self.words = np.zeros(0, dtype=np.uint64)
        self.windows: list[np.ndarray] = []
        self.caught = [np.zeros((3, 0), dtype=np.int64)]

    def append(self, words: np.ndarray) -> None:
        """Advance every catcher by these words."""
        self.words = np.concatenate([self.words, words.astype(np.uint64)])
        level, size = 0, 1
        while size == 1 or 2 * self.exponent * size <= len(self.words):
            if level == len(self.windows):
                self.windows.append(np.zeros(0, dtype=np.uint64))
            known = len(self.windows[level])
            if size == 1:
                added = mix(self.words[known:] + _STEP)
            else:
                halves = self.windows[level - 1]
                added = mix(halves[known : len(halves) - size // 2] * _STEP + halves[known + size // 2 :])
            self.windows[level] = np.concatenate([self.windows[level], added])
            self._catch(self.windows[level], known, size)
            level, size = level + 1, 2 * size

    def _catch(self, windows: np.ndarray, known: int, size: int) -> None:
        """Compare each new window with the blocks that lie two and three (for single words also one) before its own."""
        for back in (1, 2, 3) if size == 1 else (2, 3):
            starts = np.arange(max(known, back * size), len(windows))
            blocks = (starts & -size) - back * size
            met = windows[starts] == windows[blocks]
            if met.any():
                self.caught.append(_joined(np.stack([blocks[met], blocks[met] + size, starts[met] - blocks[met]])))

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of every run, by start, then period."""
        stretches = _joined(np.concatenate(self.caught, axis=1))
        first, end, period = stretches
        size = _block_size(period)
        # A run holds at least so many whole blocks that come again one period later.
        least = np.maximum((self.exponent - 1) * period, self.shortest - period)
        stretches = stretches[:, end - first >= np.maximum(1, (least + 1) // size - 1) * size]
        found: dict[tuple[int, int], int] = {}
        covering = np.zeros((2, len(self.words)), dtype=np.int64)  # end and period of a run over each word
        for first, end, period in stretches.T.tolist():
            over, smaller = covering[:, first].tolist()
            if over >= end + period and period % smaller == 0:
                continue
            size = _block_size(period)
            before = self._repeats(max(0, first - size), first, period)[::-1]
            after = self._repeats(end, min(end + size, len(self.words) - period), period)
            start, stop = first - _leading(before), end + _leading(after) + period
            if stop - start >= max(self.shortest, self.exponent * period) and (start, stop) not in found:
                found[start, stop] = period
                covering[:, start:stop] = [[stop], [period]]
        return sorted((start, stop - start, period) for (start, stop), period in found.items())

    def _repeats(self, low: int, high: int, period: int) -> np.ndarray:
        return self.words[low:high] == self.words[low + period : high + period]


def _joined(stretches: np.ndarray) -> np.ndarray:
    """Stretches (first word, end, period) by period, those that follow each other made one."""
    first, end, period = stretches[:, np.lexsort((stretches[0], stretches[2]))]
    if not len(first):
        return stretches
    new = np.concatenate([[True], (period[1:] != period[:-1]) | (first[1:] != end[:-1])])
    return np.stack([first[new], end[np.concatenate([new[1:], [True]])], period[new]])


def _block_size(period: np.ndarray | int) -> np.ndarray | int:
    """The block length whose catchers watch for this period."""
    return np.maximum(1, 2 ** np.floor(np.log2(period)).astype(np.int64) // 2)


def _leading(flags: np.ndarray) -> int:
    return len(flags) if flags.all() else int(flags.argmin())


def find_runs(words: list, exponent: int = EXPONENT, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of a list of words."""
    if len(words) < shortest:
        return []
    first_places: dict = {}
    catcher = SquareCatcher(exponent, shortest)
    catcher.append(np.fromiter(map(first_places.setdefault, words, range(len(words))), dtype=np.int64, count=len(words)))
    return catcher.runs()


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [word for word, kept in zip(words, keep.tolist(), strict=True) if kept]


def periodic_runs(text: Column, exponent: int = EXPONENT, shortest: int = SHORTEST) -> Column:
    """A struct of the text's ``runs`` and ``collapsed``, the text with every run cut to one period.

    Words are runs of characters other than ASCII white space, compared exactly, and
    are numbered from 0; ``collapsed`` joins them by single spaces.  A null, empty or blank
    text has no runs and collapses to an empty text.
    """

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        counts, runs, collapsed = [0], [], []
        for value in texts.cast(pa.large_binary()):
            words = (value.as_py() or b"").split()
            found = find_runs(words, exponent, shortest)
            runs += found
            counts.append(len(runs))
            collapsed.append(b" ".join(without_repeats(words, found) if found else words))
        columns = [pa.array(column, pa.int64()) for column in list(zip(*runs, strict=True)) or [[], [], []]]
        lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return search(text)


def strongest_run(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equals the first."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)
