"""Hash the words of a whole Arrow column of texts at once, with numpy.

Words are maximal runs of non-whitespace bytes (ASCII whitespace only) after
lower-casing A-Z.  A word's hash is a polynomial of its bytes, read off prefix
sums, so no Python loop touches a word.  Work happens in blocks of about 256 kB
that end between words; memory beyond the text itself is eight bytes a word,
however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an xor-shift-multiply finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown when a longer block needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = self._table(_BASE, n)
            self.down = self._table(pow(_BASE, -1, 1 << 64), n)
        return self.up, self.down

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_POWERS = _Powers()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with up to ``size`` bytes of ``text``, or one longer text."""
    bounds, low = text_buffer(batch["text"])[1], 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash, text after text, and the bounds of each text's words in that array."""
    data, bounds = text_buffer(texts)
    hashes, ends = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    start, size = 0, len(data)
    while start < size:
        stop = _block_end(data, bounds, start, min(size, start + BLOCK_BYTES))
        block_hashes, block_ends = _hash_block(data[start:stop], _inner(bounds, start, stop))
        hashes.append(block_hashes)
        ends.append(block_ends + start)
        start = stop
    word_ends = np.concatenate(ends)
    return np.concatenate(hashes), np.searchsorted(word_ends, bounds, side="right")


def _inner(bounds: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Text starts strictly inside a block, relative to it."""
    low, high = np.searchsorted(bounds, [start + 1, stop])
    return bounds[low:high] - start


def _block_end(data: np.ndarray, bounds: np.ndarray, start: int, stop: int) -> int:
    """The last place up to ``stop`` that splits no word, or the first one after it."""
    if stop == len(data):
        return stop
    text_start = bounds[np.searchsorted(bounds, stop, side="right") - 1]
    spaces = np.flatnonzero(_SPACE[data[max(start, stop - 4096) : stop]])
    if len(spaces):
        return max(start, stop - 4096) + int(spaces[-1]) + 1
    if text_start > start:
        return int(text_start)
    text_end = int(bounds[np.searchsorted(bounds, stop, side="left")])
    for low in range(stop, text_end, BLOCK_BYTES):
        spaces = np.flatnonzero(_SPACE[data[low : min(text_end, low + BLOCK_BYTES)]])
        if len(spaces):
            return low + int(spaces[0]) + 1
    return text_end


def _hash_block(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words and the offsets just after each."""
    data = lowered(data)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[text_starts] = inside[text_starts]
    ends[text_starts - 1] = inside[text_starts - 1]
    first, after = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[after] - sums[first]) * down[first] + (after - first).astype(np.uint64)), after
