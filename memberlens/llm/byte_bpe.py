"""Byte-level BPE: texts to token ids with character offsets, and ids back to the exact bytes.

The vocabulary is a rank file (one base64 token and its rank a line).  Encoding
runs in the ``tokenizers`` library on Arrow batches, once for each distinct match
of the split pattern; every character is first written as its UTF-8 bytes, so no
text is outside the vocabulary.
Offsets come from the tokens' byte lengths and a byte-to-character map.
Decoding joins the tokens' bytes before it reads characters, so a character
that was split over two tokens is whole again.

A null text is an empty text: no tokens.  Texts of any length are encoded
whole; long ones go through the library in pieces cut where the split pattern
always cuts, which leaves the ids unchanged.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files: tokens never cross its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000
# A space between two letters or digits always starts a new match of the split pattern.
_MATCHES = regex.compile(SPLIT_PATTERN).findall
_SAFE_CUT = re.compile(r"[^\W_](?= [^\W_])")


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return tuple(token for _, token in ranked)


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte inside the library."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


@lru_cache(maxsize=2)
def _tokenizer(tokens: tuple[bytes, ...]):
    """The library's tokenizer for a vocabulary; built once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    from tokenizers.models import BPE
    from tokenizers.pre_tokenizers import ByteLevel

    characters = _byte_characters()
    written = {token: "".join(characters[byte] for byte in token) for token in tokens}
    # Any two neighbours whose bytes together are a token may merge, lowest rank first.
    merges = [
        (written[token[:cut]], written[token[cut:]])
        for token in tokens
        for cut in range(1, len(token))
        if token[:cut] in written and token[cut:] in written
    ]
    model = BPE(vocab={written[token]: rank for rank, token in enumerate(tokens)}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def _pieces(text: str) -> Iterable[str]:
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = _SAFE_CUT.search(text, start + PIECE_CHARS)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


class _Encoder:
    """Encodes the matches of the split pattern, each distinct one once while it is remembered."""

    REMEMBERED = 400_000

    def __init__(self, tokens: tuple[bytes, ...]) -> None:
        self.tokenizer = _tokenizer(tokens)
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def ids(self, piece: str) -> np.ndarray:
        matches = _MATCHES(piece)
        new = list(set(matches).difference(self.known))
        if len(self.known) + len(new) > self.REMEMBERED:
            self.known, new = {}, list(set(matches))
        for match, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[match] = array("i", encoded.ids).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, matches)), dtype=np.int32)


_encoder = lru_cache(maxsize=2)(_Encoder)


def encode_texts(texts: pa.Array, tokens: tuple[bytes, ...]) -> pa.ListArray:
    """The token ids of each text of an Arrow column."""
    encoder = _encoder(tokens)
    values, bounds, total = [np.zeros(0, dtype=np.int32)], [0], 0
    for text in texts:
        for piece in _pieces(text.as_py() or ""):
            values.append(encoder.ids(piece))
            total += len(values[-1])
        bounds.append(total)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(values)))


def token_ids(text: Column, tokens: tuple[bytes, ...]) -> Column:
    """Token ids of a text column, an ``array<int>``; empty for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, tokens)

    return encode(text)


def token_count(text: Column, tokens: tuple[bytes, ...]) -> Column:
    """Number of tokens of a text column; the ids themselves stay in the Python worker."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encode_texts(texts, tokens).offsets.to_numpy()).astype(np.int64))

    return count(text)


def decoded_bytes(ids: Column, tokens: tuple[bytes, ...]) -> Column:
    """The exact UTF-8 bytes that token ids stand for; null ids give null."""

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array([None if row is None else b"".join(map(tokens.__getitem__, row)) for row in _rows(batch)], pa.binary())

    return decode(ids)


def round_trip(text: Column, tokens: tuple[bytes, ...]) -> Column:
    """A struct of the text's ``token_ids`` and the ``decoded`` bytes they stand for; each text is encoded once."""

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoded = encode_texts(texts, tokens)
        decoded = [b"".join(map(tokens.__getitem__, row)) for row in _rows(encoded)]
        return pa.StructArray.from_arrays([encoded, pa.array(decoded, pa.binary())], ["token_ids", "decoded"])

    return encode_and_decode(text)


def _rows(batch: pa.Array) -> Iterable[list[int] | None]:
    for row in batch:
        yield row.values.to_numpy().tolist() if row.is_valid else None


def character_offsets(text: Column, ids: Column, tokens: tuple[bytes, ...]) -> Column:
    """For each token, the index of the character in which its first byte lies, an ``array<int>``.

    Tokens that share a split character have the same offset.
    """
    lengths = np.array([len(token) for token in tokens], dtype=np.int64)

    @F.arrow_udf("array<int>")
    def offsets(texts: pa.Array, batch: pa.Array) -> pa.Array:
        rows = []
        for text, row in zip(texts, batch, strict=True):
            if not row.is_valid or not len(row.values):
                rows.append([])
                continue
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            ends = np.cumsum(lengths[row.values.to_numpy()])
            rows.append(character[np.concatenate([[0], ends[:-1]])].astype(np.int32))
        return pa.array(rows, pa.list_(pa.int32()))

    return offsets(text, ids)


def encode_documents(documents: DataFrame, tokens: tuple[bytes, ...], text: str = "text") -> DataFrame:
    """The documents with their ``token_ids`` and ``token_starts`` (a character offset for each token)."""
    encoded = documents.withColumn("token_ids", token_ids(F.col(text), tokens))
    return encoded.withColumn("token_starts", character_offsets(F.col(text), F.col("token_ids"), tokens))
