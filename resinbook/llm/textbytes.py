"""Vectorised views of many texts at once: words, their hashes, their texts.

Operators that read whole texts work on UTF-8 bytes in numpy arrays.  Texts
of one Arrow batch are joined into one buffer with a newline after each, and
handled in pieces of a few megabytes, so memory does not depend on how many
rows a batch has; only a single longer text makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are handled in pieces of about this many bytes.
PIECE_BYTES = 2_000_000
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
#: Runs of at most this many bytes are hashed eight bytes at a time.
SHORT_BYTES = 64
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # keeps the first n of eight bytes


def map_texts(docs: DataFrame, fn: Callable[[list[bytes], pa.RecordBatch], pa.RecordBatch], schema: str,
              columns: dict[str, Column], text: str = "text") -> DataFrame:
    """Applies ``fn(texts, rows)`` to pieces of ``docs``; a null text is ``b""``.

    ``rows`` holds the named ``columns`` of the same rows.  ``fn`` returns a
    record batch of ``schema``; it may have any number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, part in text_pieces(batches):
            yield fn(texts, part)

    return docs.select(*[c.alias(n) for n, c in columns.items()],
                       F.col(text).cast("binary").alias("_text_bytes")).mapInArrow(run, schema)


def text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Pieces of batches whose last column holds the texts; a null text is ``b""``."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)
        for start, end in _pieces(lengths):
            part = batch.slice(start, end - start)
            yield [t or b"" for t in part.column(part.num_columns - 1).to_pylist()], part


def hashed_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, the same ones each time:
    those whose keys hash below the wanted share.  No task gathers the sample."""
    total = df.count()
    return df.filter(F.pmod(F.xxhash64(*keys), F.lit(10**9)) < int(10**9 * min(1.0, rows / max(total, 1))))


def _pieces(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    total, start = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > PIECE_BYTES:
            yield start, i
            total, start = 0, i
        total += n + 1
    if len(lengths):
        yield start, len(lengths)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(chars: bytes) -> np.ndarray:
    """A table over byte values: true for those in ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


class Joined:
    """Several texts in one byte buffer; text i is ``buf[bounds[i]:bounds[i + 1] - 1]``."""

    def __init__(self, texts: list[bytes]):
        self.buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        self.count = len(texts)
        self._sums = None

    def runs(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes not in ``separator``,
        a table that must hold the newline."""
        inside = np.concatenate([[False], ~separator[self.buf]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The text each position lies in."""
        return np.repeat(np.arange(self.count), np.diff(np.searchsorted(starts, self.bounds)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``buf[start:end]``, equal for equal bytes."""
        n = len(self.buf)
        if self._sums is None:
            values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
            powers = np.full(n, _BASE, np.uint64)
            powers = np.cumprod(powers, out=powers)
            powers *= values[self.buf]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers, out=powers)])
            inverse = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
            self._inverse = np.cumprod(inverse, out=inverse)
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix64(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Other hashes of the same kind, quicker where most runs are short: eight bytes are mixed at a time."""
        lengths = ends - starts
        padded = np.append(self.buf, np.zeros(8, np.uint8))
        eights = np.ndarray(len(self.buf), "<u8", padded, strides=(1,))
        found = mix64((lengths.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
        for offset in range(0, SHORT_BYTES, 8):
            left = np.flatnonzero(lengths > offset)
            if not len(left):
                break
            part = eights[starts[left] + offset] & _FIRST_BYTES[np.minimum(lengths[left] - offset, 8)]
            found[left] = mix64(found[left] ^ part)
        longer = np.flatnonzero(lengths > SHORT_BYTES)
        if len(longer):
            found[longer] = self.hashes(starts[longer], ends[longer])
        return found


def sums_by_owner(owners: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Adds up ``weights`` (or counts) per text."""
    return np.bincount(owners, weights, count)
