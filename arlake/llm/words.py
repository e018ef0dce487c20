"""Words, hashes and repeated word windows of many texts at once, in numpy.

Texts arrive as Arrow string arrays inside Spark tasks. Words are found with a
table of 256 flags that says which UTF-8 bytes belong to a word, so one pass
over the bytes serves a whole slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = (_BYTE != 0x20) & ((_BYTE < 0x09) | (_BYTE > 0x0D))
NOT_NEWLINE = _BYTE != 0x0A
#: ASCII digits and letters, and every character beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 0x30) & (_BYTE <= 0x39) | (_BYTE >= 0x41) & (_BYTE <= 0x5A)
                | (_BYTE >= 0x61) & (_BYTE <= 0x7A) | (_BYTE >= 0x80))
_FOLD_CASE = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 0x20, _BYTE).astype(np.uint8)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an array, each of at most ``max_bytes`` or one text.

    After the last part, memory that Arrow holds without need goes back to the
    system, since Spark keeps its Python workers for later tasks.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(begin, end - begin)
        begin = end
    pa.default_memory_pool().release_unused()


@dataclass
class Bytes:
    """The UTF-8 bytes of consecutive texts and where each text begins (one more entry at the end)."""

    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> Bytes:
        """The bytes of an array of texts; NULL has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = texts.buffers()[2]
        data = np.frombuffer(content, np.uint8) if content and content.size else np.zeros(0, np.uint8)
        data = data[first[0]:first[-1]]
        return cls(_FOLD_CASE[data] if fold_case else data, first - first[0])

    def count(self, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many bytes flagged in ``wanted`` lie in each span."""
        total = np.concatenate([[0], np.cumsum(wanted[self.data], dtype=np.int64)])
        return total[end] - total[start]

    def spans(self, member: np.ndarray) -> Spans:
        """Maximal runs of member bytes; a run never crosses from one text into the next."""
        inside = np.concatenate([[False], member[self.data], [False]])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.first] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return Spans(start, end, np.searchsorted(start, self.first))


@dataclass
class Spans:
    """Byte spans in text order; text i owns ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each span lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per span over each text."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.first[1:]] - total[self.first[:-1]]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes at a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = end - start
    hashes = mix(left.astype(np.uint64) + _MULTIPLIER)
    live, at = np.flatnonzero(left > 0), start
    at, left = start[live], left[live]
    while len(live):
        hashes[live] = mix((hashes[live] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)])) * _MULTIPLIER)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: np.uint64) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_MULTIPLIER), powers(_INVERSE)


class Rolling:
    """Hashes of all windows of consecutive words, for any window length at the same cost.

    A prefix sum of hash x multiplier^position gives each window as a
    difference of two entries, brought back to position 0.
    """

    def __init__(self, hashes: np.ndarray, spans: Spans) -> None:
        size = 1 << max(10, int(len(hashes)).bit_length())
        power, self._back = _powers(size)
        self._total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)], dtype=np.uint64)])
        self._text = spans.text

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, text and hash of every window of ``length`` words inside one text."""
        count = max(0, len(self._text) - length + 1)
        at = np.flatnonzero(self._text[:count] == self._text[length - 1:])
        return at, self._text[at], mix((self._total[at + length] - self._total[at]) * self._back[at])

    def repeated(self, length: int) -> np.ndarray:
        """Flags the words that lie in a window found twice or more in their text."""
        at, text, key = self.windows(length)
        key += text.astype(np.uint64) * _MULTIPLIER
        ordered = np.sort(key)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        edges = np.zeros(len(self._text) + 1, np.int32)
        if len(twice):
            near = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
            at = at[twice[near] == key]
            edges[at] += 1
            edges[at + length] -= 1
        return np.cumsum(edges)[:-1] > 0
