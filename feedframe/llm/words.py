"""Words of many texts at once, as 64-bit ids, by array operations over UTF-8 bytes.

Arrow hands a task a column of texts as one byte buffer with offsets. All the
words of a block of texts are found by comparing byte classes and numbered by
a polynomial hash, without making a Python string for any of them. Equal words
have equal ids everywhere, in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Bytes of words made of letters and digits: ASCII ones and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (
    (_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (_BYTES >= 0x80)
#: Bytes of words set apart by ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of letters alone.
LETTERS = ALPHANUMERIC & ~((_BYTES >= 0x30) & (_BYTES <= 0x39))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have


@dataclass
class TextBlock:
    """Some consecutive texts of a column: ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text is a block of its own.

    A null text is an empty one. Every text is in exactly one block, in order.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield TextBlock(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """All words of a block in order; text i has the words ``bounds[i]:bounds[i + 1]``."""

    low: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def string(self, first: int, size: int) -> bytes:
        """``size`` words from ``first`` on, lower-cased, with one space between them."""
        return b" ".join(self.low[s:e].tobytes() for s, e in zip(
            self.start[first : first + size], self.end[first : first + size]))


def find_words(block: TextBlock, kind: np.ndarray) -> Words:
    """The maximal runs of ``kind`` bytes in each text, A-Z lower-cased."""
    n = len(block.data)
    inside = kind[block.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    low = _LOWER[block.data]
    return Words(low, start, end, np.searchsorted(start, block.offsets), span_ids(low, start, end))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_ids`` takes the id of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_ids(data: np.ndarray, start: np.ndarray, end: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit id of each span ``data[start:end]``: equal bytes, equal id."""
    sums = prefix_sums(data) if sums is None else sums
    back = _powers_of(_INVERSE, len(data) + 1)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def gram_ids(size: int, sums: np.ndarray) -> np.ndarray:
    """The ``span_ids`` of all spans of ``size`` bytes, by their starts, from the running sums of the bytes."""
    n = max(0, len(sums) - size)
    return mix((sums[size:] - sums[:n]) * _powers_of(_INVERSE, len(sums))[:n] + np.uint64(size))


def window_ids(ids: np.ndarray, size: int) -> np.ndarray:
    """An id for every ``size`` consecutive words, by the number of their first word.

    Windows that run from one text into the next are among them; see ``whole_windows``.
    """
    n = max(0, len(ids) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total *= _STEP
        total += ids[j : j + n]
    return mix(total + np.uint64(size))


def whole_windows(words: Words, size: int) -> np.ndarray:
    """The first word of each window of ``size`` words that lies within one text."""
    n = max(0, len(words.ids) - size + 1)
    inside = np.ones(n, dtype=bool)
    for back in range(1, size):
        cut = words.bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return np.flatnonzero(inside)
