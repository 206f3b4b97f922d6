"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Tasks that count, look up or compare words work on these hashes, so no Python
object is made per word.  Texts are UTF-8; A-Z is lower-cased; a null text has
no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: True for bytes inside a word: anything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: True for bytes inside a word of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offset into them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 4 << 20,
           rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of up to ``rows`` rows with about ``size`` bytes of text
    each, which bounds the memory of the arrays made from them.  A longer text makes
    a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends, start = text_bytes(batch.column(text))[1], 0
        while start < batch.num_rows:
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(column: pa.Array, inside: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and each row's offset into them."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = inside[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    first[edges] = word[edges]
    last[:-1] &= ~word[1:]
    last[edges[edges > 0] - 1] = word[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and row offsets.

    A row with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(offsets)
    numbers = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(numbers)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    starts = np.repeat(offsets[:-1] - ends[:-1], numbers) + np.arange(ends[-1])
    left = np.repeat(offsets[1:], numbers) - starts
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(left > k, padded[starts + k], np.uint64(0))
    return mix(out), ends


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every item, given row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
