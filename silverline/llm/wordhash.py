"""Hashes of words and of word sequences, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the ASCII controls from tab to carriage return.
SPACES = b" \t\n\v\f\r"



def all_bytes_but(separators: bytes) -> np.ndarray:
    """A flag per byte value: whether it belongs to words."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words are runs without white space, unless a caller has its own rule.
WORD_BYTE = all_bytes_but(SPACES)

#: An odd number and its inverse modulo 2**64, which make hashes of words independent of place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of text hashed at once.
HASHED_BYTES = 1 << 18

_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    if len(_powers.get(base, ())) < count:
        out = np.full(count, base, dtype=np.uint64)
        out[:1] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:count]


def text_batches(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Gather Arrow batches into tables of about ``n_bytes``."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            yield pa.Table.from_batches(kept).combine_chunks()
            kept, size = [], 0
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each text starts (and the last ends)."""
    texts = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data is not None and len(texts) else np.zeros(0, dtype=np.uint8)
    return data, ends - ends[0]


def word_spans(inside: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text.

    ``inside`` tells for every byte whether it belongs to a word.
    """
    inside = np.append(inside, False)
    edge = np.zeros(len(inside), dtype=bool)
    edge[texts] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, texts)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        # Some words at a time, since every byte needs eight here; a longer word is taken whole.
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, side="right")))
        end = int(ends[last - 1])
        total = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin:end]] * _power_table(_BASE, end - begin), dtype=np.uint64, out=total[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = mix((total[b] - total[a]) * _power_table(_INVERSE, end - begin)[a] + (b - a).astype(np.uint64))
        first = last
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, by the place of the first."""
    if len(words) < size:
        return words[:0]
    count, done, step, part, out = len(words) - size + 1, 0, 1, words, None
    while True:
        if size & step:
            piece = part[done : done + count]
            out = piece if out is None else mix(out * np.uint64(3) + piece)
            done += step
        if 2 * step > size:
            return mix(out + np.uint64(size))
        part = mix(part[:-step] * np.uint64(5) + part[step:])
        step *= 2
