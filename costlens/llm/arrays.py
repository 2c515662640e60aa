"""Working on the texts of an Arrow batch as flat numpy arrays.

Texts stay in the batch's own buffer: no Python string is made.  Work goes in
slices of bounded size, so that memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240625)
#: Odd random factors and a random value per byte, for hashing words.
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    x ^= x >> np.uint64(29)
    x *= _BASE
    x ^= x >> np.uint64(32)
    return x


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the ordered pairs (a, b)."""
    x = (a * _BASE) ^ b
    x *= _MIX
    x ^= x >> np.uint64(32)
    return x


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, bytes)`` of consecutive runs of texts.

    ``offsets`` has one entry more than the run has texts and starts at 0.
    A run holds at most ``limit`` bytes, or a single longer text.  NULL counts
    as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes with ``in_word[byte]``, never across texts."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        n = max(n, SLICE_BYTES + 1)
        up = np.full(n, _BASE)
        up[0] = 1
        down = np.full(n, np.uint64(pow(int(_BASE), -1, 2**64)))
        down[0] = 1
        _POWERS.update(up=np.multiply.accumulate(up), down=np.multiply.accumulate(down))
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, wherever it stands.

    The hash is a polynomial over a random value per byte, from one running sum.
    """
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_class(members: bytes | list[int]) -> np.ndarray:
    """Lookup table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])


def spaced_words(data: np.ndarray, offsets: np.ndarray,
                 in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with one space after each: ``(bytes, starts, ends, first word of each text)``."""
    starts, ends = word_spans(data, offsets, in_word)
    size = ends - starts + 1
    stops = np.cumsum(size)
    text = np.append(data, np.uint8(0x20))[np.repeat(starts - stops + size, size) + np.arange(size.sum())]
    text[stops - 1] = 0x20
    return text, stops - size, stops - 1, np.searchsorted(starts, offsets)
