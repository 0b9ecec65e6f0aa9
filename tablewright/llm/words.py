"""Hashes of words and of word runs, computed for a whole text at once.

Eight bytes of every word are taken in at a time, so a text costs a few array
passes however many words it has. Equal words have equal hashes in every task
and run.
"""

from __future__ import annotations

import numpy as np
import xxhash

U = np.uint64
#: A-Z as a-z; all other bytes as they are.
SMALL_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: The white space that separates words: blank, tab and the four line and page breaks.
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
#: Keeps the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], U)
#: Longer spans are hashed one by one.
LONG_SPAN = 128


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one to one)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for every span."""
    raw = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, "<u8", raw, strides=(1,))
    sizes = ends - starts
    hashes = mix(sizes.astype(U))
    live = np.flatnonzero((sizes > 0) & (sizes <= LONG_SPAN))
    at = 0
    while len(live):
        left = np.minimum(sizes[live] - at, 8)
        hashes[live] = mix(hashes[live] * U(3) + (eight[starts[live] + at] & FIRST_BYTES[left]))
        at += 8
        live = live[sizes[live] > at]
    for i in np.flatnonzero(sizes > LONG_SPAN).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i]:ends[i]].data)
    return hashes


def words(data: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word: a run of bytes that are not ``blank``; A-Z count as a-z."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(SMALL_LETTERS[data], starts, ends), starts, ends


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash per run of ``length`` neighbouring words; fewer words make a single run."""
    length = min(length, len(hashes))
    if not length:
        return hashes
    count = len(hashes) - length + 1
    out = hashes[:count]
    for i in range(1, length):
        out = mix(out * U(3) + hashes[i:i + count])
    return out
