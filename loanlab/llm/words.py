"""Words, word windows and their 64-bit hashes for whole texts at a time, as numpy arrays.

Texts are UTF-8 bytes; words are separated by ASCII white space. Hashes depend only on the
words, so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20_117))
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so its powers never vanish
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = _RANDOM.integers(1, 2**64, 256, np.uint64)
_BYTES[_SPACE] = 0
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _STEP)]), dtype=np.uint64)
    return _POWERS[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(text: bytes) -> np.ndarray:
    """Where in the text each word begins."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(space) else np.zeros(0, np.int64)


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A hash per word; with ``lower``, the letters A-Z count as a-z."""
    raw, starts = np.frombuffer(text, np.uint8), word_starts(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Each byte counts by its place in the word; white space counts nothing.
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    values = (_LOWER_BYTES if lower else _BYTES)[raw[starts[0]:]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words, none if there are fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    found = np.full(n, size, np.uint64)
    for k in range(size):
        found *= _STEP
        found += words[k:k + n]
    return mix(found)


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a lower-cased text's shingles.

    A text with fewer words than a shingle has one for all its words; one without words has none.
    """
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
