"""Word and word-window hashes of whole texts, computed on arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, which is how ``bytes.split`` splits.  Hashes have 64
bits and depend on the bytes alone, so they agree between processes and machines.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_ascii(data: bytes) -> bytes:
    """The bytes with A-Z in lower case and everything else as it is."""
    return data.translate(_LOWER)


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return np.fromiter(map(xxh3_64_intdigest, data.split()), dtype=np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words (none if there are fewer)."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i : i + count]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array that isn't empty."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingles(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct word windows of a text, ignoring the case of A-Z.

    A text with fewer words than ``width`` gives its whole word sequence as one
    shingle; a text without words, or null, gives none.
    """
    hashes = word_hashes(lower_ascii(text or b""))
    return distinct(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes
