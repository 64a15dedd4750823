"""Sets of word shingles as sorted arrays of 64-bit hashes.

Words are runs of bytes other than the ASCII white space, with A to Z in lower case. Hashing
is vectorised per text: a word's hash is a weighted sum of its bytes, a shingle's a
weighted sum of its words' hashes, each scrambled afterwards.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> np.ndarray:
    return scramble(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_PLACES = _weights(4_096)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, ascending.

    A text of fewer than five words is one shingle; a null, empty or blank text has none.
    """
    content = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    white = _WHITE[content]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]])) if len(content) else []
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(content)))
    place = np.arange(starts[0], len(content)) - np.repeat(starts, lengths)
    places = _PLACES if lengths.max() <= len(_PLACES) else _weights(int(lengths.max()))
    values = (content[starts[0]:].astype(np.uint64) + np.uint64(1)) * places[place]
    values[white[starts[0]:]] = 0
    words = scramble(np.add.reduceat(values, starts - starts[0]))
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * _PLACES[i]
    return np.unique(scramble(total))
