"""Word-shingle sets and circulant MinHash signatures, vectorised over batches of texts.

Words are maximal runs of bytes other than space and 0x09-0x0D; A-Z are lower-cased.
Every function takes whole texts and works in blocks, so memory follows the longest
single word and the word count of one text, not the batch.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, BLOCK_BYTES + 1), "down": _powers(_INVERSE, BLOCK_BYTES + 1)}


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, A-Z taken as a-z."""
    n = len(data)
    up, down = _POWERS["up"], _POWERS["down"]
    if n >= len(up):
        up, down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edged = np.concatenate(([False], inside, [False]))
    edges = np.flatnonzero(edged[1:] != edged[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of a text, in order; none for a null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[start:end]])
            while not len(gaps) and end < len(data):
                end = min(end + BLOCK_BYTES, len(data))
                gaps = np.flatnonzero(_SPACE[data[start:end]])
            if end < len(data):
                end = start + int(gaps[-1]) + 1
        block = data[start:end]
        parts.append(span_hashes(block, *spans(~_SPACE[block])))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words; needs at least that many words."""
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _STEP + words[k : n + k]
    return mix(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A text with fewer words than `width` has its whole word sequence as one shingle; a
    text without words has none.
    """
    words = word_hashes(text)
    return np.unique(windows(words, min(width, len(words)))) if len(words) else words


class CirculantMinHash:
    """MinHash signatures from two permutations.

    The first permutation scatters shingles over `positions` places of a ring; the second
    gives each place a value. Coordinate k of a signature is the smallest value after
    turning the ring by k places, so all coordinates of one shingle are one contiguous
    slice of the second permutation.
    """

    def __init__(self, bands: int, rows: int, positions: int = 1 << 20, seed: int = 7):
        self.bands, self.rows, self.positions = bands, rows, positions
        self.size = bands * rows
        ring = np.random.default_rng(seed).permutation(positions).astype(np.uint32)
        ring = np.concatenate([ring, ring[: self.size]])
        self.turned = np.lib.stride_tricks.sliding_window_view(ring, self.size)
        self.weights = np.random.default_rng(seed + 1).integers(
            1, 1 << 63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (mix(shingles + _BASE) % np.uint64(self.positions)).astype(np.int64)
        out = np.full(self.size, self.positions, np.uint32)
        for start in range(0, len(places), 2048):
            np.minimum(out, self.turned[places[start : start + 2048]].min(axis=0), out=out)
        return out

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; equal sets have equal keys."""
        values = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        keys = (values * self.weights).sum(axis=1, dtype=np.uint64)
        return mix(keys + np.arange(1, self.bands + 1, dtype=np.uint64) * _BASE).view(np.int64)


def fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole shingle set."""
    a = mix(shingles ^ _STEP).sum(dtype=np.uint64)
    b = mix(shingles * _STEP + _BASE).sum(dtype=np.uint64)
    return np.array([a, b], np.uint64).tobytes()


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of hashes that two sorted distinct arrays share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())
