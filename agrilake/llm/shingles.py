"""Sets of word shingles, their hashes, and keys that similar sets share.

Words are runs of anything but ASCII white space, compared without regard to the case of A-Z.
"""

from __future__ import annotations

import math

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_DRAW = np.random.default_rng(20_240_607)
# One random number per byte value, and one odd factor per place in a shingle.
_BYTES = _DRAW.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _DRAW.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_FACTORS = _DRAW.integers(1, 1 << 31, 4096, dtype=np.uint32) | np.uint32(1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits mixed, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to n of the base, modulo 2 ** 64."""
    global _powers
    if len(_powers) <= n:
        steps = np.full(max(n + 1, 1 << 16), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and where each text's words begin (one more at the end)."""
    blobs = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *blobs, b""]), dtype=np.uint8)
    space = _SPACES[data]
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # Powers start over with each word, so that a word hashes alike wherever it stands.
    place = np.arange(len(data)) - np.repeat(
        np.concatenate([[0], begins]), np.diff(np.concatenate([[0], begins, [len(data)]]))
    )
    values = _BYTES[data] * _powers_to(int(place.max(initial=0)))[place]
    values[space] = 0
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    bounds = np.cumsum([1, *[len(b) + 1 for b in blobs]])
    return mixed(sums[ends] - sums[begins]), np.searchsorted(begins, bounds)


def running_shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles that begin at each word of all texts, the words' own hashes, and each text's bounds.

    A text's own shingles are those from its first word to ``words - 1`` before its end.
    """
    hashes, bounds = word_hashes(texts)
    full = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        full += mixed(hashes[i : i + len(full)] * _PLACES[i])
    return mixed(full), hashes, bounds


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text of fewer words is one shingle, its whole sequence; one without words has none.
    """
    full, hashes, bounds = running_shingles(texts, words)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(full[a : b - words + 1]))
        elif b > a:
            short = mixed(hashes[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def bands_for(similarity: float, rows: int = 5, missed: float = 1e-8) -> int:
    """Bands of ``rows`` minimum hashes after which a pair at ``similarity`` is missed with that chance."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows))


def band_keys(shingles: np.ndarray, bands: int, rows: int = 5) -> np.ndarray:
    """Keys of a set: two sets share a given one with chance similarity ** rows."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(short), 4096):
        np.minimum(least, (_FACTORS[: bands * rows, None] * short[a : a + 4096]).min(axis=1), out=least)
    keyed = mixed(least.reshape(bands, rows).astype(np.uint64) * _PLACES[:rows]).sum(axis=1, dtype=np.uint64)
    return mixed(keyed + np.arange(bands, dtype=np.uint64)).view(np.int64)


def digest(shingles: np.ndarray) -> bytes:
    """16 bytes that name a set."""
    import hashlib

    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
