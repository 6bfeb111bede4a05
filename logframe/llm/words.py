"""Words of a text, their 64-bit hashes and the hashes of word runs, one numpy array per text.

Two kinds of words are used. *Spaced* words are what stands between ASCII white
space, after lower-casing A-Z. *Plain* words are runs of ASCII letters, digits
and non-ASCII characters, so punctuation does not count. Hashes do not depend on
the Python process, so executors agree on them.
"""

from __future__ import annotations

import numpy as np
import xxhash

# A word for Spark's regular expressions: anything but space, tab and the line controls.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

# Every byte that is not part of a plain word becomes a space; A-Z become a-z.
_PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Hashes that each Python worker remembers, about 20 MB.
_CACHE_WORDS = 100_000


def spaced_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hash_of = _WordHashes().__getitem__


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hash_of, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` neighbouring words, in text order."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total *= _MULTIPLIER
        total += hashes[i : i + count]
    return mix(total)


def shingle_set(text: bytes, n: int = 5) -> np.ndarray:
    """The sorted, distinct hashes of a text's ``n``-word shingles.

    A text of fewer than ``n`` words is one shingle, the whole sequence; a text
    without words has none.
    """
    hashes = word_hashes(spaced_words(text))
    return np.unique(run_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
