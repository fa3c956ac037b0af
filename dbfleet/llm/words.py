"""Hash the words of whole texts, many texts at a time, on their UTF-8 bytes.

A word is a longest run of bytes that are not separators.  Its 64-bit hash is a
polynomial over a random value per byte, so all words of a batch come out of a
few numpy passes and no Python object is made per word.  Two different words
share a hash with a chance of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds the memory
#: of a task to some tens of times this (or of its longest single text).
GROUP_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C13)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]  # A to Z count as a to z


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values separate words, from inclusive ranges."""
    out = np.zeros(256, bool)
    for first, last in ranges:
        out[first:last + 1] = True
    return out


#: Words are what stands between white space.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """The words of some texts: those of text i are ``[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, 2 * GROUP_BYTES)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(have)
    return have[:n]


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into groups of whole texts: for each group the
    index of its first text, its UTF-8 bytes and the texts' offsets in them.
    NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + GROUP_BYTES, "right")) - 1)
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def hash_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Words:
    """Hash every word of the texts that lie in ``data`` between ``offsets``."""
    inside = ~separator[data]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a text's end also ends its last word
    new[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(new), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_UNBASE, len(data) + 1)[starts]
    return Words(mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets), starts, ends)


def beginnings(data: np.ndarray, words: Words, sizes: range) -> tuple[np.ndarray, np.ndarray]:
    """Hash the first bytes of each word, for each of ``sizes`` that is shorter than
    the word: the hashes, and which word each belongs to."""
    hashes, owners = [], []
    sums = np.zeros(len(words.starts), np.uint64)
    for k in range(sizes.stop - 1):
        at = np.minimum(words.starts + k, max(0, len(data) - 1))
        sums = sums * _BASE + (_VALUES[data[at]] if len(data) else np.uint64(0))
        if k + 1 in sizes:
            longer = np.flatnonzero(words.ends - words.starts > k + 1)
            hashes.append(mix(sums[longer] ^ np.uint64(k + 1)))
            owners.append(longer)
    return np.concatenate(hashes), np.concatenate(owners)


def runs_at(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` consecutive words that begin with each word in ``at``."""
    runs = np.full(at.shape, np.uint64(n))
    for k in range(n):
        runs = runs * _BASE + words.hashes[at + k]
    return mix(runs)


def sequences(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``n`` consecutive words of each text: the hashes, where
    each text's begin (as in ``Words.first``) and the runs' first words."""
    counts = np.maximum(np.diff(words.first) - n + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    return runs_at(words, at, n), first, at


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles, ascending.  A text with fewer
    words has its whole word sequence as its only shingle, one without words none."""
    runs, first, _ = sequences(words, n)
    out = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    for i in np.flatnonzero((np.diff(first) == 0) & (np.diff(words.first) > 0)):
        out[i] = runs_at(words, words.first[i:i + 1], words.first[i + 1] - words.first[i])
    return out
