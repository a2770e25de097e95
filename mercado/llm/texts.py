"""Hashed words and shingles of whole texts, computed with numpy.

Words are runs of bytes other than ASCII white space in the UTF-8 text.  Each
word gets a 64-bit hash; a shingle's hash combines those of its words in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = re.compile(rb"[\x09-\x0d ]")
#: 1 for bytes of words, 0 for white space.
_WORD_BYTES = bytes(b != 32 and not 9 <= b <= 13 for b in range(256))
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once; few enough for the processor's cache.
_SLICE = 1 << 16

#: Turns ASCII punctuation into spaces and A-Z into a-z.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BACK = pow(int(_STEP), -1, 1 << 64)
_SLICE_POWERS = _powers(_STEP, _SLICE + 256), _powers(_BACK, _SLICE + 256)


def _hash_slice(data: bytes, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, dtype=np.uint8)
    word = np.frombuffer(b"\0" + data.translate(_WORD_BYTES) + b"\0", dtype=np.uint8)
    edges = np.flatnonzero(word[1:] != word[:-1])
    begins, ends = edges[::2], edges[1::2]
    lengths = ends - begins
    if first_bytes:
        lengths = np.minimum(lengths, first_bytes)
    powers, back = _SLICE_POWERS if len(raw) <= len(_SLICE_POWERS[0]) else (_powers(_STEP, len(raw)), _powers(_BACK, len(raw)))
    # A byte counts by its place in the slice; going back by the word's begin leaves its place in the word.
    values, sums = _BYTE_VALUES[raw], np.zeros(len(raw) + 1, dtype=np.uint64)
    values *= powers[:len(raw)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[begins + lengths] - sums[begins]) * back[begins] + lengths.astype(np.uint64)), begins


def words_and_begins(data: bytes, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``data``, in order, or of the word's first bytes, and
    where the words begin.  Texts are hashed in slices cut at white space, so that
    memory stays small."""
    if len(data) <= _SLICE:
        return _hash_slice(data, first_bytes)
    parts, start = [], 0
    while start < len(data):
        cut = _SPACE.search(data, min(start + _SLICE, len(data)))
        end = cut.start() if cut else len(data)
        hashes, begins = _hash_slice(data[start:end], first_bytes)
        parts.append((hashes, begins + start))
        start = max(end, start + 1)
    hashes, begins = zip(*parts)
    return np.concatenate(hashes), np.concatenate(begins)


def word_hashes(data: bytes, first_bytes: int | None = None) -> np.ndarray:
    """The hash of every word of ``data``, in order, or of the word's first bytes."""
    return words_and_begins(data, first_bytes)[0]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.  A shorter text is
    one shingle of all its words; a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * _STEP + words[i:i + count])
    return np.unique(out)


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for NULL."""
    return text.encode("utf-8", "replace") if text else b""


def groups_of_texts(texts: Iterable[bytes], size: int = 1 << 19) -> Iterator[list[bytes]]:
    """Lists of neighbouring texts with about ``size`` bytes in all."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text) + 1
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def words_of_texts(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a group, and where each text's words begin in
    them, with their number at the end."""
    if len(group) == 1:
        words = word_hashes(group[0])
        return words, np.array([0, len(words)])
    words, begins = words_and_begins(b" ".join(group))
    offsets = np.cumsum([0, *(len(text) + 1 for text in group)])
    return words, np.searchsorted(begins, offsets)
