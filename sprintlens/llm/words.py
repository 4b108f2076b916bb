"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A word is a longest run of bytes other than the ASCII white space bytes 0x20 and 0x09-0x0D. All
functions work on flat arrays: the words of all texts of a batch stand one after another, and
`counts` says how many belong to each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sprintlens.llm.worker_memory import forget_kept

# Bytes of text hashed together; bounds the working memory to about 60 bytes for each.
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n + 1, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (one more entry than texts); null is ''."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES: which texts, their bytes, where each begins."""
    # An encoder of an earlier job, with the words it remembers, takes more memory than all that is done here.
    forget_kept()
    data, offsets = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (
            slice(first, last),
            data[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last
    # The worker lives on; what Arrow has freed would otherwise stay with it.
    pa.default_memory_pool().release_unused()


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the number of words of every text.

    `lower` treats A-Z as a-z.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets) - 1, np.int64)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * inverse[begin])
    return hashes, begin, end, np.diff(np.searchsorted(begin, offsets))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` words of the flat array, also of those that cross texts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    block, size, step = words, 1, _STEP
    # Polynomial hashes of runs of 1, 2, 4, ... words; those in the binary form of `length` join.
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                part = block[done : done + n]
                out = part.copy() if out is None else out * step + part
                done += size
            if size * 2 > length:
                return mix(out)
            block = block[:-size] * step + block[size:]
            size, step = size * 2, step * step


def window_starts(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flat positions where a run of `length` words lies within one text, and that text's number."""
    per_text = np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(counts) - counts
    before = np.cumsum(per_text) - per_text
    return np.arange(per_text.sum()) + (first - before)[text], text
