"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of non-separator bytes.  Each word gets a 64-bit hash computed from
its bytes with whole-array operations, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: Everything in ASCII that is not a letter; bytes above 127 belong to letters of other alphabets.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z


def text_slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``size`` bytes together, so that memory
    follows the longest text and not the batch."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        if start < stop:
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and each text's start (n + 1 offsets)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes of texts, as :func:`text_bytes` returns them."""
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    in_word = ~is_separator[data]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    last = in_word.copy()
    last[:-1] &= ~in_word[1:]
    filled = bounds[:-1] < bounds[1:]  # a word never continues into the next text
    first[bounds[:-1][filled]] = in_word[bounds[:-1][filled]]
    last[bounds[1:][filled] - 1] = in_word[bounds[1:][filled] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_bytes: int | None = None) -> np.ndarray:
    """Hash the bytes of each word, ignoring the case of A-Z; with ``first_bytes``, only that many from its start.

    The bytes are handled in blocks that end between words, so memory beyond the result stays bounded.
    """
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(int(_BASE), -1, 1 << 64)
    power, back = _powers(int(_BASE), _BLOCK), _powers(inverse, _BLOCK)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _BLOCK, side="right")))
        size = int(ends[j - 1] - at)
        if size > len(power):  # a single word longer than a block
            power, back = _powers(int(_BASE), size), _powers(inverse, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_FOLD[data[at : at + size]]] * power[:size], out=sums[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        if first_bytes is not None:
            b = np.minimum(b, a + first_bytes)
        hashes[i:j] = mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))
        i = j
    return hashes


def hash_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, first_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text (see :func:`hash_spans`) in text order and, for n texts, n + 1 offsets
    into them."""
    data, bounds = text_bytes(texts)
    starts, ends = find_words(data, bounds, separators)
    return hash_spans(data, starts, ends, first_bytes), np.searchsorted(starts, bounds)


def hash_shingles(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives one hash for its whole word sequence; one without words gives
    an empty array.
    """
    words, bounds = hash_words(texts)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for i, factor in enumerate(_powers(int(_BASE), width + 1)[1:]):
        runs += np.where(at + i < ends, padded[i : i + len(words)] * factor, np.uint64(0))
    runs = mix(runs)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(runs[a : max(b - width + 1, min(a + 1, b))])
