"""Document fingerprints by winnowing.

Every run of k characters gets a rolling hash.  In each window of w consecutive hashes the smallest is
chosen, the rightmost one on ties, and kept with its position.  Any passage of at least w + k - 1
characters that two texts share therefore leaves a common hash in both fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import mix

GRAM_CHARS = 12
WINDOW_GRAMS = 32
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16
_ROWS = 64


def gram_hashes(text: str, k: int) -> np.ndarray:
    """The hash of each run of ``k`` characters, or one hash for a whole shorter text; none if empty."""
    chars = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint64(1))
    if len(chars) == 0:
        return chars
    k = min(k, len(chars))
    # Doubling: the hash of 2m characters joins those of two runs of m, so log k passes suffice.
    hashes, length = chars, 1
    factor = pow(_FACTOR, 1, 1 << 64)
    while length < k:
        step = min(length, k - length)
        joined = hashes[: len(hashes) - step] * np.uint64(factor) + hashes[step:]
        hashes, length = mix(joined), length + step
        factor = factor * _FACTOR % (1 << 64)
    return hashes


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions chosen: the rightmost smallest hash of every window, ascending and distinct."""
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.int64)
    window = min(window, n)
    best, length = np.arange(n), 1
    while length < window:
        step = min(length, window - length)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(hashes[right] <= hashes[left], right, left)
        length += step
    return best[np.append(True, best[1:] != best[:-1])]


def fingerprint(text: str, k: int = GRAM_CHARS, window: int = WINDOW_GRAMS) -> str:
    """The chosen hashes with their positions in characters, as ``hash@position`` joined by spaces.

    A text shorter than a run is one run.  Short texts use smaller windows, an eighth of what they hold, so that they
    too get several hashes; whatever a larger window would choose is among them.  Long texts are handled in blocks that overlap by one window, so memory stays bounded.
    """
    k = min(k, max(1, len(text)))
    window = min(window, max(1, (len(text) - k + 1) // 8))
    chosen: dict[int, int] = {}
    reach = k + window - 2
    for start in range(0, max(1, len(text) - reach), _BLOCK):
        hashes = gram_hashes(text[start : start + _BLOCK + reach], k)
        at = winnow(hashes, window)
        chosen.update(zip((at + start).tolist(), hashes[at].tolist()))
    return " ".join([f"{h:016x}@{p}" for p, h in chosen.items()])


def fingerprint_all(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text.  Only a few rows at a time are Python strings, next to the two Arrow arrays."""
    parts = [
        pa.array([fingerprint(text or "") for text in texts.slice(start, _ROWS).to_pylist()], pa.string())
        for start in range(0, max(1, len(texts)), _ROWS)
    ]
    return pa.concat_arrays(parts)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column: ``columns`` maps text columns to new columns.

    Equal texts have equal fingerprints.  A NULL text counts as empty and has an empty fingerprint.  All rows
    and other columns stay; a column with the name of a new one is replaced.
    """

    @F.arrow_udf("string")
    def build(texts: pa.Array) -> pa.Array:
        return fingerprint_all(texts)

    return df.withColumns({new: build(F.col(old).cast("string")) for old, new in columns.items()})


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; two empty ones are alike."""

    def hashes(column: Column) -> Column:
        return F.array_distinct(F.transform(F.split(column, " "), lambda x: F.substring(x, 1, 16)))

    left, right = hashes(a), hashes(b)
    common = F.size(F.array_intersect(left, right))
    return common / (F.size(left) + F.size(right) - common)
