"""Accent folding for pattern search.

Spark's case- and accent-blind collation covers equality, grouping, sorting and
``contains``, but ``LIKE`` patterns cannot run under it.  For wildcard search both the
text and the pattern are folded instead: lower-cased, and each accented letter
replaced by its base letter.  The replacement table is derived from Unicode canonical
decompositions, not written out by hand.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combining accents, and a pattern that removes them.
_ACCENTS = {chr(c) for c in range(0x300, 0x370)}
_ACCENT_PATTERN = r"[\u0300-\u036f]+"


def _fold_table() -> tuple[str, str]:
    """Letters that decompose into a base letter and combining accents, and these base letters."""
    pairs = {"ς": "σ"}  # the same letter at the end of a word
    for c in map(chr, range(0xC0, 0x10000)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and _ACCENTS.issuperset(marks) and base.isalpha():
            pairs[c] = base
    return "".join(pairs), "".join(pairs.values())


FOLD_FROM, FOLD_TO = _fold_table()


def fold(c: Column) -> Column:
    """Lower-case letters without accents, however the accents are stored."""
    return F.lower(F.translate(F.regexp_replace(c, _ACCENT_PATTERN, ""), FOLD_FROM, FOLD_TO))


def fold_text(s: str) -> str:
    """The same folding for a Python string (used on search terms)."""
    return re.sub(_ACCENT_PATTERN, "", s).translate(str.maketrans(FOLD_FROM, FOLD_TO)).lower()
