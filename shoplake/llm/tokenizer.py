"""A tokenizer file applied to the distinct parts of many texts.

Words repeat, so encoding each distinct part once and looking the rest up is several times faster
than encoding whole texts.  Callers cut texts where the tokenizer can never join two characters.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

#: Characters and tokens of distinct parts remembered before the table starts anew.
_REMEMBERED = 5_000_000


class PartEncoder:
    """Token ids of text parts, each with the text ``before`` in front of it.

    Tasks make their own, so that a Python worker does not hold the table of known parts after them.

    The tokenizer must keep runs of letters whole.

    The ids of all known parts lie end to end in ``ids``; part number i has those from ``bounds[i]`` to
    ``bounds[i + 1]``.  The numbers hold until the next call of ``numbers``.
    """

    def __init__(self, path: str, before: str = ""):
        self._tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special}
        self._split_id, self._split_text = min(special.items(), default=(None, None))
        self._before = before
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._model = self._tokenizer.model
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._characters = 0
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, text: str) -> Encoding:
        """Tokens of a text as it stands, with their offsets."""
        return self._tokenizer.encode(text, add_special_tokens=False)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.encode(text).ids, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        words, joined, apart = [], [], []
        for part in parts:
            if part.isascii() and part.isalpha():
                words.append(part)
            elif self._split_text is None or "<" in part:
                apart.append(part)
            else:
                joined.append(part)
        # A word of plain letters reaches the model in its own or in lower case, and a byte-level model sees a
        # space before it as another letter.
        letters = self._before.replace(" ", "\u0120")
        plain = [word.lower() for word in words] if self._lower else words
        coded = [[token.id for token in self._model.tokenize(letters + word)] for word in plain]
        found = [self.ids, np.fromiter(chain.from_iterable(coded), np.uint32)]
        sizes = [np.fromiter(map(len, coded), np.int64, len(coded))]
        # A special token between two parts keeps them apart, so one call encodes many parts.
        for start in range(0, len(joined), 2000):
            some = joined[start : start + 2000]
            ids = self.whole(self._split_text.join([self._before + p for p in some]))
            splits = ids == self._split_id
            found.append(ids[~splits])
            ends = np.append(np.flatnonzero(splits), len(ids))
            sizes.append(np.diff(ends, prepend=-1) - 1)
        for part in apart:
            found.append(self.whole(self._before + part))
            sizes.append([len(found[-1])])
        self._characters += sum(map(len, parts))
        self._number.update(zip(words + joined + apart, range(len(self._number), len(self._number) + len(parts))))
        self.ids = np.concatenate(found)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])

    def numbers(self, parts: pa.DictionaryArray) -> np.ndarray:
        """The number of each part, encoding the ones not known yet."""
        values = parts.dictionary.to_pylist()
        if self._characters + len(self.ids) > _REMEMBERED:
            self._forget()
        new = [v for v in values if v not in self._number]
        if new:
            self._learn(new)
        known = np.fromiter(map(self._number.__getitem__, values), np.int64, len(values))
        return known[parts.indices.to_numpy()] if len(parts) else np.zeros(0, np.int64)
