"""Exact token counts of whole texts, with huge documents encoded in overlapping chunks.

A long text is cut into chunks that overlap.  Each chunk is encoded with offsets, and neighbours are spliced
where both start a token at the same stable offset: a space before a letter or digit.  A byte-level tokenizer
always starts a new word there, whatever stands before or after, so the tokens on either side equal those of the
whole text.  When two chunks share no such offset, the overlap is widened until they do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding

from shoplake.llm.tokenizer import PartEncoder
from shoplake.llm.words import text_slices
from shoplake.session import table_path

#: Tokens above which a document does not fit a common context window.
CONTEXT_TOKENS = 1024
CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
#: Special tokens start with a sign, and a space before one is a token of its own.
_WORD_START = re.compile(r" (?=[^\W_])")
#: Bytes of text whose words are looked up together.
_SLICE_BYTES = 4 << 20


def _count_words(spaced: PartEncoder, plain: PartEncoder, texts: list[str]) -> np.ndarray:
    """Token counts of short texts, encoding each distinct word once."""
    pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    bounds = np.asarray(pieces.offsets, np.int64)
    flat = pieces.flatten()
    coded = flat.dictionary_encode()
    code = coded.indices.to_numpy()
    numbers = spaced.numbers(coded)
    tokens = spaced.bounds[numbers + 1] - spaced.bounds[numbers]
    # A piece that is empty or starts with white space follows a space that starts no word.
    visible = pc.invert(pc.utf8_is_space(pc.utf8_slice_codeunits(coded.dictionary, 0, 1)))
    visible = pc.and_(visible, pc.greater(pc.binary_length(coded.dictionary), 0))
    heads = np.zeros(len(flat), bool)
    heads[bounds[:-1]] = True
    first = np.flatnonzero(heads | visible.to_numpy(zero_copy_only=False)[code])
    ends = np.append(first[1:], len(flat))
    # The words at a text's start have no space in front; words of several pieces are encoded as one.
    out = tokens[first]
    odd = np.flatnonzero(heads[first] | (ends - first > 1))
    text = [("" if heads[a] else " ") + " ".join(flat[a:b].to_pylist()) for a, b in zip(first[odd], ends[odd])]
    numbers = plain.numbers(pa.array(text, pa.large_string()).dictionary_encode())
    out[odd] = plain.bounds[numbers + 1] - plain.bounds[numbers]
    totals = np.concatenate([[0], np.cumsum(out)])
    return np.diff(totals[np.searchsorted(first, bounds)])


def _token_at(encoding: Encoding, at: int) -> int | None:
    """The token that starts with the space at ``at`` or, where offsets leave spaces out, with the character after it."""
    token = encoding.char_to_token(at + 1)
    return token if token is not None and encoding.token_to_chars(token)[0] in (at, at + 1) else None


def _splice(text: str, left: Encoding, left_start: int, right: Encoding, right_start: int, end: int) -> tuple[int, int] | None:
    """Where two overlapping chunks meet: the numbers, in each, of the token that starts at the same stable offset."""
    for match in _WORD_START.finditer(text, right_start, end):
        tokens = _token_at(left, match.start() - left_start), _token_at(right, match.start() - right_start)
        if None not in tokens:
            return tokens
    return None


def count_spliced(encoder: PartEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a long text from its overlapping chunks, of which two at a time are held."""
    start, begin, total = 0, 0, 0
    end = min(len(text), chunk + overlap)
    here = encoder.encode(text[:end])
    while end < len(text):
        # Widen the overlap to the left, and the next chunk with it, until both chunks share a stable offset.
        shared, met = overlap, None
        while met is None:
            next_start = max(start, end - shared)
            next_end = min(len(text), end + max(chunk, shared))
            there = encoder.encode(text[next_start:next_end])
            met = _splice(text, here, start, there, next_start, end)
            if met is None and next_start == start:
                break
            shared *= 8
        if met is None:  # no offset in the whole chunk: the longer one takes its place
            here, end = encoder.encode(text[start:next_end]), next_end
            continue
        total += met[0] - begin
        here, start, begin, end = there, next_start, met[1], next_end
    return total + len(here.ids) - begin


def count_tokens(
    encoders: tuple[PartEncoder, PartEncoder],
    texts: list[str],
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> list[int]:
    """Number of tokens of each whole text.  ``encoders`` encode parts with a space in front, and without."""
    long = {i: count_spliced(encoders[1], t, chunk, overlap) for i, t in enumerate(texts) if len(t) > chunk + overlap}
    short = [i for i in range(len(texts)) if i not in long]
    if short:
        long |= zip(short, _count_words(*encoders, [texts[i] for i in short]).tolist())
    return [long[i] for i in range(len(texts))]


def token_counts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Size of every text in bytes and tokens: (id_col, n_bytes, n_tokens, over_limit).

    The tokenizer file must be of the byte-level kind that starts words at spaces, readable under the
    same path on every executor.  Counts equal those of encoding each whole text without added special
    tokens; strings of special tokens inside texts count as those tokens.  One row per input row: a NULL
    text counts as empty, repeated rows and NULL ids are kept, other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = (PartEncoder(tokenizer_path, " "), PartEncoder(tokenizer_path))
        for batch in batches:
            for part in text_slices(batch, 1, _SLICE_BYTES):
                texts = [t or "" for t in part.column(1).to_pylist()]
                sizes = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
                counts = pa.array(count_tokens(encoders, texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, counts], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = rows.mapInArrow(build, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of every document by a byte-level tokenizer of 50,257 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(table_path(root, "documents")), path)
