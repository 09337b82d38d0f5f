"""Encode texts with a SentencePiece model and trace every piece back to the bytes it came from.

A model first normalises a text: its compiled character map replaces the longest prefix it knows at each
position, white space may be squeezed, and spaces become visible marks.  Here that step also notes, for every
normalised byte, the bytes of the original text behind it.  The normalised text is then cut into pieces, whose
lengths lead back to spans of the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shoplake.llm.words import text_slices
from shoplake.session import table_path

#: The visible mark that stands for a space in pieces.
SPACE_MARK = "▁"
#: Characters of a long text that are normalised and encoded together.
BLOCK_CHARS = 1 << 20
# Model files are protocol buffers, in which a later field overrides an earlier one: an empty character map,
# and no change to white space (fields 2 to 5 of the normaliser, which is field 3 of the model).
_NO_NORMALISER = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


class CharacterMap:
    """Longest-prefix replacement of characters, as a model's compiled map defines it."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self._new = dict(pairs)
        self._longest: dict[str, int] = {}
        for old in self._new:
            self._longest[old[0]] = max(len(old), self._longest.get(old[0], 0))
        alone = "".join({re.escape(old) for old in self._new if len(old) == 1})
        first = "".join({re.escape(old[0]) for old in self._new if len(old) > 1})
        second = "".join({re.escape(old[1]) for old in self._new if len(old) > 1})
        places = [f"[{alone}]"] * bool(alone) + [f"[{first}](?=[{second}])"] * bool(first)
        self._places = re.compile("|".join(places)) if places else None

    def apply(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of the mapped text, and for each the start and end of the original bytes behind it."""
        data, begins, ends = [], [], []
        at = read = 0

        def copy(part: str) -> None:
            nonlocal read
            raw = np.frombuffer(part.encode(), np.uint8)
            data.append(raw)
            begins.append(np.arange(read, read + len(raw), dtype=np.int32))
            ends.append(begins[-1] + np.int32(1))
            read += len(raw)

        found = self._places and self._places.search(text)
        while found:
            start = found.start()
            sizes = range(self._longest[text[start]], 0, -1)
            old = next((text[start : start + n] for n in sizes if text[start : start + n] in self._new), None)
            if old is not None:
                copy(text[at:start])
                raw = np.frombuffer(self._new[old].encode(), np.uint8)
                data.append(raw)
                begins.append(np.full(len(raw), read, np.int32))
                read += len(old.encode())
                ends.append(np.full(len(raw), read, np.int32))
                at = start + len(old)
            found = self._places.search(text, max(at, start + 1) if old is None else at)
        copy(text[at:])
        return np.concatenate(data), np.concatenate(begins), np.concatenate(ends)

    def spans_spaces(self) -> bool:
        """Whether a replaced sequence goes on after a space, so that texts cannot be cut at spaces."""
        return any(" " in old[1:] for old in self._new)


class PieceEncoder:
    """A SentencePiece model that reports which bytes of the original text each piece stands for."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self._model = SentencePieceProcessor(model_proto=model)
        self._plain = SentencePieceProcessor(model_proto=model + _NO_NORMALISER)
        if self._model.normalize("a b") not in (f"a{SPACE_MARK}b", f"{SPACE_MARK}a{SPACE_MARK}b"):
            raise ValueError(f"{path} does not mark spaces in front of words")
        self._prefixed = self._model.normalize("a") != "a"
        self._squeezed = self._model.normalize("a  b").count(SPACE_MARK) == self._model.normalize("a b").count(SPACE_MARK)
        try:
            pairs = SentencePieceNormalizer(model_proto=model).Decompile()
        except RuntimeError:  # the model has no character map
            pairs = []
        self._map = CharacterMap(pairs)
        pieces = [self._plain.id_to_piece(i) for i in range(self._plain.get_piece_size())]
        self._widths = np.array(
            [1 if self._plain.is_byte(i) else len(piece.encode()) for i, piece in enumerate(pieces)], np.int64
        )
        # A long text can be cut before a space if no piece and no replacement reaches across.
        crossing = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        self._cut = None if crossing or self._map.spans_spaces() else re.compile(r"(?<=[^ ▁]) ")
        self.begin_id, self.end_id = self._model.bos_id(), self._model.eos_id()

    def normalise(self, text: str, first: bool = True, last: bool = True) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes the start and end of the original bytes behind it.

        ``first`` and ``last`` tell whether the text begins and ends a document."""
        data, begins, ends = self._map.apply(text)
        if self._squeezed:
            space = data == 32
            keep = ~space
            keep[1:] |= ~space[:-1]
            if first and len(keep):
                keep[0] = not space[0]
            filled = np.flatnonzero(~space)
            if last:
                keep[filled[-1] + 1 if len(filled) else 0 :] = False
            data, begins, ends = data[keep], begins[keep], ends[keep]
        wide = np.where(data == 32, len(SPACE_MARK.encode()), 1)
        begins, ends = np.repeat(begins, wide), np.repeat(ends, wide)
        out = data.tobytes().decode().replace(" ", SPACE_MARK)
        if self._prefixed and first and out:
            at = np.full(len(SPACE_MARK.encode()), begins[0])
            out, begins, ends = SPACE_MARK + out, np.concatenate([at, begins]), np.concatenate([at, ends])
        return out, begins, ends

    def _blocks(self, text: str, size: int) -> Iterator[str]:
        at = 0
        while at < len(text):
            found = self._cut and self._cut.search(text, at + size)
            end = found.start() if found else len(text)
            yield text[at:end]
            at = end

    def encode(self, text: str, block: int = BLOCK_CHARS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a whole text, with the start and end of each piece in its UTF-8 bytes."""
        ids, starts, stops = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        read = done = 0
        for part in self._blocks(text, block):
            done += len(part)
            normalised, begins, ends = self.normalise(part, first=read == 0, last=done == len(text))
            if normalised:
                found = self._plain.encode(normalised)
                own = np.array(found, np.uint32)
                widths = self._widths[own]
                if self._plain.unk_id() in found:  # an unknown piece is as long as the text it covers
                    covered = self._plain.encode(normalised, out_type=str)
                    unknown = np.flatnonzero(own == self._plain.unk_id())
                    widths[unknown] = [len(covered[i].encode()) for i in unknown]
                after = np.cumsum(widths)
                ids.append(own)
                starts.append(begins[after - widths] + np.int32(read))
                stops.append(ends[after - 1] + np.int32(read))
            read += len(part.encode())
        return np.concatenate(ids), np.concatenate(starts), np.concatenate(stops)

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Pieces of every whole text: (id_col, n_tokens, ids, starts, ends), and with ``decoded`` the text that the ids
    decode to.

    ``ids`` are unsigned 32-bit numbers in little-endian bytes, from the model's begin id to its end id, and equal
    those of encoding the whole text.  ``starts`` and ``ends`` give the UTF-8 bytes of the text behind each piece
    between the two; the mark put before the first word has no bytes of its own.  The model file must be readable
    under the same path on every executor.  One row per input row: a NULL text counts as empty, repeated rows and
    NULL ids are kept, other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for whole in batches:
            for batch in text_slices(whole, 1):
                ids, starts, ends, back = [], [], [], []
                for text in batch.column(1).to_pylist():
                    own, begin, end = encoder.encode(text or "")
                    own = np.concatenate([[encoder.begin_id], own, [encoder.end_id]]).astype(np.uint32)
                    ids.append(own.tobytes())
                    starts.append(begin)
                    ends.append(end)
                    if decoded:
                        back.append(encoder.decode(own))
                columns = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                columns += [pa.array(x, pa.list_(pa.int32())) for x in (starts, ends)]
                columns += [pa.array(back, pa.string())] * decoded
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "n_tokens", "ids", "starts", "ends"] + ["decoded"] * decoded
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, ids binary, starts array<int>, ends array<int>"
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(build, schema + ", decoded string" * decoded).withColumnRenamed("id", id_col)


def default_model() -> str:
    """A model of 32,000 pieces that falls back to bytes, from the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, with the bytes that the pieces cover:
    (doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes)."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return encode_pieces(docs, model_path or default_model(), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("covered_bytes"),
    )
