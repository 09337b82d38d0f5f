"""Pack tokenised documents into sequences of one length with little padding.

Shortest-pack-first over the length histogram: documents become pieces no longer than a sequence, only
the number of pieces per length goes to the driver, and lengths are placed longest first, always into
the packs with the most room.  That yields packing patterns and how often each is used.  The pieces
then find their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplake.llm.tokenizer import PartEncoder
from shoplake.llm.words import text_slices
from shoplake.operators.ordering import with_running
from shoplake.session import shared_dir, table_path

SEQUENCE_TOKENS = 4096
END_ID = 2
_SLICE_BYTES = 2 << 20


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Packing patterns for a histogram of piece lengths: (number of packs, {length: pieces in each}).

    Lengths are placed longest first.  Pieces of one length go to the emptiest packs as long as they
    fit, as many to a pack as fill it, and then to new packs.
    """
    done: list[tuple[int, dict[int, int]]] = []
    open_packs: list[tuple[int, int, int, dict[int, int]]] = []  # used tokens, tie-break, packs, content
    made = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = capacity - open_packs[0][0] if open_packs else 0
            if room >= length:
                used, _, packs, content = heapq.heappop(open_packs)
                each = min(room // length, max(1, left // packs))
                filled = min(packs, left // each)
                if packs > filled:
                    made += 1
                    heapq.heappush(open_packs, (used, made, packs - filled, content))
            else:
                used, content = 0, {}
                each = min(capacity // length, left)
                filled = left // each
            left -= each * filled
            used += each * length
            content = content | {length: each + content.get(length, 0)}
            if used == capacity:
                done.append((filled, content))
            else:
                made += 1
                heapq.heappush(open_packs, (used, made, filled, content))
    return done + [(packs, content) for _, _, packs, content in sorted(open_packs)]


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts at white space, in lower case and with punctuation at the end of words apart.

    The tokenizers served here make the same tokens of the result, and far fewer of the words are distinct.
    Texts with a ``<|`` might hold the string of a special token and are only split at spaces."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    plain = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
    plain = pc.replace_substring_regex(plain, r"([a-z0-9])([!-&(-/:-@\[-`{-~]+)( |$)", r"\1 \2\3")
    return pc.split_pattern(pc.if_else(pc.match_substring(texts, "<|"), texts, plain), " ")


def tokenised_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Token ids of every text followed by ``end_id``, cut into pieces of at most ``capacity`` ids:
    (id_col, start, length, doc_tokens, ids).

    ``ids`` are unsigned little-endian numbers of 16 bits, or 32 if the vocabulary needs them; :func:`wide_ids` gives
    32 bits for both.  The tokenizer must ignore case and
    white space and never join letters and punctuation, so that words can be encoded apart; its file must be readable on every executor.  A NULL or empty text
    gives one piece with the end id alone.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(tokenizer_path)
        kind = np.uint16 if encoder.vocabulary_size <= 1 << 16 else np.uint32
        width, end = np.dtype(kind).itemsize, np.array([end_id], kind).tobytes()
        for whole in batches:
            for batch in text_slices(whole, 1, _SLICE_BYTES):
                words = _words(batch.column(1))
                bounds = np.asarray(words.offsets)
                numbers = encoder.numbers(words.flatten().dictionary_encode())
                starts, sizes = encoder.bounds[numbers], np.diff(encoder.bounds)[numbers]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                at = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
                ids = encoder.ids.astype(kind)[at]
                rows, firsts, lengths, totals, data = [], [], [], [], []
                for row, (a, b) in enumerate(zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist())):
                    own, total = ids[a:b].tobytes() + end, b - a + 1
                    for start in range(0, total, capacity):
                        rows.append(row)
                        firsts.append(start)
                        lengths.append(min(capacity, total - start))
                        totals.append(total)
                        data.append(own[width * start : width * (start + capacity)])
                columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
                columns += [pa.array(x, pa.int64()) for x in (firsts, lengths, totals)] + [pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = rows.mapInArrow(build, f"id {id_type}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


@F.pandas_udf(BinaryType())
def wide_ids(ids: pd.Series, length: pd.Series) -> pd.Series:
    """Ids of any width as unsigned 32-bit numbers in little-endian bytes."""
    return pd.Series(
        [np.frombuffer(x, f"<u{len(x) // n}").astype("<u4").tobytes() for x, n in zip(ids, length)], dtype=object
    )


def place_pieces(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Within a sequence the pieces follow one another from offset 0 without a gap.  ``order`` names the
    columns that rank pieces of equal length; rows equal in them are interchangeable.  All columns stay.
    An empty table gives an empty result.
    """
    shared_dir(pieces.sparkSession)
    columns = pieces.columns
    pieces = pieces.withColumn("_piece", F.monotonically_increasing_id()).checkpoint()
    # One row per length, so at most ``capacity`` rows.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for packs, content in pack_histogram(histogram, capacity):
        offset = 0
        for length, each in content.items():
            runs.append((length, ranks[length], ranks[length] + packs * each, each, sequence, offset))
            ranks[length] += packs * each
            offset += length * each
        sequence += packs
    places = pieces.sparkSession.createDataFrame(
        runs, "length long, _from long, _to long, _each long, _sequence long, _offset long"
    )
    # Only what ranks the pieces is sorted; their other columns, such as token ids, are joined to the places.
    keys = pieces.select("length", *[c for c in order if c != "length"], "_piece")
    ranked = with_running(keys, ["length"], [*order, "_piece"], count_name="_rank")
    ranked = ranked.withColumn("_rank", F.col("_rank") - 1)
    # A few rows for each length and pattern; both are bounded by the capacity, not by the data.
    placed = ranked.join(F.broadcast(places), "length").filter("_rank >= _from and _rank < _to")
    placed = placed.select(
        "_piece",
        F.expr("_sequence + (_rank - _from) div _each").alias("sequence_id"),
        F.expr("_offset + length * ((_rank - _from) % _each)").alias("offset"),
    )
    return pieces.join(placed, "_piece").select(*columns, "sequence_id", "offset")


def packed_sequences(placed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The sequences themselves from placed pieces that still hold their ``ids``: (sequence_id, n_tokens,
    doc_ids, ids), with ids of 32 bits.  Each holds at most one sequence's worth of tokens."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col(id_col).alias("_id"), "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("_parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("_parts._id").alias("doc_ids"),
            wide_ids(F.aggregate("_parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)), "n_tokens").alias("ids"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each piece of each document with its token ids and its place: (doc_id, start, length, doc_tokens, ids,
    sequence_id, offset).  Repeated documents are packed as often as they occur."""
    return place_pieces(tokenised_pieces(docs, tokenizer_path), ["doc_id", "start"])


def default_tokenizer() -> str:
    """A lower-casing tokenizer of 49,408 tokens from the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens: the place of each piece, and a checksum of its ids."""
    docs = spark.read.parquet(table_path(root, "documents"))
    placed = pack_documents(docs, tokenizer_path or default_tokenizer()).withColumn("ids_crc32", F.crc32(wide_ids("ids", "length")))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
