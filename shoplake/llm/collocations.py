"""Phrases whose words stand together far more often than chance would have it.

Documents are dealt into shards, and each shard gets an FM-index over word ids: the Burrows-Wheeler transform of
its word sequence and of the reversed one.  A phrase is an interval of both.  Adding a word on either side turns
one pair of intervals into others, whose sizes are the counts of the longer phrases in the shard.

Phrases grow by one word at a time, on alternating sides.  After each step the counts of all shards are summed by a
short hash, which can only raise a sum, and only phrases whose parts were frequent in all shards together are
extended.  The phrases that are left at the end, few of all there are, then leave their shard with their words and
get exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.marks import mark, marked
from shoplake.llm.words import find_words, hash_spans, mix, text_bytes, text_slices
from shoplake.session import shared_dir, table_path

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"
UNKNOWN_LANG = "und"
#: Words in a phrase at most, and how often a phrase must occur.
LONGEST = 5
LEAST_COUNT = 100
#: Words that one index holds; a longer document has an index of its own.
SHARD_WORDS = 1 << 19
#: Phrases of up to so many words are counted by a hash first.  Few longer ones are rare if all their parts are not.
HASHED_WORDS = 3
#: Bits of that hash.
HASH_BITS = 40
#: Phrases of several shards that a task holds at once to add up their counts.
HELD_ROWS = 1 << 22


def stable_order(values: np.ndarray) -> np.ndarray:
    """The stable sorting order of numbers >= 0, found 16 bits at a time, for which NumPy needs no comparisons."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    for shift in range(16, int(values.max(initial=0)).bit_length(), 16):
        digits = (values >> shift & 0xFFFF).astype(np.uint16)
        order = order[np.argsort(digits[order], kind="stable")]
    return order


def last_to_first(ids: np.ndarray, depth: int) -> np.ndarray:
    """The last-to-first mapping of a sequence's Burrows-Wheeler transform, its rotations sorted by at least their
    first ``depth`` ids."""
    rank, length, order = ids.astype(np.int64), 1, stable_order(ids)
    while length < depth:
        pairs = rank * (rank.max() + 1) + np.roll(rank, -length)
        order = stable_order(pairs)
        pairs = pairs[order]
        rank[order] = np.cumsum(np.append(False, pairs[1:] != pairs[:-1]))
        length *= 2
    mapping = np.empty(len(ids), np.int32)
    mapping[stable_order(ids[order - 1])] = np.arange(len(ids), dtype=np.int32)
    return mapping


class Phrases:
    """Intervals of phrases in an index: ``words`` holds one phrase a row, ``at[0]`` and ``at[1]`` where its interval
    starts in the transform of the sequence and of the reversed one, ``count`` the size of both."""

    def __init__(self, words: np.ndarray, at: tuple[np.ndarray, np.ndarray], count: np.ndarray):
        self.words, self.at, self.count = words, at, count

    def keep(self, rows: np.ndarray) -> Phrases:
        return Phrases(self.words[rows], (self.at[0][rows], self.at[1][rows]), self.count[rows])


class PhraseIndex:
    """An FM-index in both directions.  Id 0 separates pieces and belongs to no phrase."""

    def __init__(self, mappings: tuple[np.ndarray, np.ndarray], counts: np.ndarray):
        self._mappings, self._first = mappings, np.repeat(np.arange(len(counts), dtype=np.int64), counts)
        starts = np.cumsum(counts) - counts
        words = np.arange(1, len(counts))
        self.single = Phrases(words[:, None], (starts[1:], starts[1:]), counts[1:])

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """All phrases with one more word: in front for side 0, at the end for side 1."""
        ends = np.cumsum(phrases.count)
        groups = np.repeat(np.arange(len(phrases.count)), phrases.count)
        positions = np.arange(len(groups)) + np.repeat(phrases.at[side] - ends + phrases.count, phrases.count)
        target = self._mappings[side][positions]
        key = groups * (self._first[-1] + 1) + self._first[target]
        order = stable_order(key)
        sorted_key = key[order]
        runs = np.flatnonzero(np.append(True, sorted_key[1:] != sorted_key[:-1])[: len(key)])
        count = np.diff(np.append(runs, len(order)))
        group, new = groups[order[runs]], self._first[target[order[runs]]]
        # In the other direction the longer phrases divide the old interval in the order of their new words.
        here, there = target[order[runs]].astype(np.int64), phrases.at[1 - side][group] + runs - (ends - phrases.count)[group]
        known = phrases.words[group]
        words = np.column_stack([known, new] if side else [new, known])
        return Phrases(words, (there, here) if side else (here, there), count).keep(new > 0)


def phrase_hashes(keys: np.ndarray) -> np.ndarray:
    """One hash for each row of word keys; a single word's is its key."""
    total = keys[:, 0]
    for column in keys[:, 1:].T:
        total = mix(total * np.uint64(3) + column)
    return total


def _read_words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts: the key of each word in its language and whether a piece starts with it; then the
    distinct keys with their languages and lower-case words."""
    data, bounds = text_bytes(texts)
    starts, ends = find_words(data, bounds, PIECE_ENDS + WORD_ENDS)
    coded = langs.dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), object)
    salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names]
    text = np.searchsorted(bounds, starts, side="right") - 1
    lang = coded.indices.to_numpy()[text]
    keys = mix(hash_spans(data, starts, ends) + np.array(salts, np.uint64)[lang])
    is_end = np.zeros(256, bool)
    is_end[list(PIECE_ENDS)] = True
    piece = np.cumsum(is_end[data])[starts] + text
    opens = np.append(True, piece[1:] != piece[:-1])[: len(keys)]
    distinct, first = np.unique(keys, return_index=True)
    words = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[first], ends[first])]
    return keys, opens, distinct, names[lang[first]], np.array(words, object)


def _index(parts: list[tuple]) -> pa.RecordBatch:
    keys, opens, distinct, langs, words = map(np.concatenate, zip(*parts))
    distinct, first = np.unique(distinct, return_index=True)
    sequence = np.insert(np.searchsorted(distinct, keys) + 1, np.flatnonzero(opens), 0)
    counts = np.bincount(sequence, minlength=len(distinct) + 1)
    columns = [
        pa.array(["\n".join([f"{word} {lang}" for word, lang in zip(words[first], langs[first])])]),
        pa.array([distinct.view(np.int64)], pa.list_(pa.int64())),
        pa.array([counts[1:].astype(np.int32)], pa.list_(pa.int32())),
        *[pa.array([last_to_first(x, LONGEST - 1).tobytes()], pa.binary()) for x in (sequence, sequence[::-1])],
    ]
    return pa.RecordBatch.from_arrays(columns, ["words", "keys", "counts", "forward", "backward"])


def index_shards(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """One FM-index per shard: (words, keys, counts, forward, backward).

    ``words`` has a line with each distinct word and its language, ``keys`` their hashes and ``counts`` how often they
    occur; the last two are the mappings of both directions."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for whole in batches:
            for batch in text_slices(whole, 0):
                part = _read_words(*batch.columns)
                if held and held + len(part[0]) > SHARD_WORDS:
                    yield _index(parts)
                    parts, held = [], 0
                if len(part[0]):
                    parts.append(part)
                    held += len(part[0])
        if parts:
            yield _index(parts)

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANG))
    rows = docs.select(F.col(text_col).cast("string").alias("text"), lang.alias("lang"))
    return rows.mapInArrow(
        build, "words string, keys array<long>, counts array<int>, forward binary, backward binary"
    )


def _grow(batch: pa.RecordBatch, row: int, longest: int, tables: list[np.ndarray]) -> Iterator[tuple]:
    """The phrases of one index with 2 words, 3 words and so on: (word keys, counts).

    ``tables`` mark the frequent phrases of one word, two words and so on; a phrase whose parts of those lengths are
    not all frequent is left out."""
    keys, counts = (batch.column(i)[row].values.to_numpy() for i in (0, 1))
    keys = np.append(0, keys).view(np.uint64)
    mappings = tuple(np.frombuffer(batch.column(i)[row].as_buffer(), np.int32) for i in (2, 3))
    index = PhraseIndex(mappings, np.append(len(mappings[0]) - counts.sum(), counts))
    phrases = index.single.keep(marked(tables[0], keys[1:]))
    for size in range(2, longest + 1):
        side = size % 2
        phrases = index.extend(phrases, side)
        # Only parts with the new word are new.
        for length in range(min(size - 1, len(tables)), min(size, len(tables)) + 1):
            part = phrases.words[:, -length:] if side else phrases.words[:, :length]
            phrases = phrases.keep(marked(tables[length - 1], phrase_hashes(keys[part])))
        yield keys[phrases.words], phrases.count


def _add_equal(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up the counts of equal rows, of as many as may be held at once."""
    held: dict[int, list] = {}
    rows = 0

    def summed() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for parts in held.values():
            keys, counts = map(np.concatenate, zip(*parts))
            order = np.lexsort(keys.T)
            keys = keys[order]
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            yield keys[first], np.add.reduceat(counts[order], first)

    for keys, counts in found:
        if len(keys):
            held.setdefault(keys.shape[1], []).append((keys, counts))
            rows += len(keys)
        if rows > HELD_ROWS:
            yield from summed()
            held, rows = {}, 0
    yield from summed()


def _hashed_counts(shards: DataFrame, length: int, frequent: list[Broadcast]) -> DataFrame:
    """Phrases of ``length`` words whose parts are frequent, as (hash, n) in each task."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(batch.num_rows):
                *_, (keys, counts) = _grow(batch, row, length, [table.value for table in frequent])
                yield phrase_hashes(keys)[:, None] & np.uint64((1 << HASH_BITS) - 1), counts

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for short, counts in _add_equal(hashed(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(short.ravel().view(np.int64)), pa.array(counts)], ["hash", "n"])

    return shards.mapInArrow(build, "hash long, n long")


def _exact_counts(shards: DataFrame, frequent: list[Broadcast]) -> DataFrame:
    """Phrases of all lengths that the tables do not rule out, as (keys, n) in each task."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [table.value for table in frequent]
        rows = ((batch, row) for batch in batches for row in range(batch.num_rows))
        for keys, counts in _add_equal(found for at in rows for found in _grow(*at, LONGEST, tables)):
            ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            found = pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([found, pa.array(counts)], ["keys", "n"])

    return shards.mapInArrow(build, "keys array<long>, n long")


def frequent_phrases(shards: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, key, n, total) and phrases of up to ``LONGEST`` words (keys, n) that occur at least ``least``
    times in all shards together.  ``total`` counts all words of the language; single words are phrases too."""

    def summed(counts: DataFrame, *by: str) -> DataFrame:
        return counts.groupBy(*by).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)

    listed = shards.select(F.arrays_zip(F.split("words", "\n").alias("entry"), "keys", F.col("counts").alias("n")).alias("at"))
    listed = listed.select(F.explode("at").alias("at")).select("at.entry", F.col("at.keys").alias("key"), "at.n")
    # The language follows the first space, as words hold none.
    lang = F.expr("substring(entry, locate(' ', entry) + 1)")
    totals = listed.groupBy(lang.alias("lang")).agg(F.sum("n").alias("total"))
    words = summed(listed, "entry", "key").checkpoint()
    tables = [mark(words, "key")]
    parts = shards.select("keys", "counts", "forward", "backward")
    for length in range(2, HASHED_WORDS + 1):
        tables.append(mark(summed(_hashed_counts(parts, length, tables), "hash"), "hash"))
    phrases = summed(_exact_counts(parts, tables), "keys").checkpoint()
    found = words.select(F.array("key").alias("keys"), "n").union(phrases)
    return words.select(lang.alias("lang"), F.substring_index("entry", " ", 1).alias("word"), "key", "n").join(totals, "lang"), found


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Phrases that occur more often than every longer one around them.  A phrase is never rarer than one that holds
    it, so a single word more in front or behind decides."""
    shorter = F.size("keys") - 1
    parts = F.array(F.slice("keys", F.lit(1), shorter), F.slice("keys", F.lit(2), shorter))
    around = phrases.filter(shorter > 1).select(F.explode(parts).alias("keys"), "n")
    around = around.groupBy("keys").agg(F.max("n").alias("_around"))
    return phrases.join(around, "keys", "left").filter(F.coalesce("_around", F.lit(0)) < F.col("n")).drop("_around")


def _score(a: Column, n: Column, first: Column, rest: Column) -> Column:
    """A thousand times the count over the one expected by chance, rounded down, in exact decimals."""
    a, n, first, rest = (c.cast("decimal(19,0)") for c in (a, n, first, rest))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, first * rest)


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by score: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends, and pieces into words at spaces and
    tabs.  Phrases of 2 to ``LONGEST`` words within a piece count if they occur ``a`` >= ``least`` times.  Each can be
    cut into two parts that occur ``l`` and ``r`` times; with ``n`` words in the language, the score is
    floor(1000 a n / (l r)) for the cut where that is lowest (the first on ties).  A phrase that never occurs outside
    a longer one is left out.  Ties rank by ``a``, then by phrase.

    NULL and empty texts have no words; a NULL language is ``und``.  Every row counts, repeated ones too; other columns
    are ignored, and an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    shards = index_shards(docs, text_col, lang_col).checkpoint()
    words, counted = frequent_phrases(shards, least)
    chosen = _without_parts(counted.filter(F.size("keys") > 1)).checkpoint()
    spelt = (
        chosen.select("keys", F.posexplode("keys").alias("at", "key"))
        .join(words.select("key", "lang", "word", "total"), "key")
        .groupBy("keys")
        .agg(
            F.first("lang").alias("lang"), F.first("total").alias("total"),
            F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"),
        )
    )
    cut = F.col("cut")
    cuts = chosen.select("keys", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("keys") - 1)).alias("cut"))
    cuts = cuts.withColumns(
        {"first": F.slice("keys", F.lit(1), cut), "rest": F.slice("keys", cut + 1, F.size("keys") - cut)}
    )
    counts = (
        cuts.join(counted.select(F.col("keys").alias("first"), F.col("n").alias("l")), "first")
        .join(counted.select(F.col("keys").alias("rest"), F.col("n").alias("r")), "rest")
        .join(spelt, "keys")
        .withColumn("score", _score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "n", "best.l", "best.r", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the table ``documents``."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
