"""Collocations against a direct count of all phrases."""

import os
import random
import re
from collections import Counter

import numpy as np

from shoplake.llm import collocations
from shoplake.llm.collocations import LONGEST, Phrases, PhraseIndex, last_to_first


def count_phrases(rows):
    """How often each phrase occurs, by language and words, and the number of words of each language."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, LONGEST + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def counted_directly(rows, least, top):
    """The strongest phrases from a direct count: (lang, rank, phrase, a, l, r, n, score)."""
    counts, totals = count_phrases(rows)
    often = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    inside = set()
    for lang, *words in often:
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                if often[(lang, *words)] >= counts[part]:
                    inside.add(part)
    scored = []
    for key, a in often.items():
        if key not in inside:
            n, cuts = totals[key[0]], []
            for cut in range(2, len(key)):
                left, right = counts[key[:cut]], counts[(key[0], *key[cut:])]
                cuts.append((1000 * a * n // (left * right), cut, left, right))
            score, _, left, right = min(cuts)
            scored.append((key[0], -score, -a, " ".join(key[1:]), left, right, n))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(scored, key=lambda r: (r[0], r[1], r[2], r[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase, -a, left, right, n, -score))
    return out


def made_up_rows(seed, count):
    rnd = random.Random(seed)
    words = ["New", "york", "City", "é", "the", "of", "a\x85b", "中文", "x"]
    marks = [" ", "  ", "\t", ", ", "\n", " . "]
    rows = []
    for _ in range(count):
        text = "".join(rnd.choice(words) + rnd.choices(marks, [20, 2, 2, 1, 1, 1])[0] for _ in range(rnd.randint(0, 40)))
        rows.append((text + "In the middle of nowhere" * rnd.randint(0, 1), rnd.choice(["en", "de", "und", None, "EN"])))
    return [*rows, (None, "en"), ("", None), ("...", "xx")]


def test_phrases_equal_a_direct_count(spark):
    rows = made_up_rows(1, 400)
    docs = spark.createDataFrame([(*r, 1, 2, "z") for r in rows], "text string, lang string, rank int, n int, keys string")
    for least, top in ((5, 2000), (12, 7)):
        found = collocations.collocations(docs.repartition(5), least=least, top=top).collect()
        assert sorted(map(tuple, found)) == counted_directly(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs, least=10**6).count() == 0


def test_long_documents_and_small_shards(spark):
    rows = made_up_rows(2, 200) + [("new York city " * 3000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    shards = collocations.index_shards(docs, "text", "lang").checkpoint()
    _, counted = collocations.frequent_phrases(shards, 20)
    counts, _ = count_phrases(rows)
    assert shards.count() > 5
    assert sorted(r["n"] for r in counted.collect()) == sorted(n for n in counts.values() if n >= 20)


def test_both_directions_find_the_same_phrases():
    rnd = random.Random(4)
    sequence = np.array([0] + [rnd.choice([0, 1, 1, 2, 3]) for _ in range(300)])
    index = PhraseIndex((last_to_first(sequence, 4), last_to_first(sequence[::-1], 4)), np.bincount(sequence))
    for sides in ((0, 0, 0), (1, 1, 1), (0, 1, 0), (1, 0, 1)):
        phrases: Phrases = index.single
        for size, side in enumerate(sides, start=2):
            phrases = index.extend(phrases, side)
            found = {tuple(w): c for w, c in zip(phrases.words.tolist(), phrases.count.tolist())}
            direct = Counter(tuple(sequence[i : i + size].tolist()) for i in range(len(sequence) - size + 1))
            assert found == {k: c for k, c in direct.items() if 0 not in k}


def test_the_strongest_phrases_of_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    found = collocations.collocations_job(spark, root).collect()
    assert found and sorted(map(tuple, found)) == counted_directly(rows, 100, 2000)
