"""Operators on documents: results against plain Python on small made-up texts, odd rows included."""

import hashlib
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import fingerprints, lines, mixing, near_duplicates, packing, personal_data, token_counts, toxicity
from shoplake.llm.tokenizer import PartEncoder

SCHEMA = "doc_id long, text string, source string, n long, size string"


def documents(spark, texts):
    """Rows with extra columns whose names clash with those that operators add."""
    rows = [(i, text, "ab"[i % 2] if i % 7 else None, 1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed, count=120):
    """Near and exact copies, texts shorter than a shingle, blank, empty and NULL ones."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[rnd.choice(words) for _ in range(rnd.randint(30, 90))] for _ in range(12)]
    texts = [None, "", "  \n", "One two", "one TWO", "three"]
    while len(texts) < count:
        text = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 3)):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        texts.append(" ".join(text))
    return texts


def test_near_duplicates_equal_the_comparison_of_all_pairs(spark):
    texts = made_up_texts(4)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_a_text_without_id_links_its_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    first = ["x" if i in (20, 40, 60, 80) else word for i, word in enumerate(words)]
    second = ["y" if i in (110, 130, 150, 170) else word for i, word in enumerate(words)]
    rows = [(1, " ".join(first)), (2, " ".join(second)), (3, "something else")]
    apart = spark.createDataFrame(rows, "doc_id long, text string")
    linked = spark.createDataFrame([*rows, (None, " ".join(words))], "doc_id long, text string")
    groups = [
        {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
        for docs in (apart, linked)
    ]
    assert groups == [{1: 1, 2: 2, 3: 3}, {1: 1, 2: 1, 3: 3, None: 1}]


def test_shared_lines_go_except_in_the_last_document(spark):
    notice = "All rights reserved, every one"
    texts = [f"a\n{notice}\nb", f" {notice.upper()}\t", f"{notice}\n{notice}", "short\nshort", None, ""]
    out = {r["doc_id"]: r for r in lines.drop_shared_lines(documents(spark, texts)).collect()}
    assert [out[i]["text"] for i in range(6)] == ["a\nb", "", f"{notice}\n{notice}", "short\nshort", "", ""]
    assert [(out[i]["n_lines"], out[i]["n_dropped"]) for i in range(6)] == [(3, 1), (1, 1), (2, 0), (2, 0), (1, 0), (1, 0)]
    assert lines.drop_shared_lines(documents(spark, texts).limit(0)).count() == 0


def test_targets_stop_at_three_times_a_source_and_copies_follow(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 90), ("c", 0), (None, 100)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # "a" is full at 30; the other 170 are shared 2 to 5, as "c" has nothing to give.
    assert targets["a"] == 30 and targets["c"] == 0
    assert targets["b"] == pytest.approx(170 * 2 / 7) and targets[None] == pytest.approx(170 * 5 / 7)
    docs = documents(spark, ["word " * (1 + i % 9) for i in range(400)] + [None, ""])
    planned = mixing.plan_copies(docs).collect()
    taken = defaultdict(int)
    for r in planned:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    for r in planned:
        assert abs(taken[r["source"]] - r["target"]) <= 0.03 * r["target"]
    assert mixing.mix_documents(docs).count() == sum(r["copies"] for r in planned)
    assert mixing.plan_copies(docs.limit(0)).count() == 0


def test_token_counts_equal_whole_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rnd = random.Random(5)
    pieces = [" ", "  ", "\n", "a", "don", "'t", "é", "中", "\x85", "\x1c", "<|endoftext|>", "<|", "."]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 60))) for _ in range(500)] + ["a" * 5000]
    expected = [len(whole.encode(text, add_special_tokens=False).ids) for text in texts]
    encoders = PartEncoder(path, " "), PartEncoder(path)
    for chunk, overlap in ((20_000, 200), (13, 5), (7, 20)):
        assert token_counts.count_tokens(encoders, texts, chunk, overlap) == expected


def test_long_texts_are_spliced_from_few_short_chunks():
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = []

    class Recorder(PartEncoder):
        def encode(self, text):
            encoded.append(len(text))
            return super().encode(text)

    text = "A stable word, then 中文 and more.\n  " * 3000 + "x" * 3000 + " end" * 2000
    expected = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert token_counts.count_spliced(Recorder(path), text, 5000, 100) == expected
    assert max(encoded) < 20_000 and sum(encoded) < 1.3 * len(text)


def test_token_counts_keep_every_row(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = [(1, None), (1, "é <|endoftext|>"), (1, "é <|endoftext|>"), (None, ""), (2, "word " * 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_tokens", "1 AS id")
    found = sorted((tuple(r) for r in token_counts.token_counts(docs, path).collect()), key=str)
    assert found == [(1, 0, 0, False), (1, 16, 3, False), (1, 16, 3, False), (2, 5500, 1101, True), (None, 0, 0, False)]
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = made_up_texts(6, 60) + ["Don't stop. <|ENDOFTEXT|> " * 40]
    pieces = packing.tokenised_pieces(documents(spark, texts), path, capacity=256)
    placed = packing.place_pieces(pieces, ["doc_id", "start"], capacity=256)
    found = defaultdict(dict)
    for r in placed.withColumn("ids", packing.wide_ids("ids", "length")).collect():
        found[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], np.uint32).tolist()
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    sequences = packing.packed_sequences(placed).collect()
    assert all(len(r["ids"]) == 4 * r["n_tokens"] <= 4 * 256 for r in sequences)
    assert packing.place_pieces(pieces.limit(0), ["doc_id", "start"]).count() == 0


def test_the_pipeline_ends_with_the_token_ids_of_all_documents(spark):
    whole = Tokenizer.from_file(packing.default_tokenizer())
    texts = made_up_texts(9, 30)
    sequences = corpus_pipeline.pack(spark, documents(spark, texts), "").collect()
    found = []
    for r in sequences:
        ids = np.frombuffer(r["ids"], np.uint32).tolist()
        assert len(ids) == r["n_tokens"] <= packing.SEQUENCE_TOKENS
        for i in r["doc_ids"]:
            own = whole.encode(texts[i] or "", add_special_tokens=False).ids + [packing.END_ID]
            assert ids[: len(own)] == own
            ids = ids[len(own) :]
            found.append(i)
        assert not ids
    assert sorted(found) == list(range(len(texts)))


def test_patterns_place_every_piece_within_the_capacity():
    rnd = random.Random(2)
    for _ in range(100):
        counts = {rnd.randint(1, 64): rnd.randint(1, 500) for _ in range(rnd.randint(1, 30))}
        placed = defaultdict(int)
        for packs, content in packing.pack_histogram(counts, 64):
            assert packs > 0 and sum(length * n for length, n in content.items()) <= 64
            for length, n in content.items():
                placed[length] += packs * n
        assert placed == counts


def test_winnowing_chooses_the_rightmost_smallest_hash():
    rnd = random.Random(1)
    for _ in range(300):
        hashes = np.array([rnd.randint(0, 5) for _ in range(rnd.randint(1, 40))], np.uint64)
        window = rnd.randint(1, 12)
        expected = []
        for i in range(max(1, len(hashes) - window + 1)):
            part = hashes[i : i + window]
            at = i + int(np.flatnonzero(part == part.min())[-1])
            if at not in expected:
                expected.append(at)
        assert fingerprints.winnow(hashes, window).tolist() == expected


def test_fingerprints_of_equal_similar_and_empty_texts(spark):
    texts = [made_up_texts(8)[-1], None, ""]
    docs = documents(spark, texts).withColumn("other", F.concat(F.lit("another beginning of some length, put before the text " * 2), "text"))
    marked = fingerprints.with_fingerprints(docs, {"text": "a", "other": "b"})
    rows = marked.withColumn("like", fingerprints.likeness(F.col("a"), F.col("b"))).orderBy("doc_id").collect()
    assert 0.5 < rows[0]["like"] < 1 and rows[1]["like"] == 1 and rows[2]["a"] == ""


def test_fingerprints_hold_few_texts_as_python_strings():
    texts = pa.array([None, ""] + [f"{i} made-up words " * 200 for i in range(3000)])
    tracemalloc.start()
    found = fingerprints.fingerprint_all(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and found[5].as_py() == fingerprints.fingerprint(texts[5].as_py())
    assert found[0].as_py() == "" and len(fingerprints.fingerprint_all(texts[:0])) == 0
    assert peak < texts.nbytes / 4


def test_severity_model_finds_held_out_toxic_texts(spark):
    rnd = random.Random(3)
    words = [f"calm{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts, grades = [], []
    for i in range(600):  # made-up texts: every fifth one holds insults
        text = rnd.choices(words, k=40) + rnd.choices(["vilexx", "nastyy", "awfull"], k=rnd.randint(1, 4)) * (i % 5 == 0)
        texts.append(" ".join(text))
        grades.append(int(i % 5 == 0))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 300], "doc_id long, toxic int")
    model = toxicity.train_severity_model(docs, labels)
    scored = toxicity.score_severity(docs, model).orderBy("doc_id").collect()
    assert [int(r["toxic_probability"] >= 0.5) for r in scored[300:]] == [*grades[300:], 0, 0]
    assert len(scored[0]) == len(docs.columns) + 2
    unknown = toxicity.train_severity_model(docs, labels.limit(0))
    assert toxicity.score_severity(docs, unknown).filter("toxic_probability >= 0.5").count() == 0


def test_severity_model_keeps_the_evidence_of_a_rare_language(spark):
    rnd = random.Random(7)
    # Made-up words: 150 common insults, each with seven features, and two of a language with few texts.
    insults = ["".join(rnd.choices("abcdefghij", k=12)) for _ in range(150)]
    calm = ["".join(rnd.choices("klmnopqrst", k=12)) for _ in range(300)]
    texts = [rnd.choices(calm, k=10) + rnd.sample(insults, 12) * (i % 5 == 0) for i in range(2000)]
    texts += [[*rnd.choices(calm, k=10), "uvwxyzuvwxyz", "zyxwvuzyxwvu"] for _ in range(14)]
    docs = documents(spark, [" ".join(text) for text in texts])
    labels = [(i, int(i % 5 == 0 or i >= 2000)) for i in range(2012)]
    model = toxicity.train_severity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score_severity(docs.filter("doc_id >= 2012"), model).collect()
    assert len(scored) == 2 and all(r["toxic_probability"] >= 0.5 for r in scored)


def test_personal_data_in_odd_texts(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c+d@e.f 256.1.1.1", "é😀 10.0.0.255", "4111 1111 1111 1111; 4111-1111-1111-1112", "9" * 30_000]
    texts += ["+12 345 678 9 +1 (243) 555-5526", "a" * 100_000, None]
    docs = documents(spark, texts)
    found = {r["doc_id"]: [tuple(s) for s in r["verified"]] for r in personal_data.personal_data(docs).collect()}
    assert found[0] == [(0, 0, 5), (5, 0, 11)] and found[1] == [(3, 1, 13)] and found[2] == [(0, 2, 19)]
    assert found[3] == found[5] == found[6] == []
    assert found[4] == [(0, 3, 13), (14, 3, 31)]
    spans = F.array(F.struct(F.lit(3).alias("start"), F.lit(1).alias("kind"), F.lit(13).alias("stop")))
    hidden = docs.filter("doc_id = 1").select(personal_data.redact(F.col("text"), spans)).first()[0]
    assert hidden == "é😀 [ip]"


def test_all_spans_teach_what_personal_data_looks_like(spark, monkeypatch):
    # Addresses made up for the test; every second one is out of range.
    rows = [(i, f"host 10.0.{i}.{1 if i % 2 else 999} is up") for i in range(80)]
    candidates = personal_data.find_candidates(spark.createDataFrame(rows, "doc_id long, text string")).checkpoint()
    learned = []
    fit = personal_data.GBTClassifier.fit

    def counted(self, spans):
        learned.extend((r["id"], r["kind"], r["start"], r["stop"]) for r in spans.collect())
        return fit(self, spans)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counted)
    personal_data.select_spans(candidates).collect()
    assert sorted(learned) == sorted((r["id"], r["kind"], r["start"], r["stop"]) for r in candidates.collect())


def test_personal_data_of_rows_without_an_id_of_their_own(spark):
    # Made-up addresses.
    rows = [(None, "a@b.c"), (None, "to d@e.f"), (1, "10.0.0.255"), (1, "or 10.0.0.255"), (None, None)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r["doc_id"] or 0, [tuple(s) for s in r["verified"]]) for r in found)
    assert spans == [(0, []), (0, [(0, 0, 5)]), (0, [(3, 0, 8)]), (1, [(0, 1, 10)]), (1, [(3, 1, 13)])]


def test_short_damaged_addresses_are_candidates(spark):
    # Made-up addresses, two of them damaged on purpose.
    docs = documents(spark, ["10. 0. 0. 7", "8.8.8:8", "10.0.0.7", "12 34"])
    found = personal_data.find_candidates(docs).select("id", "kind", "value", "verified").orderBy("id").collect()
    assert [tuple(r) for r in found] == [
        (0, 1, "10. 0. 0. 7", False), (1, 1, "8.8.8:8", False), (2, 1, "10.0.0.7", True)
    ]


def test_digest_of_a_document_without_lines(spark):
    kept = lines.drop_shared_lines(documents(spark, [None])).select(F.sha2(F.col("text"), 256)).first()[0]
    assert kept == hashlib.sha256(b"").hexdigest()


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    notice = "All rights reserved, every one"
    rows = [(1, f"{notice}\nkept a"), (1, f"kept b\n{notice}"), (2, notice), (3, f"x\n{notice}"), (None, notice)]
    found = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in found) == sorted(["kept a", "kept b", "", f"x\n{notice}", notice])


def test_long_texts_take_time_in_proportion_to_their_length(spark):
    # Made-up addresses, one a line; the second text would take hours if the work grew with the square of its length.
    def text(count):
        return "\n".join(f"line {i} of a long log wrote to user{i}@example.org from 10.0.{i % 256}.1" for i in range(count))

    docs = spark.createDataFrame([(1, text(50)), (2, text(50)), (3, text(60_000))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in lines.drop_shared_lines(docs, min_docs=2).collect()}
    assert found[1]["text"] == "" and found[3]["n_dropped"] == 0 and found[3]["text"] == text(60_000)
    spans = {r["doc_id"]: r["verified"] for r in personal_data.personal_data(docs).collect()}[3]
    assert len(spans) == 120_000
    whole = text(60_000)
    assert whole[spans[-1]["start"] : spans[-1]["stop"]] == f"10.0.{59_999 % 256}.1"


def test_fingerprints_share_a_hash_of_every_long_common_passage():
    rnd = random.Random(6)
    reach = fingerprints.GRAM_CHARS + fingerprints.WINDOW_GRAMS - 1

    def hashes(text):
        return {part.split("@")[0] for part in fingerprints.fingerprint(text).split()}

    for _ in range(400):
        shared = "".join(rnd.choices("abcdefgh ", k=rnd.randint(reach, 120)))
        a, b = ("".join(rnd.choices("ijklmn", k=rnd.randint(0, 300))) for _ in range(2))
        assert hashes(a + shared) & hashes(shared + b)
    whole = "".join(rnd.choices("abcdefgh ", k=200))
    assert hashes(whole[:94]) & hashes(whole)
