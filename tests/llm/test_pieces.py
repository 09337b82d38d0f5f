"""SentencePiece encoding against the library's own, on texts with unusual characters and white space."""

import hashlib
import os
import random

import numpy as np
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shoplake.llm.pieces import CharacterMap, PieceEncoder, encode_pieces, piece_encoding_job


def odd_texts(seed, count):
    rnd = random.Random(seed)
    parts = [" ", "  ", "\n", "\t", "\r", "a", "The", "é", "中文", "▁", "\x00", "<s>", "</s>", "<unk>", "😀", "ﬁ", "9", "."]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(count)]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library_and_spans_tile_the_text():
    library, encoder = SentencePieceProcessor(model_file=model_path()), PieceEncoder(model_path())
    for text in [*odd_texts(1, 1500), "x" * 3000]:
        for block in (1 << 20, 7):
            ids, starts, ends = encoder.encode(text, block)
            assert ids.tolist() == library.encode(text)
            raw = text.encode()
            assert b"".join(raw[a:b] for a, b in zip(starts, ends)) == raw
            for i, a, b in zip(ids.tolist(), starts, ends):
                if not library.is_byte(i) and a > 0:
                    assert raw[a:b].decode().replace(" ", "▁") == library.id_to_piece(i)


def test_the_character_map_replaces_the_longest_prefix_and_keeps_its_source():
    new, begins, ends = CharacterMap([("ab", "X"), ("abc", "yz"), ("é", ""), ("d", "ü")]).apply("aababcéd b")
    assert new.tobytes().decode() == "aXyzü b"
    assert begins.tolist() == [0, 1, 3, 3, 8, 8, 9, 10] and ends.tolist() == [1, 3, 6, 6, 9, 9, 10, 11]


def test_normalising_follows_a_models_own_rules():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    encoder = PieceEncoder.__new__(PieceEncoder)
    encoder._map, encoder._squeezed, encoder._prefixed = CharacterMap(library.Decompile()), True, True
    for text in odd_texts(2, 800) + ["é 각", "   ", "ｶﾞ"]:
        text = text.replace("▁", "")
        normal, offsets = library.Normalize(text, with_offsets=True)
        mine, begins, _ = encoder.normalise(text)
        assert mine == normal
        at = np.cumsum([0] + [len(c.encode()) for c in mine])[:-1]
        source = np.cumsum([0] + [len(c.encode()) for c in text])
        if len(mine):
            assert begins[at].tolist() == source[offsets[:-1]].tolist()


def test_documents_with_odd_rows(spark):
    # Made-up texts; the columns ids and starts clash with those of the result.
    rows = [(1, "Some words", 5, "x"), (1, "Some words", 5, "x"), (None, " é", 5, "x"), (2, None, 5, "x"), (3, "", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, starts string")
    library = SentencePieceProcessor(model_file=model_path())
    found = encode_pieces(docs, model_path(), decoded=True).collect()
    assert [r["doc_id"] for r in found] == [1, 1, None, 2, 3]
    for r, (_, text, *_) in zip(found, rows):
        ids = np.frombuffer(r["ids"], np.uint32).tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True) and r["n_tokens"] == len(ids)
        assert r["decoded"] == (text or "") and len(r["starts"]) == len(r["ends"]) == len(ids) - 2
    assert encode_pieces(docs.limit(0), model_path()).count() == 0


def test_the_digests_of_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    library = SentencePieceProcessor(model_file=model_path())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = piece_encoding_job(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r["doc_id"]], add_bos=True, add_eos=True)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert r["covered_bytes"] == len(texts[r["doc_id"]].encode())
