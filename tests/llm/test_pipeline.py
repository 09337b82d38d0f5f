"""The stages from documents to training sequences, one after the other, on made-up documents."""

import random
from collections import Counter

import corpus_pipeline

NOTICE = "Printed on recycled paper by the members"


def made_up_corpus():
    """Clean texts, toxic ones (every fifth), and near copies of ten clean ones under new ids."""
    rnd = random.Random(11)
    calm = ["".join(rnd.choices("klmnopqrst", k=9)) for _ in range(400)]
    texts = []
    for i in range(500):
        words = rnd.choices(calm, k=60)
        if i % 5 == 0:
            words += rnd.choices(["vilexx", "nastyy", "awfull"], k=3)
        texts.append(" ".join(words) + (f"\n{NOTICE}" if i % 5 == 1 else ""))
    copies = [texts[i].replace(" ", "  ", 1) + " end" for i in range(2, 52, 5)]
    return texts + copies


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    texts = made_up_corpus()
    rows = [(i, text, "abc"[i % 3], len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, n_chars long")
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    # One document has two labels that disagree.
    spark.createDataFrame([*labels, (0, 0)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    clean = {i for i in range(len(texts)) if i >= 500 or i % 5}

    kept = corpus_pipeline.reject_toxic(spark, docs, root).checkpoint()
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == clean | {None}

    kept = corpus_pipeline.drop_boilerplate(spark, kept, root).checkpoint()
    lines = {r["doc_id"]: r for r in kept.collect()}
    assert kept.columns == docs.columns and set(lines) == clean | {None}
    assert [i for i in clean if NOTICE in lines[i]["text"]] == [496]
    assert all(lines[i]["n_chars"] == len(lines[i]["text"]) for i in clean)
    assert all(lines[i]["text"] == texts[i].split("\n")[0] for i in clean - {496})

    kept = corpus_pipeline.drop_near_duplicates(spark, kept, root).checkpoint()
    single = {i for i in clean if i < 500}
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == single | {None}

    mixed = corpus_pipeline.mix_sources(spark, kept, root)
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert mixed.columns == docs.columns and set(copies) <= single | {None} and max(copies.values()) <= 3

    sequences = corpus_pipeline.run(spark, root).collect()
    packed = {i for r in sequences for i in r["doc_ids"]}
    assert packed - {None} == set(copies) - {None}
