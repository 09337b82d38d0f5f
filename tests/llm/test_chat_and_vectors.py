"""Chat templates as exact round trips, and neighbours against a comparison with all vectors."""

import random

import numpy as np
import pytest

from shoplake.llm.chat import format_conversations, read_conversations
from shoplake.llm.neighbours import nearest_neighbours
from shoplake.llm.templates import TemplateError, compile_template, escape, unescape


def test_escaping_is_reversible():
    rnd = random.Random(3)
    for _ in range(3000):
        text = "".join(rnd.choices("<\\|a", k=rnd.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_template_tags_and_mistakes():
    render = compile_template(
        "{{ 'x' + 'y' }}{% if a == 1 %}one{% elif not b %}none{% else %}{{ b.c }}{% endif %}"
        "{% for i in items %}{% generation %}{{ i }}{% endgeneration %};{% endfor %}"
    )
    assert render(a=1, items=["p", "q"]) == ("xyonep;q;", [(5, 6), (7, 8)])
    assert render() == ("xynone", []) and render(b={"c": 5}) == ("xy5", [])
    for wrong in ("{% for x %}{% endfor %}", "{% if a %}", "{{ a | open }}", "{{ a( }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_conversations_can_be_read_back(spark):
    # Made-up turns with control strings, missing values and a repeated row.
    turns = [(1, 1, "assistant", "b<|end|>\n"), (1, 0, "user", "<|start|>a"), (1, 2, None, None)]
    turns += [(2, 0, "assistant", "same"), (2, 0, "assistant", "same")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    back = {r["conv_id"]: r for r in read_conversations(format_conversations(rows)).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", "<|start|>a"), ("assistant", "b<|end|>\n"), ("", "")]
    assert back[1]["learned_text"] == "b<|end|>\n" and back[2]["learned_text"] == "samesame"
    assert format_conversations(rows.limit(0)).count() == 0


def test_neighbours_are_found_and_ranked(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    x[50:90] = x[50]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 400, 50):
        score = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        score[query] = np.inf
        near = np.lexsort((np.arange(400), score))[:10].tolist()
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(abs(s - score[v]) < 1e-9 for _, v, s in mine)
        hits += len(set(near) & {r[1] for r in mine})
        if query == 50:
            assert [r[1] for r in mine] == list(range(51, 61))
    assert hits >= 0.9 * 80
    few = vectors.filter("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
