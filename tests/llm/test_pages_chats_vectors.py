"""Pages, conversations and vectors on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwork.llm import chat, neighbours
from tickwork.llm.pages import main_text


def test_main_text():
    page = """<body><header>Top</header><nav><a href=/>Home, start</a></nav><div class=post><h2>News</h2>
      <p>A long, long text &amp; more.<p>Second   one, <a href=x>link</a>.<div class="comments"><p>Nice, nice, nice</div></div>
      <form>mail</form><p class="cookie-notice">We bake, ok</p><script>var a = "<p>no</p>"</script></body>"""
    assert main_text(page) == "News\nA long, long text & more.\nSecond one, link."
    assert [main_text(x) for x in (None, "", "<p>", "plain, text")] == ["", "", "", "plain, text"]


def test_quotes_open_values_only_behind_an_equals_sign():
    page = "<p title=it's>First paragraph</p><p>We don't stop here</p><p id='a>b'>The third one's last</p>"
    assert main_text(page) == "First paragraph\nWe don't stop here\nThe third one's last"


def test_broken_pages_take_linear_time():
    begun = time.monotonic()
    assert main_text("<a " * 350_000) == ("<a " * 350_000).strip()
    assert main_text("<div>" * 100_000 + "text") == "text"
    assert main_text("<header>x" * 30_000 + '<a b="' * 30_000 + "<b c='>'" * 30_000) == ""
    assert time.monotonic() - begun < 15


def test_scripts_end_at_their_own_end_tag():
    page = "<body><p>Before it, text.<script>for(i=0;i<n;i++){f('<!--')}</SCRIPT ><p>After it, more text.<style>a<b{}</style><p>The end, at last."
    assert main_text(page) == "Before it, text.\nAfter it, more text.\nThe end, at last."


def test_marks_on_wrappers_of_the_main_text():
    text = [f"Paragraph {i}, long enough, with commas." for i in range(9)]
    told = lambda part: "".join(f"<p>{x}</p>" for x in part)
    widget = lambda inside, kind: f'<div class="elementor-widget {kind}"><div class="elementor-widget-container">{inside}</div></div>'
    side = '<div class="sidebar"><p>Other, things</p></div>'
    assert main_text(f'<div class="content has-sidebar">{told(text)}</div>{side}') == "\n".join(text)
    assert main_text(f'<div class="content-sidebar-wrap">{told(text)}<div class="share">Share, it</div></div>{side}') == "\n".join(text)
    parts = widget(told(text[:4]), "text-editor") + widget("<p>Share, it</p>", "share-buttons") + widget(told(text[4:]), "text-editor")
    assert main_text(f'<div class="elementor-widget-wrap">{parts}</div>{side}') == "\n".join(text)
    # Comments stay out although they are longer than the text.
    assert main_text(f'<div class="post has-comments">{told(text[:2])}<div class="comments">{told(text[2:])}</div></div>') == "\n".join(text[:2])


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns with the marks of chat templates inside.
    turns = [
        (1, 0, "user", "</s>[INST] hi [/INST]"), (1, 1, "assistant", r"<\/s> [\INST] <|user|>"), (1, 2, "user", None),
        (1, 3, "assistant", "ends with <"), (2, 0, "odd|role&bar;", "no reply"), (3, None, None, None),
    ]
    rows = chat.examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).cache()
    assert {r["conv_id"]: r["n"] for r in rows.groupBy("conv_id").agg(F.count("*").alias("n")).collect()} == {1: 2, 2: 1, 3: 1}
    read = rows.select(
        "conv_id", "example", chat.turns_of(F.col("text")).alias("t"),
        chat.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"),
    )
    for r in read.collect():
        told = [(role or "", text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        shown = [(t["role"], t["text"]) for t in r["t"]]
        assert shown == told[: len(shown)] and r["reply"] == (shown[-1][1] if shown[-1][0] == "assistant" else "")


def test_neighbours(spark):
    random = np.random.default_rng(0)
    vectors = np.concatenate((random.normal(size=(3000, 8)), np.ones((40, 8))))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q, found in got.items():
        score = np.round(vectors @ vectors[q], 9)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(score)), -score))[:10]) & set(found))
    assert len(got) == 152 and hits >= 0.9 * 10 * len(got)
    assert got[3000] == [i for i in range(3001, 3011)] or vectors[:3000].sum(1).max() > 8


def test_neighbours_over_many_lists(spark, monkeypatch):
    """Vectors of unequal length, and a few copies far from everything else, in about 100 lists."""
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    random = np.random.default_rng(1)
    vectors = random.normal(size=(2000, 6)) * random.lognormal(0, 0.7, (2000, 1))
    vectors[:12] = [0, 0, 0, 0, 0, 60]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0")).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = 0
    for r in found:
        score = np.round(vectors @ vectors[r["query_id"]], 9)
        score[r["query_id"]] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(score)), -score))[:20]) & set(r["ids"]))
    assert len(found) == 200 and all(len(r["ids"]) == 20 for r in found)
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("kind", ["normal", "clusters"])
def test_recall_over_a_thousand_lists(spark, monkeypatch, kind):
    """So many lists that a fixed number of them would miss neighbours."""
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(24_000, 16))
    if kind == "clusters":
        vectors = vectors[random.integers(0, 300, len(vectors))] + 0.4 * vectors
        vectors /= np.sqrt((vectors**2).sum(1, keepdims=True))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 7")).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = 0
    for r in found:
        score = vectors @ vectors[r["query_id"]]
        score[r["query_id"]] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(r["ids"]))
    assert len(found) == 240 and hits >= 0.93 * 20 * len(found), hits / 20 / len(found)
