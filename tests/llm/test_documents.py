"""Document operations against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tickwork.llm import languages, mixing, pieces, private, quality, repeats, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, _row int"


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, a shared passage, few words and none."""
    r = random.Random(3)
    say = lambda n: " ".join(r.choice(["the", "of", "Ab", "ab", "cé"]) + "".join(r.choices("adeinost", k=3)) for _ in range(n))
    base, shared = say(120), say(24)
    near = []
    for k in range(12):
        w = base.split()
        w[5 * k + 3] = f"x{k}"
        near.append(" ".join(w))
    others = [say(r.randrange(1, 90)) + "\n" + shared + "  \t" + say(40) for _ in range(12)]
    return [base, base, base.upper(), *near, *others, None, "", " \n\t ", "one", "One", "one two", "a b c\n" * 60, say(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    # Columns with the names of results and working columns must do no harm.
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 5}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def test_repeated_passages(docs):
    cut = {i: WORD.findall(t) for i, t in sorted(texts_of(docs).items())}
    first: dict[tuple, tuple] = {}
    for i, w in cut.items():
        for k in range(len(w) - 19):
            first.setdefault(tuple(w[k : k + 20]), (i, k))
    for r in repeats.without_repeats(docs).collect():
        w, gone = cut[r["doc_id"]], set()
        for k in range(len(w) - 19):
            if first[tuple(w[k : k + 20])] != (r["doc_id"], k):
                gone |= set(range(k, k + 20))
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert r["text"] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_rows_and_shared_ids_keep_one_copy(spark):
    say = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    rows = [(1, say(1)), (1, say(1)), (2, say(1)), (3, say(3)), (3, say(1)), (3, say(4) + " " + say(3)), (None, say(4)), (None, say(5)), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    left = [(r["doc_id"], r["n_removed"]) for r in got]
    assert left.count((1, 0)) == 2 and (2, 30) in left and (None, 30) in left
    kept = [w for r in got for w in r["text"].split()]
    assert {w: kept.count(w) for w in say(1).split()} == dict.fromkeys(say(1).split(), 2)  # both rows of document 1
    assert all(kept.count(w) == 1 for k in (3, 4, 5) for w in say(k).split())


def test_near_duplicates(docs):
    sets = {}
    for i, t in texts_of(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = similar.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if group[i] == i}


def test_quality_measures_and_verdicts(docs):
    texts = texts_of(docs)
    for r in quality.judge(docs, sample_rows=10).collect():
        w = WORD.findall(texts[r["doc_id"]])
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
    kept = quality.accepted(docs, sample_rows=10)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_clean_text_in_other_scripts_has_enough_letters(spark):
    r = random.Random(1)
    hindi = "यह किताब बहुत अच्छी है और मैं इसे हर दिन शाम को अपने बच्चों के साथ पढ़ता हूँ क्योंकि कहानियाँ सुंदर हैं"
    tamil = "இந்த புத்தகம் மிகவும் நன்றாக இருக்கிறது நான் தினமும் மாலையில் என் குழந்தைகளுடன் படிக்கிறேன்"
    greek = "Αυτό το βιβλίο είναι πολύ καλό και το διαβάζω κάθε βράδυ μαζί με τα παιδιά μου στο σπίτι"
    texts = [" ".join(r.sample(t.split(), len(t.split()))[i] for _ in range(9) for i in range(9)) for t in (hindi, tamil, greek)]
    rows = quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sample_rows=10).collect()
    assert [r["rejected_by"] for r in rows] == [None] * 3


def test_mix_meets_targets(docs):
    rows = mixing.repetitions(mixing.measured_sizes(docs)).collect()
    assert len(rows) == docs.count() and all(0 <= r["times"] <= 2 for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    assert mixing.mixed(docs).count() == sum(r["times"] for r in rows)


def test_mix_keeps_documents_without_id(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(4)], "doc_id long, text string, source string")
    assert sorted(r["text"] for r in mixing.mixed(docs, 1.0, 1.0).collect()) == [f"text {i}" for i in range(4)]


def test_mix_draws_short_documents_beside_a_long_one(spark):
    sizes = spark.createDataFrame([(i, "a", 20_000 if i == 0 else 300) for i in range(31)], "doc_id long, source string, size long")
    for seed in range(4):
        rows = mixing.repetitions(sizes, share_of_all=0.3, seed=seed).collect()
        assert sum(r["times"] * r["size"] for r in rows) == 8_700


def test_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    model = SentencePieceProcessor(model_file=path)
    odd = ["  two  blanks ", "=" * 700, "x" * 300, "日本語 𐍈 ▁", "\x00\n\n\t.", "a-=-=-=-" * 40]
    odd += [text for c in " -=_*#.x0\t\n" for n in (*range(1, 40), 255, 400) for text in (c * n, f"a{c * n}b{c * (n // 2)}")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = texts_of(rows)
    for r in pieces.with_pieces(rows, path).collect():
        ids = model.encode(texts[r["doc_id"]])
        assert r["ids"] == ids and r["decoded"] == model.decode(ids)


def test_private_data():
    # Made-up addresses and numbers.
    text = "Mail a.b@c.example, not @d. IP 10.0.0.255 or 10.0.0.256. +1 (555) 010-0199; 4111 1111 1111 1111, 4111111111111112"
    found = private.by_pattern(text)
    assert [(text[a:b], k) for a, b, k in found] == [
        ("a.b@c.example", "email"), ("10.0.0.255", "ip"), ("+1 (555) 010-0199", "phone"), ("4111 1111 1111 1111", "card"),
    ]
    field = private.learned()
    assert private.spans(field, ["", "Version 3. Licensed under CC BY 4.0 in 1999."]) == [[], []]
    leak = "then password=c0ffee12345678babe9 was seen"
    (span,) = private.spans(field, [leak])[0]
    assert private.masked(leak, [span]) == "then password=[secret] was seen"


def test_languages(spark):
    say = {"aa": ["kato", "miko", "sulo"], "bb": ["wrenth", "sprack", "gluft"]}
    r = random.Random(1)
    rows = [(i, " ".join(r.choices(say[lang], k=30)), lang) for i in range(60) for lang in ("aa", "bb")]
    field = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, "miko kato", None), (2, "gluft gluft wrenth kato", None), (3, None, None), (4, "12 ..", None)]
    got = {r["doc_id"]: r for r in languages.identify(spark.createDataFrame(odd, "doc_id long, text string, lang string"), field).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert all(0 <= x["score"] <= 1 for x in got.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        repeats.without_repeats(none), similar.near_duplicates(none), quality.judge(none), mixing.mixed(none),
        private.find(none), languages.identify(none, languages.train(none)),
    ):
        assert result.count() == 0
