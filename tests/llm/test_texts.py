"""Benchmark passages against brute force; language, toxicity and licences by held-out accuracy."""

import random
import re

import numpy as np
import pandas as pd

import corpus_pipeline
from retentio.llm import contamination, language, licences, toxicity
from retentio.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_scan_of_all_places(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 400)
    chance = random.Random(3)
    word = lambda: chance.choice(["the", "of", "Ünd", "a1", *("".join(chance.choice("xyz") for _ in range(3)) for _ in range(3))])
    text = lambda n: "".join(word() + chance.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(25)) for i in range(12)] + [(20, "the of"), (21, None), (22, " -- "), (20, "Zebra"), (None, "the"), (30, "the the the " * 5)]
    docs = [(0, None), (1, ""), (2, "THE--OF the zebra"), (3, "the " * 40), (4, items[0][1]), (5, " ".join(_words(items[1][1])[5:16]))]
    docs += [(10 + i, text(30) + chance.choice(items[:12])[1][: chance.randrange(20, 200)] + text(30)) for i in range(40)]
    want = {}
    for doc_id, body in docs:
        words, hit, found = _words(body), set(), set()
        for item_id, item in items:
            asked = _words(item)
            for at in range(max(1, len(asked) - 9)) if asked and item_id is not None else ():
                window = asked[at : at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        found.add(str(item_id))
        want[doc_id] = (len(words), len(hit), sorted(found))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, pos int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination.find_contamination(table, benchmark).collect()}
    assert got == want
    twice = contamination.find_contamination(table.union(table), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in twice.collect()} == want
    assert contamination.find_contamination(table.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in contamination.find_contamination(table, benchmark.limit(0)).collect()} == {0}


def test_proximity_finds_words_that_moved(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red x green blue"), (3, "red x x x green blue")], "doc_id bigint, text string")
    terms = spark.createDataFrame([("red", 1), ("green", 2), ("blue", 3)], "word string, term bigint")
    phrase = spark.createDataFrame([(9, 3, 0, 1), (9, 3, 1, 2), (9, 3, 2, 3)], "phrase bigint, length int, place int, term bigint")
    index = contamination.index_terms(docs, terms)
    found = lambda slack: {r.doc_id for r in contamination.find_phrases(index, phrase, slack).collect()}
    assert (found(0), found(1)) == ({1}, {1, 2})


def test_languages_of_unseen_documents(spark, data_root):
    docs = spark.read.parquet(table_path(f"{data_root}/sf0.01", "documents"))
    model = language.fit_language_model(docs.where("doc_id % 4 != 2"))
    found = language.predict_languages(docs.where("doc_id % 4 = 2"), model).select("lang", "lang_pred", "score").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95 and found.score.between(0, 1).all()
    odd = model.predict(pd.Series([None, "", "12 !", "é" * 300_000], index=[4, 5, 6, 7]))
    assert odd.lang_pred.tolist()[:3] == ["und"] * 3 and odd.lang_pred[7] != "und"
    untaught = language.fit_language_model(docs.limit(0))
    assert untaught.predict(pd.Series(["text"])).lang_pred.tolist() == ["und"]


def test_a_language_with_one_short_text_takes_nothing_from_the_others(spark, data_root):
    docs = spark.read.parquet(table_path(f"{data_root}/sf0.01", "documents")).select("doc_id", "text", "lang")
    short = spark.createDataFrame([(-1, "ok then", "xx")], docs.schema)
    model = language.fit_language_model(docs.where("doc_id % 4 != 2").union(short))
    found = language.predict_languages(docs.where("doc_id % 4 = 2"), model).select("lang", "lang_pred", "phrase_rate").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    assert "xx" in model.languages and (found.phrase_rate <= corpus_pipeline.MOST_PHRASES).mean() > 0.99


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = np.array([random.Random(1).randrange(3) for _ in range(60)])
    table = language.suffix_automaton(text, 3)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for size in range(6):
        for code in range(3**size):
            word, state = tuple(code // 3**k % 3 for k in range(size)), 0
            for symbol in word:
                state = table[state, symbol] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


def test_toxicity_finds_words_in_unseen_texts():
    chance = random.Random(6)
    word = lambda: "".join(chance.choice("aeioulnrst") for _ in range(5))
    def text(toxic):
        words = [word() for _ in range(chance.randrange(1, 120))]
        # "grumpf" and "blorgh" are made-up insults.
        return " ".join([*words, chance.choice(["Grumpf!", "blorgh"]), *words[:9]] if toxic else words)
    labels = np.array([i % 2 for i in range(600)])
    texts = [text(label) for label in labels]
    model = toxicity.RecurrentScorer().fit(texts[:400], labels[:400])
    scores = model.score(pd.Series(texts[400:]))
    assert ((scores >= 0.3) == labels[400:]).mean() > 0.95
    odd = model.score(pd.Series([None, "", "?!", "calm " * 60_000 + "grumpf", "calm " * 60_000]))
    assert odd.between(0, 1).all() and odd[3] > 0.5 > odd[4]


def test_toxicity_gradients():
    words = toxicity.Words.of(["a b c d e f", "x y", "b g h " * 9])
    codes, _ = words.windows()
    model, toxic = toxicity.RecurrentScorer(), np.array([1, 0, 1, 1, 0, 1])[: len(codes)]
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    def loss():
        p = model.window_scores(words, codes)
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))
    for name, gradient in model.gradients(words, codes, toxic).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.p[name][place] += 1e-3
        above = loss()
        model.p[name][place] -= 2e-3
        assert np.isclose((above - loss()) / 2e-3, gradient[place], rtol=1e-2)
        model.p[name][place] += 1e-3


def test_licence_notices_are_told_apart(spark):
    prose = ["The river rose in spring.", "She was licensed to drive a bus.", "All of the rights were listed on the wall of the town hall."]
    rows = [
        (1, "Some text.\nReleased under the MIT License."), (2, "This work is licensed under the GNU General Public License, version 3.\nmore"),
        (3, "Licensed under CC BY-NC 4.0.\nAll rights reserved."), (4, "\n".join(prose)), (5, None), (6, ""), (7, "word " * 50_000),
        (8, "(c) 2020 Someone. Licensed under the Apache License, Version 2.0."),
    ] + [(100 + i, f"{prose[0]} {i} birds sat on the roof {i * 7} times.") for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_notices int")
    got = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert {i: v for i, v in got.items() if v} == {1: ["MIT"], 2: ["GPL"], 3: ["All rights reserved", "CC BY-NC"], 8: ["Apache"]}
    assert len(got) == len(rows)
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_every_paragraph_teaches_the_unknown_licence_class(spark):
    plain = [f"Boat {i} came home at {i * 3} with {i * 7} fish." for i in range(2100)]
    # Made-up sentences that use words of notices; they stand behind all others or before them.
    alike = [f"In year {i} she was licensed under the old law of the town, and {i} guests heard it." for i in range(300)]
    fit = lambda texts: licences.LicenceClassifier.fit(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    last, first = fit(plain + alike), fit(alike + plain)
    assert np.allclose(last.model.coefficientMatrix.toArray(), first.model.coefficientMatrix.toArray(), atol=1e-3)
    assert np.isclose(last.threshold, first.threshold, atol=1e-3)


def test_signs_are_no_letters():
    model = language.LanguageModel.fit({"en": "the cat sat on the mat", "fr": "le chat est sur le tapis"})
    assert model.predict(pd.Series(["½ ²", "① 12", None, "the mat", "½ le chat"]))["lang_pred"].tolist() == ["und", "und", "und", "en", "fr"]
