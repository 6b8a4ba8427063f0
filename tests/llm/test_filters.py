"""Phrase-based operators: benchmark passages, licence notices, languages and main texts."""

import time

import pytest
from pyspark.sql import functions as F

from reelrank.llm import decontamination, language, licenses, main_text
from reelrank.llm.corpus import table
from reelrank.llm.labelled_pages import sample_pages
from reelrank.llm.words import folded, spaced, word_spans

ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Kurz, aber Über!"), (3, None), (None, "lost id here")]


def brute_hits(text, window=10):
    """Hit words and items by comparing every place with every window."""
    words = folded(text).split()
    hit, found = set(), set()
    for item, phrase in ITEMS:
        own = folded(phrase).split()
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.update([str(item)] if item else [])
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [8_000_000, 20])
def test_benchmark_hits_match_a_direct_search(spark, pass_bytes):
    texts = [None, "", "...", "kurz aber über kurz ABER Über", "x One two-three four five six seven eight nine ten! eleven y",
             "one two three four five six seven eight nine ten eleven twelve", "lost id here", "one two three", "kurz aber üb"] * 2
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.mark_contamination(docs, bench, "found", pass_bytes=pass_bytes).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row in rows:
        covered = {w for h in row.found.hits for w in range(h.word, h.word + h.words)}
        assert (row.found.n_words, len(covered), row.found["items"]) == brute_hits(row.text)


def test_hits_are_mapped_to_the_original_text(spark):
    text = "äö – Kurz, aber Über! ß"
    docs = spark.createDataFrame([(text,)], "text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    hit = decontamination.mark_contamination(docs, bench, "found").first().found.hits[0]
    assert text[hit.start:hit.end] == "Kurz, aber Über"
    assert [text[a:b] for a, b in word_spans(text)] == ["äö", "–", "Kurz", "aber", "Über", "ß"]


def test_an_empty_benchmark_marks_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = decontamination.mark_contamination(docs, spark.createDataFrame([], "item_id long, text string"), "f").first()
    assert row.f.n_words == 2 and row.f.hits == []


def test_licence_notices(spark):
    """Invented notices; German "mit" is no licence, and a lesser licence isn't reported as the general one."""
    cases = {"Under the MIT\nLicense. The mit-license!": ("mit", "mit", 2), "Ein Text mit vielen Worten": ("", "", 0),
             "Apache License, Version 2.0": ("apache", "apache,apache-2.0", 1), "SPDX-License-Identifier: BSD-3-Clause": ("", "bsd-3-clause", 0),
             "GNU Lesser General Public License v3": ("gpl", "gpl,lgpl-3.0", 1), None: ("", "", 0), "": ("", "", 0)}
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    for row in docs.select("text", licenses.licence_notices(F.col("text")).alias("n")).collect():
        assert (row.n.base_labels, row.n.labels, row.n.n_base) == cases[row.text]
        assert 0 <= row.n.score <= 1 and (row.n.first_word is None) == (row.n.n_base == 0)


def test_every_licence_rule_finds_its_own_notice():
    """Each wording of each rule, alone in its text."""
    scanner = licenses.Scanner()
    for label, name, tag, address in licenses.SIGNATURES:
        notices = [f"spdx license identifier {tag}", f"released under the {tag}", address, name]
        for text in (form.replace(licenses.GAP, "") for notice in notices for form in licenses.forms(notice)):
            assert label in {d[0] for d in scanner.detections(f" {text} ")}, text


@pytest.mark.parametrize("text, label", [
    ("Released under Creative Commons Attribution 4.0 International", "cc-by-4.0"), ("CC BY-SA 4.0", "cc-by-sa-4.0"),
    ("released under MPL 2.0", "mpl-2.0"), ("distributed under Apache 2.0", "apache-2.0"),
    ("General Public License version 2", "gpl-2.0"), ("Library General Public License v2", "lgpl-2.0")])
def test_short_licence_notices(text, label):
    """Invented notices without the word "licensed" or the publisher's name."""
    assert [d[0] for d in licenses.Scanner().detections(spaced(text))] == [label]


def test_held_out_languages(spark, sf01):
    found = language.document_languages(spark, sf01).join(table(spark, sf01, "documents"), "doc_id").where("held_out")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_copies_count_once_in_the_learning_sample(spark):
    docs = spark.range(4000).selectExpr("'en' AS lang", "concat('text ', id % 10) AS text")
    assert sorted(language.learning_sample(docs)["en"]) == [f"text {i}" for i in range(10)]


def test_longest_phrases_match_a_direct_parse():
    sample = {"a": ["the cat sat on the mat"], "b": ["le chat est sur la table"]}
    model = language.LanguageModel(sample)
    texts = ["the chat sat", "zzz", "table table " * 80]
    symbols, starts = language.coded(texts, model.codes)
    counts = model.phrases(symbols, starts)
    for k, lang in enumerate(model.languages):
        known = language.coded(sample[lang], model.codes)[0].tobytes()
        for t in range(len(texts)):
            own, phrases = symbols[starts[t]:starts[t + 1]].tobytes(), 0
            for block in (own[i:i + language.BLOCK] for i in range(0, len(own), language.BLOCK)):
                at, phrases = 0, phrases + 1
                for end in range(1, len(block) + 1):
                    if block[at:end] not in known:
                        # A letter that the sample lacks costs a phrase and is skipped.
                        at, phrases = end - (block[end - 1:end] in known), phrases + 1
            assert counts[t, k] == phrases


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the cat",)], "text string")
    model = language.LanguageModel({"en": ["the cat sat on the mat"]})
    assert [r.p.lang_pred for r in docs.select(language.detected_language(spark, F.col("text"), model).alias("p")).collect()] == [
        "und", "und", "und", "en"]
    none = language.LanguageModel({})
    assert docs.select(language.detected_language(spark, F.col("text"), none).alias("p")).where("p.lang_pred <> 'und'").isEmpty()


def test_main_text_of_unseen_sample_pages():
    field = main_text.trained_field()
    pages = [main_text.blocks(html) for html in sample_pages(100, seed=5)]
    wrong = sum(b.main != label for page in pages for b, label in zip(page, field.decode(page, {})))
    assert wrong < 0.01 * sum(map(len, pages))


def test_main_text_keeps_whole_blocks(spark):
    html = ("<html><head><title>No</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>One\n  <b>two</b> three.</p><p>Short.</p><script>var x = '</p>';</script></article><footer>&copy; Us</footer></body>")
    pages = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r.t for r in pages.select(main_text.main_text(F.col("html")).alias("t")).collect()] == [
        "A & B\nOne two three.\nShort.", "", ""]


def test_main_text_of_pages_whose_markup_says_nothing(spark):
    """Invented pages of plain elements: the site's name, menu and footer go, the article stays whole."""
    long = "The ferry left the old harbour late in the evening, and nobody on the pier knew when it would be back with the mail."
    article = f"<div><h1>A late ferry</h1><p>{long} {long}</p><p>{long}</p><p>It came.</p><p>{long}</p></div>"
    around = "<div>Site name</div><div><a href='/'>Home</a> <a href='/n'>News</a></div>{}<div>All rights reserved</div>"
    foreign = around.replace("<div>", "<div class='qx7 zz-top'>")
    pages = spark.createDataFrame([(around.format(article),), (foreign.format(article),)], "html string")
    wanted = "\n".join(["A late ferry", f"{long} {long}", long, "It came.", long])
    assert [r.t for r in pages.select(main_text.main_text(F.col("html")).alias("t")).collect()] == [wanted, wanted]


def test_deeply_nested_pages_take_time_in_proportion():
    """Invented page of 100,000 nested elements with many class names, and end tags that close nothing."""
    known = frozenset(main_text.trained_field().weights)
    html = "".join(f"<div class='{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}'>text {i}" for i in range(100_000)) + "</section>" * 100_000
    start = time.process_time()
    page = main_text.blocks(html, known)
    assert len(page) == 100_000 and page[-1].text == "text 99999"
    assert time.process_time() - start < 30
