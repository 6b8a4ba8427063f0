"""Stages of the corpus pipeline on small tables with missing, empty, repeated and unlabelled rows."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(words))


def documents(spark, lang="en"):
    texts = {1: prose(1), 2: prose(2), 3: prose(2), 4: None, 5: "", 6: " 12 ?!", 7: prose(7), 8: "short"}
    rows = [(i, t, lang if i % 2 else None, None, len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


def kept(stage, spark, docs, data_dir):
    out = STAGES[stage](spark, docs, data_dir)
    if stage != "tokens":
        assert out.columns == docs.columns
    return sorted((r.doc_id for r in out.collect()))


@pytest.mark.parametrize("stage", [s for s, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, sf001, stage):
    if stage == "tokens" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer file")
    assert kept(stage, spark, spark.createDataFrame([], SCHEMA), sf001) == []


@pytest.mark.parametrize("lang", ["en", None])
def test_texts_with_letters_pass_the_language_stage(spark, sf001, lang):
    """Also if no document has a language label."""
    assert kept("language", spark, documents(spark, lang), sf001) == [1, 2, 3, 7, 7, 8]


def test_one_of_near_copies_stays(spark, sf001):
    assert kept("near_copies", spark, documents(spark), sf001) == [1, 2, 4, 6, 7, 8]


def test_repeated_passages_go_and_documents_stay(spark, sf001):
    docs = documents(spark)
    assert kept("repeated_passages", spark, docs, sf001) == [1, 2, 3, 4, 5, 6, 7, 7, 8]
    left = {r.doc_id: r.text for r in STAGES["repeated_passages"](spark, docs, sf001).collect()}
    assert left[1] == prose(1) and left[8] == "short" and not left[2] and not left[3] and not left[7]


def test_benchmark_passages_remove_a_document(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 60").first().text
    leaked = spark.createDataFrame([(9, f"{prose(3)} {item.upper()} {prose(4)}", None, None, None)], SCHEMA)
    assert kept("benchmark_passages", spark, documents(spark).unionByName(leaked), sf001) == [1, 2, 3, 4, 5, 6, 7, 7, 8]


def test_tokens_of_every_document(spark, sf001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer file")
    rows = {r.doc_id: r for r in STAGES["tokens"](spark, documents(spark), sf001).collect()}
    assert rows[4].n_tokens == rows[5].n_tokens == 0 and all(rows[i].n_tokens == len(rows[i].input_ids) > 0 for i in (1, 6, 8))
