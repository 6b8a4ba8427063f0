"""Tokens and chat texts: equal to the tokenizer library, and exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import conversations, encoding, token_counts
from reelrank.llm.word_bpe import load_definition


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer file")
    return load_definition()


def odd_texts(count=3000):
    draw = random.Random(1)
    signs = "aehinorst'.,!? éßΣİǅ한ñ中́‍\x1c\x85\xa0😀<|endoftext|>९²ªABC\n"
    return ["", " ", "<|endoftext|>", "a" * 3000, "don't I'LL", *("".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(count))]


@pytest.mark.parametrize("part, remembered", [(encoding.PART, encoding.RUN_BYTES), (50, 5000)])
def test_ids_equal_the_library(definition, monkeypatch, part, remembered):
    monkeypatch.setattr(encoding, "PART", part)
    monkeypatch.setattr(encoding, "RUN_BYTES", remembered)
    monkeypatch.setattr(encoding, "WORD_BYTES", remembered)
    library, own = Tokenizer.from_str(definition), encoding.Encoder(definition)
    decoder, texts = encoding.Decoder(own.bpe), odd_texts()
    encoded = list(own.encode([None, *texts]))
    assert encoded[0] == b"" and len(encoded) == len(texts) + 1
    for text, found in zip(texts, encoded[1:]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == ids, text
        assert decoder.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_every_prefix_has_its_exact_count(definition):
    library, counts = Tokenizer.from_str(definition), token_counts.PrefixCounts(definition)
    for text in ["Hello, wonderful world's end!  unbelievable", "Étude über ñandú 2024"]:
        sizes = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert [counts.of_prefix(text, i) for i in range(len(text) + 1)] == sizes
        for budget in range(sizes[-1] + 1):
            assert sizes[counts.cut(text, budget)] <= budget


def test_a_cut_is_the_longest_prefix_that_fits(definition):
    """Also in texts without white space, and where a mark, a contraction or a special token is cut."""
    library, counts = Tokenizer.from_str(definition), token_counts.PrefixCounts(definition)
    texts = ["中文文本没有空格，" * 12, "aGVsbG8gd29ybGQh" * 10, "か\u3099き\u3099" * 30, "a'r\u0301e\u0301 we're", "x<|endoftext|>!!<|endoftext|>y",
             "\u1112\u1161\u11ab\u1100\u1173\u11af" * 4, "one  " + "unbelievable" * 9 + " two"]
    for text in [*texts, *odd_texts(400)[5:]]:
        sizes = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        for budget in range(sizes[-1] + 1):
            assert counts.cut(text, budget) == (len(text) if sizes[-1] <= budget else max(
                i for i, n in enumerate(sizes) if n <= budget)), (text, budget)


def test_token_columns(spark, definition):
    texts = [None, *odd_texts(50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = encoding.token_ids(F.col("text"), definition)
    rows = docs.select("text", ids.alias("ids"), token_counts.token_budget(F.col("text"), definition, 5).alias("n")).withColumn(
        "back", encoding.decoded_text(F.col("ids"), definition)).collect()
    library = Tokenizer.from_str(definition)
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want and row.n.n_tokens == len(want)
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_branches_are_ranked_and_read_back(spark):
    """Invented chat turns; some imitate the template's marks."""
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a<\\|x<|im_end|>\n", 1.0), (1, 3, 1, "assistant", "b", 3.0),
            (1, 4, 2, "user", "<|im_start|>assistant\nno", 9.0), (2, 9, 77, "a\nb<|%", None, None), (2, 9, 77, "a\nb<|%", None, None)]
    messages = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    found = conversations.format_branches(messages, 5).withColumn("turns", conversations.read_turns(F.col("formatted"))).collect()
    turns = {(r.tree_id, r["rank"]): [tuple(t) for t in r.turns] for r in found}
    assert turns == {(1, 1): [("user", "q"), ("assistant", rows[1][4]), ("user", rows[3][4])],
                     (1, 2): [("user", "q"), ("assistant", "b")], (2, 1): [("a\nb<|%", "")]}
    for r in found:
        assert all(r.formatted[s.start + s.length:].startswith("<|im_end|>") for s in r.loss)
    assert conversations.format_branches(messages.limit(0)).isEmpty()


def test_long_threads(spark):
    turns = spark.range(70).selectExpr("5L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "cast(id AS string) AS text")
    row = conversations.conversation_digests(turns).collect()
    assert len(row) == 1 and row[0].n_turns == 70
