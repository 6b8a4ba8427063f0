"""Near copies, repeated passages and vector search against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import repeated_passages, simhash, vector_search
from reelrank.llm.components import connected_components


def groups(pairs, nodes):
    """Smallest reachable node of every node."""
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_fingerprint_by_definition():
    for text in ["A b c d e a B c d", "one", "", None, "ä ö ü ß x"]:
        words = (text or "").replace("A", "a").replace("B", "b").split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("cell", [20_000, 3])
def test_links_connect_what_all_pairs_connect(spark, cell):
    draw = random.Random(2)
    prints = set()
    for _ in range(80):
        base = draw.getrandbits(63)
        for _ in range(draw.randint(1, 8)):
            prints.add(base ^ sum(1 << b for b in set(draw.choices(range(63), k=draw.randint(0, 5)))))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, cell).collect()
    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert groups(links, prints) == groups(every, prints)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == groups(edges, {n for e in edges for n in e})


def test_near_copies_of_odd_rows(spark):
    docs = spark.createDataFrame([(3, None), (1, ""), (2, " "), (5, "a b c d e"), (4, "A b c d e"), (6, "quite another text")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


def without_repeats(texts, length=400):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(r), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest()))
    return out


def test_repeated_passages_match_a_direct_search(spark):
    draw = random.Random(4)

    def words(n):
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(n))

    passages, texts = [words(90) for _ in range(5)], []
    for _ in range(80):
        text = words(draw.randint(0, 150))
        for _ in range(draw.randint(0, 3)):
            start = draw.randint(0, 80)
            text += draw.choice(passages)[start:start + draw.randint(380, 470)] + words(draw.randint(0, 50))
        texts.append(text)
    texts += ["a" * 1500, "ab" * 700, None, "", texts[5], "x" * 400, "é" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    found = repeated_passages.remove_repeats(docs, "r").orderBy("doc_id").select("r.n_bytes", "r.n_removed", "r.n_spans", "r.kept_sha256")
    assert [tuple(r) for r in found.collect()] == without_repeats(texts)


@pytest.mark.parametrize("shard,block", [(25_000, 10_000), (40, 7)])
def test_nearest_vectors_match_all_products(spark, shard, block):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (300, 6))
    vectors[50:90] = vectors[0]
    rows = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6)]
    scaled = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", vector_search.scaled(F.col("e")).alias("v"))
    found = vector_search.nearest(scaled, F.col("vec_id") % 20 == 0, 20, shard, block).collect()
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:20]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
