"""Vector codes, collocations and shards against brute force on small rows."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelrank.llm import phrases, shards, vector_codes


def plain_k_means(vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    for turn in range(rounds + 1):
        distance = np.square(cut[:, :, None] - books[:, None]).sum(3)
        codes = distance.argmin(2)
        if turn < rounds:
            for part, entry in np.ndindex(books.shape[:2]):
                if (codes[part] == entry).any():
                    books[part, entry] = cut[part, codes[part] == entry].sum(0) // (codes[part] == entry).sum()
    return codes, distance.min(2).sum(0), books


@pytest.mark.parametrize("entries", [5, 16, 300])
def test_codes_equal_plain_k_means(spark, entries):
    draw = np.random.default_rng(3)
    # Few different values, so that many distances tie; some entries start equal.
    vectors = draw.integers(-3, 4, (200, 8)) * 10
    vectors[1] = vectors[0]
    rows = [(i, f"group{i % 3}", v.tolist()) for i, v in enumerate(vectors)] + [(7, "none", None)]
    table = spark.createDataFrame(rows, "vec_id long, code_name string, v array<long>").repartition(5)
    if entries > 256:
        with pytest.raises(ValueError):
            vector_codes.compress(table, 4, entries)
        return
    coded, books = vector_codes.compress(table, 4, entries, 3)
    codes, errors, want = plain_k_means(vectors, 4, entries, 3)
    assert (books == want).all()
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {
        i: (codes[:, i].astype(np.uint8).tobytes().hex(), e) for i, e in enumerate(errors.tolist())}


def test_codes_of_few_short_and_no_vectors(spark):
    schema = "vec_id long, v array<long>"
    coded, books = vector_codes.compress(spark.createDataFrame([(None, [1, 2, 3]), (4, [5]), (4, [5])], schema), 2, 16)
    assert books.shape == (2, 3, 2)
    assert Counter(map(tuple, coded.collect())) == {(4, "0000", 0): 2, (None, "0202", 0): 1}
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].isEmpty()


def plain_collocations(rows, least, longest, best):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            said = re.findall(r"[^ \t]+", piece)
            words[lang] += len(said)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(said[i:i + n]) for i in range(len(said) - n + 1))
    for lang, f in counts.items():
        frequent = [p for p, n in f.items() if len(p) > 1 and n >= least]
        inside = {p[i:i + n] for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1) if f[p[i:i + n]] == f[p]}
        ranked = []
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1):
            yield lang, rank, p.decode(), -a, l, r, words[lang], -score


@pytest.mark.parametrize("handed, container", [(phrases.HANDED, phrases.CONTAINER), (0, 8)])
def test_collocations_equal_plain_counts(spark, monkeypatch, handed, container):
    # With the small settings, containers burst, tasks spill often, and all phrases are counted.
    monkeypatch.setattr(phrases, "HANDED", handed)
    monkeypatch.setattr(phrases, "CONTAINER", container)
    if container == 8:
        monkeypatch.setattr(phrases, "TASK_PHRASES", 300)
        monkeypatch.setattr(phrases, "WORDS", 100)
    draw = random.Random(5)
    said = ["New", "york", "ÉTÉ", "été", "a", "b\x1fc", "ice", "cream", "is"]
    rows = [(draw.choice(["en", None, "fr"]), "".join(draw.choice(said) + draw.choice([" ", " ", "\t", "  ", ", ", "\n", " "])
                                                       for _ in range(draw.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("de", " .,\t"), ("en", "very long " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = phrases.collocations(docs, 10, 5, 40).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 10, 5, 40))


def test_rare_phrases_stay_in_their_task_however_many_pairs_are_frequent(spark, monkeypatch):
    # Made-up words: all pairs of them are frequent, and nearly all longer phrases are rare.
    draw = np.random.default_rng(5)
    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in draw.integers(0, 40, 400))) for _ in range(100)],
                                 "lang string, text string")
    sent, count = [], phrases.phrase_counts
    monkeypatch.setattr(phrases, "phrase_counts", lambda *given: sent.append(count(*given)) or sent[-1])
    monkeypatch.setattr(phrases, "HANDED", 16_000)
    assert phrases.frequent_phrases(docs, 10, 5).where("phrase like '% %'").count() > 1500
    assert sum(counted.count() for counted in sent) < 5000


def test_no_collocations_without_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_best_fit_takes_the_tightest_shard():
    draw = random.Random(1)
    sizes = sorted((draw.randint(1, 60) for _ in range(500)), reverse=True)
    rooms, want = [], []
    for size in sizes:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(100)
            fitting = [(100, len(rooms) - 1)]
        shard = min(fitting)[1]
        rooms[shard] -= size
        want.append(shard)
    assert shards.best_fit(sizes, 100) == want


def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(4)
    texts = [None, "", "hot copy " * 40] + ["é" * draw.randint(0, 400) + str(i) for i in range(900)]
    rows = [(i, texts[i] if i < len(texts) else texts[2], "x") for i in range(1300)] + [(5, texts[5], "x")] * 2
    dealt = shards.deal(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(6), "to", 7)
    found = dealt.select("doc_id", "shard", "to.*").toDF("doc_id", "own", "size", "crc", "to", "slot").toPandas()
    assert dealt.columns == ["doc_id", "shard", "to"] and len(found) == len(rows)
    assert found.groupby("crc")["to"].nunique().max() == 1
    by_id = {i: (t or "").encode() for i, t, _ in rows}
    assert all((r.size_, r.crc) == (len(by_id[r.doc_id]) + 16, zlib.crc32(by_id[r.doc_id]))
               for r in found.rename(columns={"size": "size_"}).itertuples())
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("to")["slot"])
    full = found.groupby("to")["size"].sum().sort_values()
    # The copies exceed an even share; the other shards are even among themselves.
    assert len(full) == 7 and full.iloc[-2] - full.iloc[0] < 0.02 * full.iloc[0]


def test_shards_of_few_and_no_documents(spark):
    schema = "doc_id long, text string"
    assert shards.deal(spark.createDataFrame([], schema)).isEmpty()
    few = shards.deal(spark.createDataFrame([(1, "a"), (2, "b"), (None, None)], schema)).select("dealt.*").collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
