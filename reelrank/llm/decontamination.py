"""Finds benchmark questions and answers inside training texts.

All windows of ten words of the benchmark go into one Aho-Corasick automaton, which reads each
text once.  A word is hit if any occurrence of a window covers it.  Hits are mapped back to
places in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import free_name, materialised, table
from reelrank.llm.words import spaced, word_spans

WINDOW = 10
#: Benchmark text that one automaton holds, in bytes; a larger benchmark takes more passes.
PASS_BYTES = 8_000_000

HITS = "n_words long, hits array<struct<word:int,words:int,start:int,end:int>>, items array<string>"


def automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """An automaton over the windows of ``(item id, text)`` pairs; None if they have no words."""
    owners: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = spaced(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[" " + " ".join(words[i:i + window]) + " "].update([] if item is None else [item])
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for phrase, ids in owners.items():
        found.add_word(phrase, (len(phrase), phrase.count(" ") - 1, tuple(ids)))
    found.make_automaton()
    return found


def hit_words(text: str, phrases: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, maximal runs ``(first word, words)`` that windows cover, and the items found."""
    line = spaced(text)
    n_words = max(0, line.count(" ") - 1)
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    word, read = -1, 0
    for end, (length, words, ids) in phrases.iter(line) if phrases and line else ():
        word += line.count(" ", read, end + 1)
        read = end + 1
        items.update(ids)
        first, last = word - words, word
        while runs and runs[-1][1] >= first:
            first = min(first, runs.pop()[0])
        runs.append((first, last))
    return n_words, [(a, b - a) for a, b in runs], items


def benchmark_hits(text: Column, items: list[tuple[str, str]], window: int = WINDOW) -> Column:
    """Words, hit runs with their places in code points, and items found, for a text column."""

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = automaton(items, window)
        for texts in batches:
            rows = []
            for text in texts:
                n_words, runs, found = hit_words(text, phrases)
                at = word_spans(text) if runs else []
                rows.append((n_words, [{"word": a, "words": n, "start": at[a][0], "end": at[a + n - 1][1]}
                                       for a, n in runs], sorted(found)))
            yield pd.DataFrame(rows, index=texts.index, columns=["n_words", "hits", "items"])

    return scan.asNondeterministic()(text)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, result: str, window: int = WINDOW,
                       pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct ``result``: ``n_words``, ``hits`` (runs of hit words), ``items`` found.

    ``benchmark`` has ``item_id`` and ``text``.  Its texts are sent to all tasks in passes of at most
    ``pass_bytes`` (one longer text is a pass of its own), so memory stays bounded for any
    benchmark.  Null texts have no words; items without an id hit words but are not listed.
    """
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    out, columns = docs, docs.columns
    for k in range(passes):
        part = sized.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else sized
        items = [(r.item_id, r.text) for r in part.collect()]
        now = benchmark_hits(F.col("text"), items, window)
        if k == 0:
            out = out.select("*", now.alias(result))
            continue
        more = free_name(out, "pass")
        out = materialised(out).select("*", now.alias(more)).select(
            *columns, F.struct(
                F.col(f"{result}.n_words").alias("n_words"),
                F.concat(f"{result}.hits", f"{more}.hits").alias("hits"),
                F.array_sort(F.array_union(f"{result}.items", f"{more}.items")).alias("items")).alias(result))
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items found in it."""
    hits = mark_contamination(table(spark, data_dir, "documents").select("doc_id", "text"),
                              table(spark, data_dir, "benchmark"), "found")
    covered = F.array_distinct(F.flatten(F.transform(
        "found.hits", lambda h: F.sequence(h["word"], h["word"] + h["words"] - 1))))
    return hits.select(
        "doc_id", "found.n_words", F.size(covered).cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))
