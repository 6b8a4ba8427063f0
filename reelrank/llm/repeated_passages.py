"""Removes long passages that occur more than once anywhere in a corpus, byte for byte.

A passage is any string of ``LENGTH`` bytes that starts in two places.  The search follows
prefix-free parsing.  A rolling hash over a few bytes triggers phrase borders where it is lowest, so equal
text is cut into equal phrases wherever it stands.  The places of the corpus are then ordered by
content in two levels, both as distributed groupings by hash:

* The parse: for each phrase, the text that all its windows span together.  If that occurs twice, so
  does every window in it.  This settles the inside of copies with one row per phrase.
* The dictionary: where a copy begins or ends inside a phrase, the phrase's windows are compared in finer blocks,
  and at last one by one, but only where their common text occurs twice, and once for each distinct text.

Hashes have 64 bits; two different strings count as equal with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import release_finished_steps
from reelrank.llm.corpus import materialised, table

LENGTH = 400
#: Bytes that decide on a phrase border, and bytes from it by which phrases are first compared.
CONTEXT, SEED = 16, 96
#: The bits of a number that hold a hash; the rest holds a place.
HIGH = np.uint64(2 ** 64 - 2 ** 33)
#: Bytes of text hashed at a time.
PART = 2_000_000
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Windows per phrase at most, and per block of the finer levels.
LEVELS = (LENGTH - SEED + 1, 32, 1)
PLACES = "core long, span long, doc_key long, border long, near long, far long"


class RollingHash:
    """Hash of any substring of ``data`` in constant time, equal for equal substrings at any place."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        power, inverse = (np.cumprod(np.full(size, x, np.uint64)) for x in (BASE, pow(BASE, -1, 2 ** 64)))
        self.inverse = inverse
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * power[:-1])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[start]) * self.inverse[start]).view(np.int64)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts after each other, and where each begins."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place on; fewer at the end."""
    blocks = np.full(-(-(len(values) + width) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    to_end = np.minimum.accumulate(blocks.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks.reshape(-1, width), axis=1).ravel()
    return np.minimum(to_end[:len(values)], from_start[width - 1:width - 1 + len(values)])


def blocks(hashed: RollingHash, border: np.ndarray, near: np.ndarray, far: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cuts the windows that start ``near`` to ``far`` bytes before a border into blocks of ``width`` distances.

    Returns the position in ``border``, the hash of what all windows of a full block have in common, the hash
    of what the block's own windows span, and its nearest and farthest window.
    """
    first = near // width
    count = far // width - first + 1
    owner = np.repeat(np.arange(len(border)), count)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    at, low, high = border[owner], block * width, block * width + width - 1
    nearest, farthest = np.maximum(near[owner], low), np.minimum(far[owner], high)
    return (owner, hashed.of(at - low, at - high + LENGTH), hashed.of(at - farthest, at - nearest + LENGTH), nearest, farthest)


def phrases(data: np.ndarray, starts: np.ndarray, hashed: RollingHash) -> tuple[np.ndarray, ...]:
    """``(text, border, near, far)`` of all phrases; together they hold every window once.

    All windows of a phrase have their border, the place with the lowest hash, in common.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(data) - CONTEXT + 1)
    mixed = hashed.of(at, at + CONTEXT).view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    border = lowest_ahead((mixed & HIGH) | at.astype(np.uint64), LEVELS[0]) & ~HIGH
    sizes = np.maximum(np.diff(starts) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(starts) - 1), sizes)
    start = np.arange(len(text)) + np.repeat(starts[:-1] - np.cumsum(sizes) + sizes, sizes)
    border = border[start].astype(np.int64)
    new = np.flatnonzero(np.diff(border, prepend=-1))
    last = start[np.append(new[1:], len(start))[:len(new)] - 1]
    return text[new], border[new], border[new] - last, border[new] - start[new]


def parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of ``batch`` in groups of about ``PART`` characters."""
    if len(batch):
        yield from (rows for _, rows in batch.groupby(batch["text"].str.len().cumsum() // PART))


def compared(width: int):
    """A function from texts to blocks of ``width``: of all phrases, or of those in ``open`` (border, near, far, ...)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in parts(batch):
                data, starts = joined(list(rows["text"]))
                hashed = RollingHash(data)
                if "open" in rows:
                    given = [np.asarray(r, np.int64).reshape(-1, 3) for r in rows["open"]]
                    text = np.repeat(np.arange(len(rows)), list(map(len, given)))
                    border, near, far = np.concatenate(given).T
                    border = border + starts[text]
                else:
                    text, border, near, far = phrases(data, starts, hashed)
                owner, core, span, near, far = blocks(hashed, border, near, far, width)
                text, border = text[owner], border[owner]
                yield pd.DataFrame({"core": core, "span": span, "doc_key": rows["doc_key"].to_numpy()[text],
                                    "border": border - starts[text], "near": near, "far": far})

    return cut


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc_key`` and ``runs`` (first, last, ...) of the starts of all windows that occur twice.

    ``docs`` has ``doc_key`` and ``text``.  Rows with the same key must have the same text.
    """
    run = [(F.col("border") - F.col("far")).alias("first"), (F.col("border") - F.col("near")).alias("last")]
    found = docs.where(F.octet_length("text") >= LENGTH).select("doc_key", "text").mapInPandas(compared(LEVELS[0]), PLACES)
    copied = []
    for finer in LEVELS[1:]:
        again = found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
        found = materialised(found.join(again, "core"))
        release_finished_steps(docs.sparkSession)
        spans = found.groupBy("span").agg(F.count("*").alias("n"), F.min("core").alias("core"),
                                          F.min(F.struct("doc_key", "border", "near", "far")).alias("at"))
        # Saved at once, so that the shuffles behind these few columns are gone before texts are shuffled.
        copied.append(materialised(found.join(spans.where("n > 1").select("span"), "span").select("doc_key", *run)))
        release_finished_steps(docs.sparkSession)
        unlike = spans.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
        unsettled = (spans.join(unlike, "core").groupBy("at.doc_key")
                     .agg(F.flatten(F.collect_list(F.array("at.border", "at.near", "at.far"))).alias("open")))
        # All columns go along, so that this join and the caller's share one shuffle of the texts.
        found = docs.join(unsettled, "doc_key").mapInPandas(compared(finer), PLACES)
    twice = found.groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span")
    copied.append(found.join(twice, "span").select("doc_key", *run))
    return (reduce(DataFrame.unionByName, copied).groupBy("doc_key")
            .agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("runs")))


def without_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """What is left of each text; characters of which only some bytes are left go from ``kept`` as well."""
    rows = []
    for text, starts in zip(texts, runs):
        raw = (text or "").encode("utf-8", "replace")
        kept, done, removed, spans = [], 0, 0, 0
        if starts is not None:
            pairs = np.asarray(starts, np.int64).reshape(-1, 2)
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            ends = np.maximum.accumulate(pairs[:, 1] + LENGTH)
            new = np.flatnonzero(np.append(True, pairs[1:, 0] > ends[:-1]))
            for a, b in zip(pairs[new, 0].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist()):
                kept.append(raw[done:a])
                removed, spans, done = removed + b - a, spans + 1, b
        left = b"".join((*kept, raw[done:]))
        rows.append((left.decode("utf-8", "ignore"), len(raw), removed, spans, hashlib.sha256(left).hexdigest()))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, result: str) -> DataFrame:
    """``docs`` with the struct ``result``: the text without repeated passages, and what was removed.

    All copies of a passage go, within one text as well.  Null texts count as empty; repeated rows are
    copies of each other.
    """
    renamed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    column = dict(zip(docs.columns, renamed.columns))
    keyed = renamed.withColumnRenamed(column["text"], "text").withColumn(
        "doc_key", F.xxhash64(*[column[c] for c in docs.columns if c == "doc_id"], "text"))
    cut = F.pandas_udf(without_runs, "kept string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return (keyed.join(repeated_starts(keyed), "doc_key", "left")
            .withColumn("result", cut.asNondeterministic()("text", "runs"))
            .select(*[F.col("text" if c == "text" else column[c]).alias(c) for c in docs.columns], F.col("result").alias(result)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs of them, and the hash of the remaining bytes."""
    cleaned = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), "r")
    return cleaned.select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept_sha256")
