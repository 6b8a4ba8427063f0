"""Language of a text by cross-parsing entropy.

Every language has a suffix automaton over a bounded sample of its labelled text.  To test a text
against a language, it is cut greedily into the longest phrases that occur in that sample.  Text in
the sample's language falls into few long phrases, other text into many short ones.  A phrase
costs as many bits as it takes to name a place in the sample, so samples of different length
compare fairly; the language with the lowest total cost wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import table

UNKNOWN = "und"
#: Bounds of the training sample of each language: texts drawn, pieces kept of them, characters a piece.
SAMPLE_TEXTS, SAMPLE_PIECES, PIECE_CHARS = 300, 100, 600
#: Letters told apart; rarer ones count as one strange letter.
ALPHABET = 60
#: Texts are parsed in blocks of this many letters, all blocks of a batch side by side.
BLOCK = 512
#: Characters parsed at a time, which bounds memory.
PART_CHARS = 1_000_000
RESTART = np.int32(1 << 30)


def learning_sample(labelled: DataFrame) -> dict[str, list[str]]:
    """A bounded random sample of text pieces per language from the columns ``text`` and ``lang``.

    Whole texts are drawn by hash, split into pieces, and pieces are drawn by hash again, so
    long texts are represented throughout.  Copies count once.  Null texts and null languages are left out.
    """
    order = Window.partitionBy("lang")
    hashed = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Hashes are drawn first, so only the drawn texts travel.
    drawn = (hashed.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order.orderBy("hash")))
             .where(F.col("n") <= SAMPLE_TEXTS).select("lang", "hash"))
    texts = hashed.join(F.broadcast(drawn), ["lang", "hash"]).select("lang", "text").distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = (texts.select("lang", F.explode(F.transform(starts, lambda s: F.substring("text", s, F.lit(PIECE_CHARS)))).alias("piece"))
              .distinct()
              .withColumn("n", F.row_number().over(order.orderBy(F.xxhash64("piece", F.lit(1)), "piece")))
              .where(F.col("n") <= SAMPLE_PIECES))
    sample: dict[str, list[str]] = {}
    for row in pieces.orderBy("lang", "n").collect():
        sample.setdefault(row.lang, []).append(row.piece)
    return sample


def letters(sample: dict[str, list[str]]) -> np.ndarray:
    """Code of every code point: 0 for signs and spaces, 1 for strange letters, 2 and up for frequent ones."""
    counts = Counter(c for pieces in sample.values() for piece in pieces for c in piece.lower() if c.isalpha())
    codes = np.array([c.isalpha() for c in map(chr, range(0x110000))], np.uint8)
    for code, (letter, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:ALPHABET], 2):
        codes[[ord(letter), *(ord(c) for c in (letter.upper(),) if len(c) == 1)]] = code
    return codes


def coded(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts after each other, runs of signs as one 0, and where each text starts."""
    parts, starts, at = [], [], 0
    for text in texts:
        c = codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        c = np.concatenate((np.zeros(1, np.uint8), c[np.append(True, c[:-1] != 0)[:len(c)] | (c != 0)]))
        starts.append(at)
        parts.append(c)
        at += len(c)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8), np.array([*starts, at])


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton, one row of ``width`` per state; state 0 is the start.

    A missing transition leads where the start's does, with ``RESTART`` added: a phrase ends there
    and the symbol begins the next one.  A symbol that the sample lacks costs a phrase and is skipped.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in following[p]:
            following[p][s] = new
            p = link[p]
        if p >= 0:
            q = following[p][s]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(s) == q:
                    following[p][s] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    start = np.zeros(width, np.int32)
    start[list(following[0])] = list(following[0].values())
    moves = np.tile(start + RESTART, (len(following), 1))
    for state, out in enumerate(following):
        moves[state, list(out)] = list(out.values())
    return moves


class LanguageModel:
    """Suffix automata of all learned languages in one table, small enough to send to every task."""

    def __init__(self, sample: dict[str, list[str]]):
        self.codes = letters(sample)
        self.width = ALPHABET + 2
        self.languages = sorted(lang for lang, pieces in sample.items() if any(c.isalpha() for p in pieces for c in p))
        tables, self.starts, self.bits, at = [], [], [], 0
        for lang in self.languages:
            symbols, _ = coded(sample[lang], self.codes)
            moves = suffix_automaton(symbols.tolist(), self.width)
            tables.append(((moves & (RESTART - 1)) + at) * self.width + (moves & RESTART))
            self.starts.append(at * self.width)
            self.bits.append(np.log2(len(symbols) + 1))
            at += len(moves)
        if at * self.width >= RESTART:
            raise ValueError("the languages' samples are too large for one table")
        self.moves = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of phrases of each text (rows) in each language (columns)."""
        begin = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(starts, starts[1:])])
        owner = np.repeat(np.arange(len(starts) - 1), -(-np.diff(starts) // BLOCK))
        size = np.minimum(starts[owner + 1] - begin, BLOCK)
        order = np.argsort(-size, kind="stable")
        begin, owner, size = begin[order], owner[order], size[order]
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(begin), 1)
        count = np.ones(state.shape, np.int32)
        open_blocks = np.searchsorted(-size, -np.arange(BLOCK), side="left")
        for step in range(int(size[0]) if len(size) else 0):
            n = open_blocks[step]
            move = self.moves[state[:, :n] + symbols[begin[:n] + step]]
            count[:, :n] += move >> 30
            state[:, :n] = move & (RESTART - 1)
        return np.stack([np.bincount(owner, c, len(starts) - 1) for c in count], 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        symbols, starts = coded([t or "" for t in texts], self.codes)
        known = np.add.reduceat(symbols > 0, starts[:-1]) > 0 if len(texts) else np.zeros(0, bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cost = self.phrases(symbols, starts) * np.array(self.bits)
        best = cost.argmin(1)
        weight = np.exp2(-np.minimum(cost - cost.min(1, keepdims=True), 1000))
        score = 1 / weight.sum(1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def detected_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text column.

    A text that is null or has no letter is ``und`` with the score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            part = texts.str.len().fillna(0).cumsum() // PART_CHARS
            found = [shared.value.predict(list(some)) for _, some in texts.groupby(part)]
            yield pd.DataFrame({"lang_pred": [lang for langs, _ in found for lang in langs],
                                "score": np.concatenate([scores for _, scores in found]) if found else []},
                               index=texts.index)

    return detect.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its predicted language, learned from four fifths of the labelled documents.

    ``held_out`` marks the fifth that takes no part in learning, for measuring accuracy.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = LanguageModel(learning_sample(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), detected_language(spark, F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
