"""Exact token counts of every prefix of a text, for length limits and truncation.

No token spans white space, so the counts of a text's runs between white space add up.  Their
running sum is the token count of every prefix that ends with a run.  Inside a run, a prefix has one
token more than the prefix before its last token, which the encoder's states name.  One pass over a
run therefore gives the counts of all its prefixes, and a budget can cut a text at any character.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import table
from reelrank.llm.word_bpe import BYTES, CHUNK, LONG_WORD, WORD, WordBpe, chunks, load_definition

#: A letter with its combining marks; normalising never joins two of these.
CLUSTER = regex.compile(r"\X", regex.DOTALL)


class CountingBpe(WordBpe):
    """Counts the tokens of words and of their prefixes; keeps the states and counts of the last long word."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.known: dict[str, int] = {}
        self.long_word, self.last, self.inside = "", [""], [0]

    def prefix_states(self, word: str) -> list[str] | dict[str, str]:
        if len(word) <= LONG_WORD:
            return super().prefix_states(word)
        before, last, inside = self.long_word, self.last, self.inside
        shared = bisect_left(range(1, min(len(before), len(word)) + 1), True, key=lambda n: not word.startswith(before[:n]))
        del last[shared + 1:], inside[shared + 1:]
        for end in range(len(last), len(word)):
            last.append(self.last_token(word, end, "", last))
            inside.append(inside[end - len(last[end])] + 1)
        self.long_word = word
        return last

    def count_word(self, word: str) -> int:
        """Number of tokens of a word."""
        count = self.known.get(word)
        if count is None:
            if len(word) > LONG_WORD:
                token = self.last_token(word, len(word), self.suffix, self.prefix_states(word))
                return self.inside[len(word) - len(token) + len(self.suffix)] + 1
            if len(self.known) > self.max_nodes:
                self.known.clear()
            count = self.known[word] = len(self.encode_word(word))
        return count

    def prefix_counts(self, word: str) -> list[int]:
        """Token count of each prefix of ``word`` as a word of its own, from the empty one on."""
        last = self.prefix_states(word)
        inside, whole = [0], [0]
        for end in range(1, len(word) + 1):
            token = self.last_token(word, end, self.suffix, last)
            whole.append(inside[end - len(token) + len(self.suffix)] + 1)
            if end < len(word):
                inside.append(inside[end - len(last[word[:end]] if isinstance(last, dict) else last[end])] + 1)
        return whole


class PrefixCounts(dict):
    """Token count of each run between white space, made on first use; emptied at ``most`` runs."""

    def __init__(self, definition: str, most: int = 400_000):
        super().__init__()
        self.bpe, self.most = CountingBpe(definition), most

    def __missing__(self, chunk: str) -> int:
        count = sum(1 if special is not None else self.bpe.count_word(word)
                    for word, special in self.bpe.pieces(chunk))
        if len(chunk) <= 64:
            self[chunk] = count
        return count

    def running(self, text: str | None) -> np.ndarray:
        """Token counts of the prefixes that end with the first, second, ... run of ``text``."""
        if len(self) > self.most:
            self.clear()
        return np.cumsum(np.fromiter(map(self.__getitem__, chunks(text or "")), np.int64))

    def plain_prefixes(self, text: str) -> list[int]:
        """Token count of each prefix of a text without white space and special tokens."""
        normalise = self.bpe.normalizer.normalize_str
        normal = normalise(text)
        counts, starts = [0], [0]
        for match in WORD.finditer(normal):
            word, before = match[0], counts[-1]
            counts += [before] * (match.start() + 1 - len(counts))
            starts.append(match.start())
            if word[0] == "'" and word[-1].isalpha():
                # A part of "'re" is two words.
                counts += [before + self[word[:end]] for end in range(1, len(word) + 1)]
            else:
                own = self.bpe.prefix_counts(word.encode().decode("latin-1").translate(BYTES))
                counts += [before + own[end] for end in np.cumsum([len(c.encode()) for c in word]).tolist()]
        counts += [counts[-1]] * (len(normal) + 1 - len(counts))
        clusters = CLUSTER.findall(text)
        if "".join(map(normalise, clusters)) != normal:
            clusters = [text]
        out, at = [0], 0
        for cluster in clusters:
            for end in range(1, len(cluster) + 1):
                part = normalise(cluster[:end])
                if normal.startswith(part, at):
                    out.append(counts[at + len(part)])
                else:
                    # Without its marks the letter is another one, which can change its word and the border before it.
                    start = starts[max(0, bisect_left(starts, at) - 2)]
                    out.append(counts[start] + sum(map(self.bpe.count_word, self.bpe.words(normal[start:at] + part))))
            at += len(part)
        return out

    def run_prefixes(self, run: str) -> list[int]:
        """Token count of each prefix of a run without white space, from the empty one on."""
        out, done = [0], 0
        for special in self.bpe.special_split.finditer(run):
            # A part of a special token is plain text.
            before, plain = out[-1], self.run_prefixes(run[done:special.end() - 1])
            out += [before + n for n in plain[1:]]
            out.append(before + plain[special.start() - done] + 1)
            done = special.end()
        before = out[-1]
        return out + [before + n for n in self.plain_prefixes(run[done:])[1:]]

    def of_prefix(self, text: str, end: int) -> int:
        """Token count of ``text[:end]``."""
        spans = [m.span() for m in CHUNK.finditer(text)]
        full = int(np.searchsorted([e for _, e in spans], end, side="right"))
        before = int(self.running(text)[full - 1]) if full else 0
        inside = full < len(spans) and spans[full][0] < end
        return before + (self.run_prefixes(text[slice(*spans[full])])[end - spans[full][0]] if inside else 0)

    def cut(self, text: str | None, budget: int, running: np.ndarray | None = None) -> int:
        """Length of the longest prefix with at most ``budget`` tokens; ``running`` saves counting again."""
        running = self.running(text) if running is None else running
        full = int(np.searchsorted(running, budget, side="right"))
        if full == len(running):
            return len(text or "")
        left = budget - (int(running[full - 1]) if full else 0)
        run = next(m for i, m in enumerate(CHUNK.finditer(text)) if i == full)
        # A longer prefix can have fewer tokens, so the last one that fits counts.
        return run.start() + max(i for i, n in enumerate(self.run_prefixes(run[0])) if n <= left)


def token_budget(text: Column, definition: str, budget: int) -> Column:
    """``n_tokens`` of a text column and ``cut_chars``, the code points that fit into ``budget`` tokens.

    The cut is the longest prefix that fits, also inside a word.  A null text has no tokens.
    """

    @F.pandas_udf("n_tokens long, cut_chars long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = PrefixCounts(definition)
        for texts in batches:
            rows = []
            for text in texts:
                running = counts.running(text)
                total = int(running[-1]) if len(running) else 0
                rows.append((total, len(text or "") if total <= budget else counts.cut(text, budget, running)))
            yield pd.DataFrame(rows, index=texts.index, columns=["n_tokens", "cut_chars"])

    return count.asNondeterministic()(text)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, whether it exceeds 2,048 tokens and where that limit cuts it."""
    limit = 2048
    return (table(spark, data_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_budget(F.col("text"), load_definition(), limit).alias("t"))
            .select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > limit).alias("over_limit"),
                    "t.cut_chars"))
