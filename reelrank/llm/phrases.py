"""Words that occur together more often than chance explains, mined per language.

Phrases are counted in hash containers under a shallow trie of word ids, two words deep.  A container holds the phrases of a
range of first words; one that grows too large bursts into smaller ranges, at last into ranges of the second word.
When a task holds many phrases, it spills its largest containers whole, as runs sorted by word, and Spark merges the runs
that start with the same two words in one partition.

A first pass over the texts keeps the runs short.  It only counts how often the words, pairs and triples of each language fall
into a fixed number of places, chosen by hash.  A phrase is rare for certain if a place of its own or of a part of it stays below the
limit, and rare phrases never leave their task.  The places take one bit each in every task, however many phrases are frequent.
If they are too few for the texts, more phrases are counted than need be, with the same result.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import materialised, table

LONGEST, LEAST, BEST = 5, 100, 2000
#: Phrases at which a container bursts, phrases that a task holds, words counted at a time, bytes handed to each task.
CONTAINER, TASK_PHRASES, WORDS, HANDED = 50_000, 400_000, 200_000, 16_000_000
#: Places counted together, words whose places are sent on at a time, and the longest phrases that have places of their own.
SLICE, SENT, PLACED = 1 << 16, 2_000_000, 3
BREAK = b"\xff"
#: A-Z in lower case, tabs as spaces, and the signs that end a piece as a byte that UTF-8 never uses.
SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t" + bytes(range(65, 91)), BREAK * 10 + b" " + bytes(range(97, 123)))


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text, with a break after each piece; pieces end at punctuation and line ends."""
    return (text or "").encode("utf-8", "replace").translate(SIGNS).replace(BREAK, b" \xff ").split() + [BREAK]


def word_code(lang: str, word: bytes) -> int:
    """A 64-bit hash of a word of a language, never 0."""
    return int.from_bytes(blake2b(lang.encode() + b" " + word, digest_size=8).digest(), "little") | 1


class WordCodes(dict):
    """The code of each word; 0 for breaks."""

    def __init__(self, lang: str):
        super().__init__({BREAK: 0})
        self.lang = lang

    def __missing__(self, word: bytes) -> int:
        self[word] = code = word_code(self.lang, word)
        return code


class WordIds(dict):
    """A number above 0 for each word, given when it is first met, and the words' codes in that order; 0 for breaks."""

    def __init__(self, lang: str):
        super().__init__({BREAK: 0})
        self.lang, self.codes = lang, array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.codes.append(word_code(self.lang, word))
        return number


def phrase_places(codes: np.ndarray, length: int, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of the ``length`` words from each word on, and whether no break is among them."""
    n = max(0, len(codes) - length + 1)
    mixed, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for start in range(length):
        part = codes[start:start + n]
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        whole &= part > 0
    return (mixed >> np.uint64(32)) * np.uint64(slices * SLICE) >> np.uint64(32), whole


def place_steps(places: np.ndarray, slices: int, least: int) -> pa.RecordBatch:
    """The places by slice, each as its distance from the one before, in bytes; 255 means that the distance goes on.

    Of equal places, ``least`` are enough."""
    places = np.sort(places).astype(np.int64)
    places = places[np.append(np.ones(min(least, len(places)), bool), places[least:] != places[:-least])]
    ends = np.searchsorted(places, np.arange(1, slices + 1) * SLICE)
    starts = np.append(0, ends[:-1])
    used = np.flatnonzero(ends > starts)
    steps = np.diff(places, prepend=0)
    steps[starts[used]] = places[starts[used]] % SLICE
    last = np.cumsum(steps // 255 + 1)
    coded = np.full(last[-1] if len(last) else 0, 255, np.uint8)
    coded[last - 1] = steps % 255
    last = np.append(0, last)
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
        [coded[last[starts[i]]:last[ends[i]]].tobytes() for i in used], pa.binary())], ["slice", "steps"])


def busy_places(docs: DataFrame, least: int, longest: int, room: int) -> np.ndarray | None:
    """A bit for each place that ``least`` words, pairs and triples of ``docs`` fall into, in at most ``room`` bytes."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = min(room * 8 // SLICE, size // 8 // SLICE + 1)
    if not slices:
        return None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, WordCodes] = {}
        waiting, found, n = {}, [], 0

        def take(lang: str) -> None:
            words = waiting.pop(lang)
            codes = np.fromiter(map(languages[lang].__getitem__, words), np.uint64, len(words))
            for length in range(1, min(PLACED, longest) + 1):
                places, whole = phrase_places(codes, length, slices)
                found.append(places[whole].astype(np.uint32))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                languages.setdefault(lang, WordCodes(lang))
                words = waiting.setdefault(lang, [])
                words += words_and_breaks(text.as_py())
                if len(words) > WORDS:
                    n += len(words)
                    take(lang)
                if n > SENT:
                    yield place_steps(np.concatenate(found), slices, least)
                    languages, found, n = {lang: WordCodes(lang) for lang in languages}, [], 0
        for lang in list(waiting):
            take(lang)
        if found:
            yield place_steps(np.concatenate(found), slices, least)

    def mark(pieces: pd.DataFrame) -> pd.DataFrame:
        steps = [np.frombuffer(piece, np.uint8) for piece in pieces["steps"]]
        places = np.concatenate([np.cumsum(piece, dtype=np.int64)[piece < 255] for piece in steps])
        busy = np.packbits(np.bincount(places, minlength=SLICE) >= least)
        return pd.DataFrame({"slice": pieces["slice"].iloc[:1], "busy": [busy.tobytes()]})

    marks = np.zeros((slices, SLICE // 8), np.uint8)
    for row in (with_language(docs).mapInArrow(place, "slice int, steps binary").groupBy("slice")
                .applyInPandas(mark, "slice int, busy binary").toLocalIterator()):
        marks[row["slice"]] = np.frombuffer(row["busy"], np.uint8)
    return marks


class PhraseTrie:
    """Counts of the word sequences of one language, without those that ``busy`` shows to be rare."""

    def __init__(self, lang: str, longest: int, busy: np.ndarray | None):
        self.longest, self.busy = longest, busy
        self.ids, self.waiting, self.words = WordIds(lang), [], 0
        #: Containers by the first two words from which on they hold phrases.
        self.starts, self.held = [0], [Counter()]

    def add(self, text: str | None) -> None:
        self.waiting += words_and_breaks(text)
        if len(self.waiting) > WORDS:
            self.count()

    def possible(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on can be frequent."""
        if self.busy is None:
            return phrase_places(codes, length, 1)[1]
        places, whole = phrase_places(codes, length, len(self.busy))
        return whole & (self.busy.ravel()[places >> np.uint64(3)] >> (7 - (places & np.uint64(7)).astype(np.uint8)) & 1 > 0)

    def count(self) -> None:
        """Puts the phrases that start at each waiting word into their containers."""
        ids = np.fromiter(map(self.ids.__getitem__, self.waiting), np.int64, len(self.waiting))
        self.words += len(self.waiting) - self.waiting.count(BREAK)
        self.waiting = []
        places = len(ids)
        ids = np.append(ids, np.zeros(self.longest, np.int64))
        codes = np.frombuffer(self.ids.codes, np.uint64)[ids]
        possible = [self.possible(codes, length) for length in range(1, min(PLACED, self.longest) + 1)]
        phrases, goes_on = np.zeros((places, self.longest), ">u4"), np.ones(places, bool)
        for more in range(self.longest):
            # A phrase goes on while the last words of it, as many as have places, can be frequent.
            known = min(more, len(possible) - 1)
            goes_on = goes_on & possible[known][more - known:more - known + places]
            phrases[:, more] = np.where(goes_on, ids[more:places + more], 0)
        phrases = phrases[phrases[:, 0] > 0]
        first_two = prefixes(phrases)
        order = np.argsort(first_two, kind="stable")
        keys = phrases[order].view(f"S{4 * self.longest}").ravel().tolist()
        ends = np.searchsorted(first_two[order], np.array(self.starts[1:], np.int64)).tolist()
        for held, start, end in zip(self.held, [0, *ends], [*ends, len(keys)]):
            held.update(keys[start:end])
        for full in [i for i, held in enumerate(self.held) if len(held) > CONTAINER][::-1]:
            self.burst(full)

    def burst(self, full: int) -> None:
        """Cuts a container in two between first words, or between second words if all share the first."""
        keys, counts = self.phrases(self.held[full])
        first_two = prefixes(keys)
        low, middle, high = first_two.min(), int(np.median(first_two)), first_two.max()
        cut = middle >> 32 << 32
        if cut <= low:
            cut = (middle >> 32) + 1 << 32
        if cut > high:
            cut = middle if middle > low else middle + 1
        if cut > high:
            return
        names, upper = keys.view(f"S{4 * self.longest}").ravel(), first_two >= cut
        self.held[full:full + 1] = [Counter(dict(zip(names[part].tolist(), counts[part].tolist()))) for part in (~upper, upper)]
        self.starts.insert(full + 1, cut)

    def phrases(self, held: Counter) -> tuple[np.ndarray, np.ndarray]:
        """The word ids of each phrase of a container, and its count."""
        keys = np.array(list(held), f"S{4 * self.longest}").view(">u4").reshape(-1, self.longest)
        return keys, np.fromiter(held.values(), np.int64, len(held))

    def spill(self, keep: int) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Runs of first two words, further words and count, from the largest containers on until ``keep`` phrases stay."""
        left, names = sum(map(len, self.held)), pa.array(list(self.ids), pa.binary())
        for place in sorted(range(len(self.held)), key=lambda i: -len(self.held[i])):
            if left <= keep or not self.held[place]:
                break
            held, self.held[place] = self.held[place], Counter()
            left -= len(held)
            keys, counts = self.phrases(held)
            order = np.lexsort(keys.T[::-1])
            keys, counts = keys[order].astype(np.int64), counts[order]
            for length in range(1, self.longest + 1):
                long = keys[:, length - 1] > 0
                part = keys[long, :length]
                if len(part):
                    new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]).any(1)))
                    words = [names.take(pa.array(column)) for column in part[new].T]
                    yield spaced(words[:2]), spaced(words[2:]) or pa.array([b""] * len(new)), np.add.reduceat(counts[long], new)


def prefixes(phrases: np.ndarray) -> np.ndarray:
    first = phrases[:, 0].astype(np.int64) << 32
    return first | phrases[:, 1] if phrases.shape[1] > 1 else first


def spaced(words: list[pa.Array]) -> pa.Array | None:
    return pc.binary_join_element_wise(*words, b" ") if words else None


def with_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def phrase_counts(docs: DataFrame, longest: int, busy: np.ndarray | None) -> DataFrame:
    """``lang``, ``phrase`` and its count ``f`` over all texts, for phrases that the ``busy`` places leave possible, and each
    language's number of words as the count of the empty phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                for heads, tails, counts in trie.spill(keep):
                    yield rows(lang, heads, tails, counts)

        def rows(lang: str, heads: pa.Array, tails: pa.Array, counts: list[int] | np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), heads.cast(pa.string()),
                                               tails.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "head", "tail", "f"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in tries:
                    tries[lang] = PhraseTrie(lang, longest, busy)
                tries[lang].add(text.as_py())
            if sum(len(held) for trie in tries.values() for held in trie.held) > TASK_PHRASES:
                yield from runs(TASK_PHRASES // 2 // len(tries))
        for trie in tries.values():
            trie.count()
        yield from runs(0)
        for lang, trie in tries.items():
            yield rows(lang, pa.array([b""]), pa.array([b""]), [trie.words])

    found = with_language(docs).mapInArrow(count, "lang string, head string, tail string, f long")
    return (found.repartition("lang", "head").groupBy("lang", "head", "tail").agg(F.sum("f").alias("f"))
            .select("lang", F.when(F.col("tail") == "", F.col("head")).otherwise(F.concat_ws(" ", "head", "tail")).alias("phrase"), "f"))


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases up to ``longest`` words that occur ``least`` times, and each language's
    number of words as the count of the empty phrase."""
    counted = phrase_counts(docs, longest, busy_places(docs, least, longest, HANDED))
    return materialised(counted.where((F.col("f") >= least) | (F.col("phrase") == "")))


def words_of(phrase: str | Column, first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases of two words or more, by how far they exceed chance.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, a null text has no words.  A phrase is cut in two
    where ``a * n / (l * r)`` is lowest: ``a`` is its own count, ``l`` and ``r`` those of the parts, ``n`` the
    language's number of words.  ``score`` is a thousand times that.  Phrases that only occur inside one longer phrase are
    left out.  Ties go to the more frequent phrase, then to the first in byte order.
    """
    counts = frequent_phrases(docs, least, longest)
    words = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    counts = counts.where("phrase <> ''")
    length = F.size(F.split("phrase", " "))
    found = counts.select("lang", "phrase", F.col("f").alias("a"), length.alias("length")).where("length > 1")

    # A phrase inside a longer one of the same count is also inside one that is a single word longer.
    longer = found.where("length > 2")
    covered = longer.select("lang", "a", F.explode(F.array(
        words_of("phrase", 1, F.col("length") - 1), words_of("phrase", 2, F.col("length") - 1))).alias("phrase")).distinct()
    found = found.join(covered, ["lang", "phrase", "a"], "left_anti")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "*", words_of("phrase", 1, F.col("k")).alias("head"),
        words_of("phrase", F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
              .join(F.broadcast(words), "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(18))) div "
                                          "(cast(l as decimal(18)) * cast(r as decimal(18)))"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # One language may hold most phrases, so its best are first found among parts of them.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    few = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    return collocations(table(spark, data_dir, "documents"))
