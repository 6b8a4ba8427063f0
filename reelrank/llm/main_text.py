"""Main text of web pages, found by a conditional random field over the blocks of the page.

A page is read as a sequence of leaf blocks: stretches of text that no block-level tag interrupts.
Each block has features of its ancestors (tags, class and id words), of its text (length, links,
punctuation) and of its place: what stands before and after it.  A linear-chain conditional random
field, trained on labelled sample pages, scores every labelling of the whole sequence; the best one is
found with Viterbi's algorithm.

Null and empty pages have no main text.  A page's time and memory grow with its length, however deep its elements are nested.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import table
from reelrank.llm.labelled_pages import MARK, sample_pages

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript svg iframe object".split())
#: Tags that may stand open without an end tag, with those whose start ends them.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "option": {"option"}}


class Block(NamedTuple):
    text: str
    ancestors: frozenset[str]
    linked: int
    main: bool


class Element(NamedTuple):
    """An open element, with what it inherits from those around it."""
    tag: str
    ancestors: frozenset[str]
    main: bool
    hidden: bool


PAGE = Element("", frozenset(), False, False)


class BlockReader(HTMLParser):
    """Collects the leaf blocks of a page in order.

    Of tags, class and id words, only those in ``known`` become features (None: all), which bounds them on any page."""

    def __init__(self, known: frozenset[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.path: list[Element] = [PAGE]
        self.open: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.text:
            words = " ".join("".join(self.text).split())
            if words:
                self.blocks.append(Block(words, self.path[-1].ancestors, self.linked, self.path[-1].main))
            self.text, self.linked = [], 0

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all elements inside it; a tag that isn't open changes nothing."""
        while self.open[tag]:
            closed = self.path.pop().tag
            self.open[closed] -= 1
            if closed == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            if tag == "br":
                self.text.append(" ")
                return
            self.end_block()
            if tag in VOID:
                return
            for open_tag, enders in ENDED_BY.items():
                if (enders is None or tag in enders) and any(e.tag == open_tag for e in self.path[-4:]):
                    self.leave(open_tag)
        elif tag in VOID:
            return
        parent = self.path[-1]
        named = dict(attrs)
        own = {f"<{tag}>"} if tag not in INLINE else set()
        for key in ("class", "id", "role"):
            if named.get(key):
                own.update(re.findall("[a-z]+", named[key].lower()))
        if self.known is not None:
            own &= self.known
        self.path.append(Element(tag, parent.ancestors if own <= parent.ancestors else parent.ancestors | own,
                                 named[MARK] != "no" if MARK in named else parent.main, parent.hidden or tag in HIDDEN))
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data):
        if self.path[-1].hidden:
            return
        self.text.append(data)
        if any(e.tag == "a" for e in self.path[-3:]):
            self.linked += len(data.strip())


def blocks(html: str | None, known: frozenset[str] | None = None) -> list[Block]:
    """Leaf blocks of a page; none for a null page."""
    reader = BlockReader(known)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def shape(block: Block) -> str:
    """Length and share of links of a block, roughly."""
    size = len(block.text)
    return f"{min(size, 4000).bit_length()} {3 * block.linked // (size + 1)}"


def text_features(page: list[Block]) -> list[list[str]]:
    """For each block, features of its own text and of the blocks around it."""
    shapes = ["edge", *map(shape, page), "edge"]
    return [[f"shape {shapes[i + 1]}", f"before {shapes[i]}", f"after {shapes[i + 2]}",
             "sentence" if block.text[-1] in ".!?…\"”" else "no sentence", "copyright" if "©" in block.text else "plain"]
            for i, block in enumerate(page)]


class ChainField:
    """A linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def train(self, pages: list[list[Block]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainField:
        """Climbs the likelihood of the labelled pages, page by page with steps that shrink per feature."""
        seen: dict = defaultdict(lambda: 1.0)

        def step(table, key, gradient):
            gradient -= decay * table[key]
            at = (id(table), key)
            seen[at] += gradient * gradient
            table[key] += rate * gradient / math.sqrt(seen[at])

        for _ in range(rounds):
            for page in pages:
                found = [["bias", *b.ancestors, *fs] for b, fs in zip(page, text_features(page))]
                score = [sum(self.weights[f] for f in fs) for fs in found]
                forward, backward = [[0.0, score[0]]], [[0.0, 0.0]]
                for s in score[1:]:
                    last = forward[-1]
                    forward.append([s * y + add_logs(last[0] + self.moves[0][y], last[1] + self.moves[1][y]) for y in (0, 1)])
                for s in score[:0:-1]:
                    following = backward[-1]
                    backward.append([add_logs(self.moves[y][0] + following[0], self.moves[y][1] + s + following[1]) for y in (0, 1)])
                backward.reverse()
                total = add_logs(*forward[-1])
                for i, block in enumerate(page):
                    error = block.main - math.exp(forward[i][1] + backward[i][1] - total)
                    for f in found[i]:
                        step(self.weights, f, error)
                    if i:
                        chance = [[math.exp(forward[i - 1][x] + self.moves[x][y] + score[i] * y + backward[i][y] - total) for y in (0, 1)] for x in (0, 1)]
                        for x in (0, 1):
                            for y in (0, 1):
                                step(self.moves[x], y, (page[i - 1].main == x and block.main == y) - chance[x][y])
        return self

    def decode(self, page: list[Block], ancestor_scores: dict[frozenset[str], float]) -> list[int]:
        """Most likely labels (Viterbi); ``ancestor_scores`` remembers the sums of ancestor features."""
        weight, (stay, enter), (leave, go_on) = self.weights.get, self.moves[0], self.moves[1]
        other, main, back = 0.0, 0.0, []
        for i, (block, features) in enumerate(zip(page, text_features(page))):
            above = ancestor_scores.get(block.ancestors)
            if above is None:
                above = ancestor_scores[block.ancestors] = sum(weight(f, 0.0) for f in ["bias", *block.ancestors])
            score = above + sum(weight(f, 0.0) for f in features)
            if i == 0:
                main = score
                continue
            back.append((main + leave > other + stay, main + go_on > other + enter))
            other, main = max(other + stay, main + leave), score + max(other + enter, main + go_on)
        labels = [int(main > other)] if page else []
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def add_logs(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@cache
def trained_field() -> ChainField:
    """The field learned from the sample pages; training takes seconds and is repeatable."""
    return ChainField().train([page for html in sample_pages() if (page := blocks(html))])


def main_text(html: Column) -> Column:
    """Main text of a column of pages, one line per block; empty for null pages and pages without any."""
    field = trained_field()
    weights, moves = dict(field.weights), field.moves

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        learned, scores = ChainField(), {}
        learned.weights, learned.moves = weights, moves
        known = frozenset(weights)
        for pages in batches:
            scores.clear()
            texts = []
            for page in (blocks(html, known) for html in pages):
                texts.append("\n".join(b.text for b, keep in zip(page, learned.decode(page, scores)) if keep))
            yield pd.Series(texts, index=pages.index, dtype=object)

    return extract.asNondeterministic()(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return (table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
