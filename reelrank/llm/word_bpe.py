"""Byte-pair encoding of words through a trie of last tokens.

The byte-pair encoding of a word is fixed by the *last token* of each of its prefixes: of all
vocabulary tokens that end the prefix, exactly one keeps its border with the token before it
when the two are encoded together.  The last token of a prefix therefore depends only on
shorter prefixes, and words that share a prefix share its states.  The states live in a trie;
each new word only adds the nodes that no earlier word had.

A tokenizer file may mark the ends of words with a suffix.  A word's last symbol then differs
from the same symbol inside a word, so the trie holds the states of words that go on, and the
last token of a whole word is found from them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import regex
from tokenizers import Tokenizer

#: Unicode's white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ASCII_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CHUNK = regex.compile(f"[^{WHITE_SPACE}]+")
#: Characters that Python's ``split`` takes for white space and the tokenizer doesn't.
SPLIT_DIFFERS = regex.compile("[\x1c-\x1f]")
NO_MERGE = 1 << 60
#: Longer words keep their states to themselves, so the trie's size follows its number of nodes.
LONG_WORD = 64
#: Remembered borders between tokens; 100,000 take about 15 MB.
MOST_BORDERS = 400_000


def byte_alphabet() -> dict[int, str]:
    """The visible character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTES = byte_alphabet()


def load_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def chunks(text: str) -> list[str]:
    """The runs of ``text`` between white space; no token ever spans two of them."""
    return CHUNK.findall(text) if SPLIT_DIFFERS.search(text) else text.split()


class WordBpe:
    """Encodes words and counts their tokens; holds at most ``max_nodes`` trie nodes at a time."""

    def __init__(self, definition: str, max_nodes: int = 400_000):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] is not None or model.get("ignore_merges"):
            raise ValueError("expected a BPE tokenizer with merges and without a decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("|".join(
            ["(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"]
            if self.special else ["(?!)"]))
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.kept_borders: dict[tuple[str, str], bool] = {}
        #: Tokens that merging can make.
        self.whole = {t for t in self.ids if self.merged(self.symbols(t)) == [t]}
        self.longest = max(len(t.removesuffix(self.suffix)) for t in self.whole)
        #: Each node is named by its prefix and holds the prefix's last token.
        self.trie: dict[str, str] = {}
        self.max_nodes = max_nodes

    # -- words -----------------------------------------------------------------------------

    def words(self, chunk: str) -> list[str]:
        """Normalised words of a chunk without special tokens, in the byte alphabet."""
        if chunk.isascii() and chunk.isprintable():
            return ASCII_WORD.findall(chunk.lower())
        return [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(BYTES)
                for w in WORD.findall(self.normalizer.normalize_str(chunk))]

    def pieces(self, chunk: str) -> list[tuple[str, int | None]]:
        """Words of a chunk, and its special tokens with their ids."""
        if "<" not in chunk and not self.special_split.search(chunk):
            return [(w, None) for w in self.words(chunk)]
        out: list[tuple[str, int | None]] = []
        for part in self.special_split.split(chunk):
            if part in self.special:
                out.append((part, self.special[part]))
            elif part:
                out += [(w, None) for w in self.words(part)]
        return out

    # -- borders between tokens --------------------------------------------------------------

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain merging by rank; used on the symbols of one or two tokens only."""
        rank = self.ranks.get
        order = [rank(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while order and (least := min(order)) < NO_MERGE:
            i = order.index(least)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del order[i]
            if i:
                order[i - 1] = rank((symbols[i - 1], symbols[i]), NO_MERGE)
            if i < len(order):
                order[i] = rank((symbols[i], symbols[i + 1]), NO_MERGE)
        return symbols

    def symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix):
            bare = token.removesuffix(self.suffix)
            return [*bare[:-1], bare[-1] + self.suffix]
        return list(token)

    def keeps_border(self, left: str, right: str) -> bool:
        known = self.kept_borders.get((left, right))
        if known is None:
            if len(self.kept_borders) > MOST_BORDERS:
                self.kept_borders.clear()
            known = (left, right) not in self.ranks and (
                self.merged(self.symbols(left) + self.symbols(right)) == [left, right])
            self.kept_borders[left, right] = known
        return known

    # -- the trie ------------------------------------------------------------------------------

    def last_token(self, word: str, end: int, ending: str, last: list[str] | dict[str, str]) -> str:
        """Last token of ``word[:end]``; ``last`` has the last tokens of the shorter prefixes."""
        whole, shared = self.whole, isinstance(last, dict)
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + ending
            if token in whole and (start == 0 or self.keeps_border(
                    last[word[:start]] if shared else last[start], token)):
                return token
        raise ValueError(f"the vocabulary lacks a symbol of {word[:end]!r}")

    def prefix_states(self, word: str) -> list[str] | dict[str, str]:
        """Last tokens of all shorter prefixes of ``word``, those that are not in the trie added to it."""
        if len(word) > LONG_WORD:
            last = [""]
            for end in range(1, len(word)):
                last.append(self.last_token(word, end, "", last))
            return last
        trie = self.trie
        if len(trie) > self.max_nodes:
            trie.clear()
        known = len(word) - 1
        while known and word[:known] not in trie:
            known -= 1
        for end in range(known + 1, len(word)):
            trie[word[:end]] = self.last_token(word, end, "", trie)
        return trie

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word with its tokens.  Sorted words are the leaves of a trie in depth-first order: each keeps the last tokens of
        the prefixes it shares with the word before it, and only the path below them is new."""
        whole, borders, longest, suffix = self.whole, self.kept_borders, self.longest, self.suffix
        last, before = [""], ""
        for word in sorted(words):
            shared, length = 0, len(word)
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[min(shared, length - 1) + 1:]
            for end in range(len(last), length + 1):
                ending = suffix if end == length else ""
                for start in range(max(0, end - longest), end):
                    token = word[start:end] + ending
                    if token in whole:
                        if not start:
                            break
                        kept = borders.get((last[start], token))
                        if kept or kept is None and self.keeps_border(last[start], token):
                            break
                else:
                    raise ValueError(f"the vocabulary lacks a symbol of {word[:end]!r}")
                last.append(token)
            end, tokens = length - len(last[length]) + len(suffix), [last.pop()]
            while end:
                tokens.append(last[end])
                end -= len(tokens[-1])
            yield word, tokens[::-1]
            before = word

    def encode_word(self, word: str) -> list[str]:
        """Tokens of a word, read backwards from the last tokens of its prefixes."""
        last = self.prefix_states(word)
        tokens = [self.last_token(word, len(word), self.suffix, last)]
        end = len(word) - len(tokens[0]) + len(self.suffix)
        while end:
            tokens.append(last[word[:end]] if isinstance(last, dict) else last[end])
            end -= len(tokens[-1])
        return tokens[::-1]
