"""Token ids of whole texts, and texts of token ids, by prefix-sharing byte-pair encoding."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import table
from reelrank.llm.word_bpe import ASCII_WORD, WordBpe, chunks, load_definition


#: Characters encoded at a time, and bytes of remembered runs and of remembered words.
PART, RUN_BYTES, WORD_BYTES = 500_000, 60_000_000, 40_000_000
#: Stands between the ids of two runs; no token has this id.
NO_TOKEN = b"\xff" * 4
ASCII_WORD_OR_END = re.compile(f"\n|{ASCII_WORD.pattern}")


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> WordBpe:
    """The tokenizer, read once by each Python worker."""
    return WordBpe(definition)


class Encoder:
    """Ids (little-endian, 32 bits each) of texts.

    The runs between white space that are new in a part of the texts are cut into words together, and their new words are
    encoded in one traversal.  Both are remembered up to a number of bytes, however many a task meets.
    """

    def __init__(self, definition: str):
        self.bpe = tokenizer(definition)
        self.codes = {token: i.to_bytes(4, "little") for token, i in self.bpe.ids.items()}
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"\n": NO_TOKEN}
        self.run_bytes = self.word_bytes = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        part, size = [], 0
        for text in texts:
            part.append(chunks(text or ""))
            size += len(text or "")
            if size > PART:
                yield from self.encode_part(part)
                part, size = [], 0
        yield from self.encode_part(part)

    def encode_part(self, texts: list[list[str]]) -> list[bytes]:
        if self.run_bytes > RUN_BYTES:
            self.runs, self.run_bytes = {}, 0
        if self.word_bytes > WORD_BYTES:
            self.words, self.word_bytes = {"\n": NO_TOKEN}, 0
        self.learn(set().union(*texts) - self.runs.keys())
        return [b"".join(map(self.runs.__getitem__, text)) for text in texts]

    def learn(self, runs: set[str]) -> None:
        """Adds the ids of new runs."""
        plain = [run for run in runs if run.isascii() and run.isprintable() and "<" not in run]
        found = ASCII_WORD_OR_END.findall("\n".join(plain).lower())
        others = {run: self.bpe.pieces(run) for run in runs.difference(plain)}
        words = {word for pieces in others.values() for word, special in pieces if special is None}.union(found)
        for word, tokens in self.bpe.encode_words(words - self.words.keys()):
            self.words[word] = b"".join(map(self.codes.__getitem__, tokens))
            self.word_bytes += 200 + len(word) + 4 * len(tokens)
        if plain:
            self.runs.update(zip(plain, b"".join(map(self.words.__getitem__, found)).split(NO_TOKEN)))
        for run, pieces in others.items():
            self.runs[run] = b"".join(self.words[word] if special is None else special.to_bytes(4, "little")
                                      for word, special in pieces)
        self.run_bytes += sum(200 + 2 * len(run) for run in runs)


class Decoder:
    """Tokens joined by spaces, as the vocabulary spells them; special tokens are kept."""

    def __init__(self, bpe: WordBpe):
        by_id = {i: t for t, i in [*bpe.ids.items(), *bpe.special.items()]}
        self.tokens = np.array([by_id.get(i, "") for i in range(max(by_id) + 1)], object)

    def decode(self, ids: bytes) -> str:
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def token_ids(text: Column, definition: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text has none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(definition)
        for texts in batches:
            # Spark takes the results of a batch in pieces, so the ids of few texts are held at a time.
            encoded = encoder.encode(texts)
            while some := [np.frombuffer(ids, "<i4") for ids in islice(encoded, 500)]:
                yield pd.Series(some)

    return encode.asNondeterministic()(text)


def decoded_text(ids: Column, definition: str) -> Column:
    """Texts of ``array<int>`` token ids; null ids decode to an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(tokenizer(definition))
        for rows in batches:
            yield pd.Series(["" if r is None else decoder.decode(np.asarray(r, "<u4").tobytes()) for r in rows],
                            index=rows.index)

    return decode.asNondeterministic()(ids)


def token_digests(text: Column, definition: str) -> Column:
    """Count and hash of each text's ids, and the hash of the text they decode to, without shipping either."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition)
        decoder = Decoder(encoder.bpe)
        for texts in batches:
            rows = []
            for ids in encoder.encode(texts):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decoder.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, index=texts.index, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest.asNondeterministic()(text)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, hash of its token ids and hash of the text decoded from them.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.  A null text counts as empty.
    """
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", token_digests(F.col("text"), load_definition()).alias("d")).select("doc_id", "d.*")
