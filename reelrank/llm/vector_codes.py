"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

Codebooks are learned by ball k-means.  The parts assigned to an entry form its ball, whose radius is the distance
of the farthest one.  Only entries closer than two radii can take a part away from the ball.  Parts in its stable core,
nearer to their entry than half the way to the next one, skip all further work; the others lie in rings around the
entry, and each ring says how many of the neighbours have to be compared.  All arithmetic is on integers, so codes don't
depend on how the table is partitioned.

A task keeps nothing between rounds.  It repeats the earlier rounds' moves from their codebooks, a few kilobytes, which
costs one distance for most parts; the alternative is to write every vector's assignment in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from reelrank.llm.corpus import materialised, table
from reelrank.llm.vector_search import scaled

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components must stay below this for squared distances to fit 64 bits.
LARGEST = 1 << 28


def move_to_nearest(points: np.ndarray, owner: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and the squared distance to it; ties go to the lower index.

    ``owner`` is each point's ball so far.  Any assignment is right to start with; a good one saves work.
    """
    distance = np.square(points - entries[owner]).sum(1)
    gaps = np.square(entries[:, None] - entries[None]).sum(2)
    np.fill_diagonal(gaps, -1)
    by_gap = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, by_gap, 1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, owner, distance)
    neighbours = (gaps[:, 1:] <= 4 * radius[:, None]).sum(1)
    best, least = owner.copy(), distance.copy()
    ring = np.arange(len(points))
    for place in range(1, int(neighbours.max(initial=0)) + 1):
        ring = ring[4 * distance[ring] >= gaps[owner[ring], place]]
        other = by_gap[owner[ring], place]
        reached = np.square(points[ring] - entries[other]).sum(1)
        nearer = (reached < least[ring]) | ((reached == least[ring]) & (other < best[ring]))
        best[ring[nearer]], least[ring[nearer]] = other[nearer], reached[nearer]
    return best, least


def assigned(parts: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each part under the last of ``books``.

    ``parts`` is ordered by part position, vector and component, a book by part position, entry and component.
    """
    codes, errors = np.zeros(parts.shape[:2], np.int64), np.zeros(parts.shape[:2], np.int64)
    for position, points in enumerate(parts):
        for book in books:
            codes[position], errors[position] = move_to_nearest(points, codes[position], book[position])
    return codes, errors


def _cut(vectors: pa.Array, parts: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components beyond {LARGEST} can't be compared exactly")
    return values.reshape(len(flat), parts, -1).transpose(1, 0, 2)


def _moved(vectors: DataFrame, books: list[np.ndarray]) -> np.ndarray:
    """The last codebook with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    last = books[-1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts parts.
        total = np.zeros((*last.shape[:2], last.shape[2] + 1), np.int64)
        for batch in batches:
            parts = _cut(batch.column(0), len(last))
            for position, owner in enumerate(assigned(parts, books)[0]):
                np.add.at(total[position, :, :-1], owner, parts[position])
                total[position, :, -1] += np.bincount(owner, minlength=last.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    total = np.zeros((*last.shape[:2], last.shape[2] + 1), np.int64)
    rows = vectors.select("v").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    for place, value in rows:
        total.flat[place] = value
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), last)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes of the integer vectors ``v``, and the codebooks by part position, entry and component.

    ``v`` is replaced by ``code``, two hex digits for each part, and ``error``, the squared distance between the vector
    and its code.  Rows with a null vector are left out.  The vectors with the lowest ``vec_id`` are the first entries;
    with fewer vectors than ``entries`` there are fewer.  Vectors count as filled up with zeros to the longest length,
    and that to a multiple of ``parts``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits a part: use 1 to 256 entries")
    usable = vectors.where("v is not null")
    longest = usable.agg(F.max(F.size("v"))).first()[0] or 1
    width = -(-longest // parts) * parts
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))
    usable = materialised(usable.withColumn("v", F.concat("v", missing).cast("array<int>")))
    first = usable.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    books = [np.array([r.v for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)]
    for _ in range(rounds if first else 0):
        books.append(_moved(usable, books))

    kept = [c for c in usable.columns if c != "v"]
    schema = StructType([usable.schema[c] for c in kept]).add("code", StringType()).add("error", LongType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assigned(_cut(batch.column("v"), parts), books)
            digits = codes.T.astype(np.uint8).tobytes().hex()
            text = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(text, pa.string()),
                                              pa.array(errors.sum(0))], [*kept, "code", "error"])

    return usable.mapInArrow(encode, schema), books[-1]


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and the hash of the codebooks."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "label", scaled(F.col("embedding"), 4096).alias("v"))
    coded, books = compress(vectors)
    coded = materialised(coded)
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
