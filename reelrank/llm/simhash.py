"""Groups near-identical texts by the Hamming distance of their SimHash fingerprints.

Two fingerprints that differ in at most ``radius`` bits agree on two whole blocks when the 64 bits are
cut into ``radius`` + 2 blocks.  All fingerprints that share the values of two blocks form a shard.
Every shard is searched with a BK-tree: a node's children are keyed by their exact distance to
it, and a search follows only the edges within the radius of its own distance.  A large shard is cut
into cells of bounded size; each cell's tree is also sent to the shard's other cells.  Within a
task only links between fingerprints that aren't connected yet are kept, so a large group of copies gives as
many links as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.corpus import materialised, table

SHINGLE, RADIUS, SEED = 4, 4, 42
#: Fingerprints of a shard that one task holds; larger shards are cut into cells.
CELL = 20_000
#: Steps of a tree search that are held in memory at once.
FRONTIER = 2_000_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()  # splits at space and 0x09 to 0x0D
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(stops), 65_536):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at:at + 65_536], stops[at:at + 65_536])], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(stops)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as BIGINT with the same 64 bits; null and wordless texts have 0."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64), index=texts.index)

    return compute.asNondeterministic()(text)


class Forest:
    """BK-trees of many shards, built and searched together, level by level."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        n = len(prints)
        self.prints, self.parent, self.edge = prints, np.full(n, -1), np.zeros(n, np.int64)
        _, first, group = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first[group]
        waiting = np.flatnonzero(self.root != np.arange(n))
        above = self.root[waiting]
        while len(waiting):
            distance = np.bitwise_count(prints[waiting] ^ prints[above]).astype(np.int64)
            _, first, group = np.unique(above * 65 + distance, return_index=True, return_inverse=True)
            child = waiting[first]
            self.parent[child], self.edge[child] = above[first], distance[first]
            above = child[group]
            above, waiting = above[above != waiting], waiting[above != waiting]
        self.key = self.parent * 65 + self.edge
        self.order = np.argsort(self.key, kind="stable")
        self.key = self.key[self.order]

    def near(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``queries``, node) within ``radius``; each query searches the tree of its root."""
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                stack += [(query[:len(query) // 2], node[:len(query) // 2]), (query[len(query) // 2:], node[len(query) // 2:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.key, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.key, node * 65 + np.minimum(distance + radius, 64), side="right")
            size = high - low
            if total := int(size.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
                stack.append((np.repeat(query, size), self.order[np.repeat(low, size) + step]))


class Groups:
    """Union-find over positions, with the links that joined two groups."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        x, y = self.label[a], self.label[b]
        apart = np.flatnonzero(x != y)
        if not len(apart):
            return
        _, first = np.unique(np.minimum(x, y)[apart] * len(self.label) + np.maximum(x, y)[apart], return_index=True)
        up: dict[int, int] = {}

        def top(k: int) -> int:
            while k in up:
                k = up[k]
            return k

        for i in apart[first]:
            p, q = top(int(x[i])), top(int(y[i]))
            if p != q:
                up[max(p, q)] = min(p, q)
                self.links.append((int(a[i]), int(b[i])))
        if up:
            old = np.array(sorted(up))
            new = np.array([top(k) for k in old])
            at = np.minimum(np.searchsorted(old, self.label), len(old) - 1)
            self.label = np.where(old[at] == self.label, new[at], self.label)


def links_in_cells(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links that connect the fingerprints of each cell; in a cell of two parts only across the parts."""
    prints = rows["fp"].to_numpy().view(np.uint64)
    cell = rows.groupby(["shard", "cell"], sort=False).ngroup().to_numpy()
    other = rows["other"].to_numpy()
    tree_at = np.flatnonzero(~other)
    forest = Forest(prints[tree_at], cell[tree_at])
    root_of = np.full(cell.max() + 1, -1)
    root_of[cell[tree_at]] = forest.root
    paired = np.zeros(len(root_of), bool)
    paired[cell[other]] = True
    asks = np.flatnonzero((other | ~paired[cell]) & (root_of[cell] >= 0))
    groups = Groups(len(rows))
    for at in range(0, len(asks), 4096):
        some = asks[at:at + 4096]
        for query, node in forest.near(prints[some], root_of[cell[some]], radius):
            groups.join(some[query], tree_at[node])
    signed = rows["fp"].to_numpy()
    a, b = np.array(groups.links, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": signed[a], "b": signed[b]})


def near_links(prints: DataFrame, radius: int = RADIUS, cell: int = CELL) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other."""
    blocks = radius + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.xxhash64(F.lit(i), parts[x], parts[y]) for i, (x, y) in enumerate(combinations(range(blocks), 2))])
    keyed = prints.select("fp", F.explode(keys).alias("shard"))
    shared = keyed.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    members = keyed.join(shared, "shard").withColumn("cells", F.ceil(F.col("n") / cell).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("cells")).cast("int")
    spread = (members.withColumn("own", own)
              .select("fp", "shard", "own", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("partner"))
              .select("fp", "shard", (F.least("own", "partner") * 1_000_000 + F.greatest("own", "partner")).alias("cell"),
                      (F.col("own") > F.col("partner")).alias("other")))
    at = F.xxhash64("shard", "cell")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 10 * cell:
                rows = pd.concat(held, ignore_index=True)
                open_cell = (rows["shard"] == rows["shard"].iloc[-1]) & (rows["cell"] == rows["cell"].iloc[-1])
                if not open_cell.all():
                    yield links_in_cells(rows[~open_cell].reset_index(drop=True), radius)
                held = [rows[open_cell]]
        if held and sum(map(len, held)):
            yield links_in_cells(pd.concat(held, ignore_index=True), radius)

    return (spread.repartition(at).sortWithinPartitions("shard", "cell")
            .mapInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius`` bits reach.  Null and
    wordless texts share the fingerprint 0.  Repeated rows stay repeated; a null id never names a
    component unless all its rows have none.
    """
    prints = materialised(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("members"))
    # Only groups of several rows need the way back to their rows.
    named = rooted.join(groups.where("members > 1"), "root").select("fp", "component_id")
    return (prints.join(named, "fp", "left")
            .select("doc_id", "fp", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest id of its group of near copies."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
