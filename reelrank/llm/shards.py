"""Deals documents to shards of nearly equal size, all copies of a text to the same shard.

Groups of equal texts are packed by best fit decreasing: the largest group first, each into the fullest shard that
still has room, found in a balanced tree of the room left.  The capacity is the smallest at which the given number of
shards is enough.

Packing needs an order over all groups, so it runs on few items.  Every group above a small share of a shard is an item
of its own.  The others are dealt by hash into parcels of eight sizes, each half the one before: the large ones keep the
number of items down, the small ones fill the last gaps.  There are at most 320 items for each shard, however many
documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import materialised, table

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Groups above a shard's size divided by FINE are items of their own; parcels of each size for each shard.
FINE, PARCELS, PARCEL_SIZES = 64, 32, 8
#: Rows numbered by one task.
NUMBERED = 1_000_000


class Room:
    """Shards ordered by the room left in them, in a balanced tree (an AA tree)."""

    __slots__ = ("key", "level", "left", "right")

    def __init__(self, key: tuple[int, int]):
        self.key, self.level, self.left, self.right = key, 1, None, None


def _balanced(node: Room) -> Room:
    if node.left and node.left.level == node.level:
        low = node.left
        node.left, low.right, node = low.right, node, low
    if node.right and node.right.right and node.right.right.level == node.level:
        high = node.right
        node.right, high.left, node = high.left, node, high
        node.level += 1
    return node


def insert(node: Room | None, key: tuple[int, int]) -> Room:
    if node is None:
        return Room(key)
    if key < node.key:
        node.left = insert(node.left, key)
    else:
        node.right = insert(node.right, key)
    return _balanced(node)


def remove(node: Room | None, key: tuple[int, int]) -> Room | None:
    if node is None:
        return None
    if key == node.key:
        if node.left is None:
            return node.right
        if node.right is None:
            return node.left
        after = node.right
        while after.left:
            after = after.left
        node.key = after.key
        node.right = remove(node.right, after.key)
    elif key < node.key:
        node.left = remove(node.left, key)
    else:
        node.right = remove(node.right, key)
    level = min(node.left.level if node.left else 0, node.right.level if node.right else 0) + 1
    if level < node.level:
        node.level = level
        if node.right and node.right.level > level:
            node.right.level = level
        node = _balanced(node)
        if node.right:
            node.right = _balanced(node.right)
    return _balanced(node)


def tightest(node: Room | None, size: int) -> tuple[int, int] | None:
    """The least room, and its shard, that takes ``size``."""
    found = None
    while node:
        if node.key[0] >= size:
            found, node = node.key, node.left
        else:
            node = node.right
    return found


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each item; ``sizes`` fall, and none is above ``capacity``.  Shards are opened as needed."""
    rooms, opened, out = None, 0, []
    for size in sizes:
        room = tightest(rooms, size)
        if room is None:
            room, opened = (capacity, opened), opened + 1
        else:
            rooms = remove(rooms, room)
        rooms = insert(rooms, (room[0] - size, room[1]))
        out.append(room[1])
    return out


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item, so that the fullest shard is as small as best fit decreasing can make it.

    An item above an even share of what is left has a shard to itself, so it doesn't raise the others' capacity.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    out, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(len(order), shards - 1) and sizes[order[alone]] * (shards - alone) > left:
        out[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return out
    falling = [sizes[i] for i in rest]
    low = max(falling[0], -(-left // (shards - alone)))
    high = low + falling[0]  # an item that fits nowhere would need fuller shards than there are bytes
    packed = None
    while low < high or packed is None:
        middle = (low + high) // 2
        tried = best_fit(falling, middle)
        if max(tried) < shards - alone:
            high, packed = middle, tried
        else:
            low = middle + 1
    for item, shard in zip(rest, packed):
        out[item] = alone + shard
    return out


def deal(docs: DataFrame, into: str = "dealt", shards: int = SHARDS) -> DataFrame:
    """``docs`` without ``text``, with the struct ``into`` of ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's length in UTF-8 and 16 bytes for the row; a null text counts as an empty one.  Slots number a
    shard's rows from 0 without gaps.  Equal texts, empty ones too, share a shard.  A group larger than an even share has a
    shard of its own, and the other shards are even among themselves.
    """
    spark = docs.sparkSession
    text, others = F.coalesce("text", F.lit("")), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = materialised(docs.select(
        others.alias("row"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    total, n = rows.agg(F.sum("size"), F.count("*")).first()
    # The number of zero bits at the end of a hash; each number is half as common as the one before.
    end = F.pmod("group", F.lit(1 << PARCEL_SIZES - 1)) + (1 << PARCEL_SIZES - 1)
    parcel = (F.pmod(F.shiftright("group", PARCEL_SIZES), F.lit(PARCELS * shards)) * PARCEL_SIZES
              + F.bit_count(end.bitwiseAND(-end) - 1))
    items = (rows.groupBy("group").agg(F.sum("size").alias("size"))
             .withColumn("large", F.col("size") * (shards * FINE) > (total or 0))
             .groupBy("large", F.when(F.col("large"), F.col("group")).otherwise(parcel).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("large", "item").collect())
    dealt = list(zip(items, even_shards([i["size"] for i in items], shards)))
    own = spark.createDataFrame([(i["item"], s) for i, s in dealt if i["large"]], "group long, own int")
    shared = spark.createDataFrame([(i["item"], s) for i, s in dealt if not i["large"]], "parcel long, shared int")
    placed = (rows.join(F.broadcast(own), "group", "left").withColumn("parcel", parcel)
              .join(F.broadcast(shared), "parcel", "left").withColumn("shard", F.coalesce("own", "shared")))

    # Blocks of a shard are numbered apart and start where the blocks before them end.
    blocks = max(16, -(-n // (NUMBERED * shards)))
    placed = materialised(placed.select("row", "size", "text_crc32", "shard", F.xxhash64("row", "group").alias("key"))
                          .withColumn("block", F.pmod("key", F.lit(blocks)).cast("int")))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key")) - 1
    return (placed.withColumn("place", place).join(F.broadcast(starts), ["shard", "block"])
            .select("row.*", F.struct("size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")).alias(into)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; sizes are even, and the number of shards isn't meant to grow."""
    dealt = deal(table(spark, data_dir, "documents").select("doc_id", "text"))
    return dealt.select("doc_id", "dealt.size", "dealt.text_crc32", F.lit("bytes").alias("law"), "dealt.shard", "dealt.slot",
                        F.lit(None).cast("int").alias("grown_shard"))
