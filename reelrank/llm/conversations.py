"""Turns trees of replies into conversations for training.

A tree's messages point to the message they answer.  Its root-to-leaf paths are found by self-joins that
double the distance to an ancestor each time, so long threads take few joins.  The branches
of a tree are ranked by the mean score of their messages, and each chosen branch becomes one text:

    <|im_start|>role
    text<|im_end|>

Texts and roles can't imitate these marks: a backslash goes between ``<`` and ``|``, and one more where
some stand there already, so every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import materialised

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def role_name(role: Column) -> Column:
    """A role on one line and without marks."""
    name = F.coalesce(role, F.lit(""))
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        name = F.replace(name, F.lit(plain), F.lit(code))
    return name


def role_read(name: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        name = F.replace(name, F.lit(code), F.lit(plain))
    return name


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each answers the one before it.

    Equal turns are ordered by role, then text; repeated rows are messages of their own.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text",
                        F.lit(0.0).alias("score")).withColumn("parent_id", F.expr("nullif(message_id - 1, 0)"))


def branches(nodes: DataFrame) -> DataFrame:
    """``(leaf, node, height)``: every message on the path from each leaf up to its root.

    ``nodes`` has ``node`` and ``parent``; a parent that doesn't exist counts as none.  Replies must not
    form circles.
    """
    up = materialised(nodes.join(nodes.select(F.col("node").alias("parent")), "parent", "left_semi")
                      .select("node", F.col("parent").alias("up")))
    path = (nodes.join(up.select(F.col("up").alias("node")), "node", "left_anti")
            .select(F.col("node").alias("leaf"), "node", F.lit(0).alias("height")))
    distance, count = 1, nodes.count()
    while distance < count and not up.isEmpty():
        higher = path.join(up, "node").select("leaf", F.col("up").alias("node"), (F.col("height") + distance).alias("height"))
        path = materialised(path.unionByName(higher))
        up = materialised(up.select("node", F.col("up").alias("middle")).join(up.toDF("middle", "up"), "middle").select("node", "up"))
        distance *= 2
    return path


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best ``per_tree`` branches of each tree, one formatted conversation a row.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.  Null texts are
    empty, null scores 0; of messages with the same ids the smallest row counts; ties between branches
    go to the lower leaf.  Returns ``tree_id``, ``rank``, ``leaf_id``, ``formatted`` and ``loss``: the places (from 0) and
    lengths in code points of the assistant's texts.
    """
    unique = materialised(
        messages.groupBy("tree_id", "message_id")
        .agg(F.min(F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
        .select(F.struct("tree_id", "message_id").alias("node"),
                F.when(F.col("m.parent_id").isNotNull(), F.struct("tree_id", F.col("m.parent_id").cast(
                    messages.schema["message_id"].dataType).alias("message_id"))).alias("parent"),
                "m.role", "m.text", "m.score"))
    path = branches(unique.select("node", "parent")).join(unique.select("node", "score"), "node")
    rank = F.row_number().over(Window.partitionBy("leaf.tree_id").orderBy(F.desc("mean"), "leaf"))
    chosen = path.groupBy("leaf").agg(F.avg("score").alias("mean")).withColumn("rank", rank).where(F.col("rank") <= per_tree)
    above = Window.partitionBy("leaf").orderBy(F.desc("height"))
    turns = (path.join(chosen, "leaf").select("leaf", "rank", "node", "height").join(unique, "node")
             .select("leaf", "rank", "height", (F.col("role") == LEARNED_ROLE).alias("learned"),
                     role_name(F.col("role")).alias("name"), escaped(F.col("text")).alias("said"))
             .withColumn("piece", F.concat(F.lit(START), "name", F.lit("\n"), "said", F.lit(END)))
             .withColumn("start", F.sum(F.length("piece")).over(above) - F.length("said") - len(END)))
    lines = F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("order"), "piece", "learned", "start",
                                                 F.length("said").alias("length"))))
    return (turns.groupBy("leaf", "rank").agg(lines.alias("lines"))
            .select("leaf.tree_id", "rank", F.col("leaf.message_id").alias("leaf_id"),
                    F.array_join(F.transform("lines", lambda t: t["piece"]), "").alias("formatted"),
                    F.transform(F.filter("lines", lambda t: t["learned"]),
                                lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as ``array<struct<role, text>>``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        role_read(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, their hash, and what the loss covers."""
    done = format_branches(reply_chain(conversations))
    spoken = F.array_join(F.transform("loss", lambda s: unescaped(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (done.select(F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
                        spoken.alias("spoken"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("spoken").cast("long").alias("loss_chars"), F.sha2("spoken", 256).alias("loss_sha256"),
                    "formatted_chars"))
