"""Ranking helpers: global row numbers without a single-partition window, and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ``order`` across the whole table, distributed.

    The table is range-partitioned and sorted by ``order``; each row's position inside its
    partition comes from ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low bits) and the offsets of earlier partitions from a per-partition count, a
    table with one row per partition.  The sorted table is checkpointed to the shared folder.  No step puts all rows in one task.  ``order`` must be a
    total order (end it with a unique key) for the numbering to be repeatable.
    """
    from reelrank import config

    config.ensure_checkpoint_dir(df.sparkSession)
    # The sorted rows are read twice (per-partition counts, then numbering); a checkpoint keeps
    # the input from being computed twice and pins the partition boundaries.
    sorted_df = (df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint())
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    pos_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
                     .withColumn(name, (F.col("_offset") + pos_in_partition + 1).cast("bigint"))
                     .drop("_pid", "_mid", "_offset"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """As :func:`global_row_number`, with an INT rank: for result lists, not for rows of a log."""
    return global_row_number(df, order, name).withColumn(name, F.col(name).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    ``row_number() <= k`` lets Spark plan a group limit before the shuffle, so each task sends
    at most ``k`` rows per group onward however large the group is."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= F.lit(k))
