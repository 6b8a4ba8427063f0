"""Approximate summaries: distinct counts and heavy hitters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ratings import is_valid_rating
from reelrank.operators.ranking import global_row_number


def approx_distinct_raters(log: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """``movie_id, approx_users``: HyperLogLog estimate of distinct users per movie over every
    log row.  The sketch is merged map-side, so no task holds a movie's user list."""
    return log.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_buckets))).cast("double").alias("approx_users"))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("counter", T.LongType()),
])


def misra_gries(ids: DataFrame, counters: int = 2000) -> DataFrame:
    """A mergeable Misra-Gries frequency summary of the ``movie_id`` column.

    Each partition keeps at most ``counters`` counters: its counts minus the (counters+1)-th
    largest.  Summing the partition summaries gives a summary of the whole column whose counters
    are lower bounds, each within ``total / (counters + 1)`` of the true count (Agarwal et al.,
    mergeable summaries).  Counters that fall to zero stay, as zero is still within the error.
    Memory is bounded by trimming after every batch; only ``counters`` rows per partition cross the
    shuffle."""
    def summarise(batches):
        counts = None
        for pdf in batches:
            vc = pdf["movie_id"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > counters:
                counts = counts.sort_values(ascending=False)
                counts = counts.iloc[:counters] - counts.iloc[counters]
        if counts is None or counts.empty:
            return
        yield pd.DataFrame({"movie_id": counts.index.astype("int64"), "counter": counts.to_numpy().astype("int64")})

    partial = ids.select("movie_id").mapInPandas(summarise, SUMMARY_SCHEMA)
    return partial.groupBy("movie_id").agg(F.sum("counter").alias("counter"))


def approx_top_movies(log: DataFrame, n: int = 100, counters: int = 2000) -> DataFrame:
    """``movie_id, est_count``: the ``n`` movies with the most rating events (valid ratings,
    repeats included) by a Misra-Gries summary; each estimate is within total/(counters+1)."""
    events = log.filter(is_valid_rating("rating")).select("movie_id")
    summary = misra_gries(events, counters)
    ranked = global_row_number(summary, [F.desc("counter"), F.asc("movie_id")], name="_r")
    return ranked.filter(F.col("_r") <= n).select("movie_id", F.col("counter").alias("est_count"))
