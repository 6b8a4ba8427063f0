"""Movies with overlapping rater sets, found by MinHash signatures instead of comparing all pairs.

Two sets agree in a MinHash value with a probability equal to their Jaccard similarity.  A movie's signature
of 64 values is cut into bands.  Each band sorts all movies, so that sets with a common start of the
band lie side by side, and every movie is compared with its next few neighbours in each order.

The work is therefore in proportion to the number of movies, also where one busy user is the only rater
of very many: movies with exactly the same raters form one group and are compared once, and a long run of
movies with an equal start costs no more than any other stretch of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import config
from reelrank.operators.ranking import global_row_number, top_k_per_group

BANDS = 16
BAND_SIZE = 4
#: Neighbours that a movie is compared with in each direction of each order.
REACH = 8


def rater_signatures(ratings: DataFrame) -> DataFrame:
    """``movie_id, raters, signature``: a movie's MinHash values, and a fingerprint that only equal rater sets share.

    ``ratings`` holds each user and movie once.  Every part is a minimum, count or exclusive or, which tasks combine
    before the shuffle, so a movie with very many ratings burdens no task."""
    hashes = [F.min(F.xxhash64("user_id", F.lit(i))) for i in range(BANDS * BAND_SIZE)]
    fingerprint = [F.count("*"), *(F.bit_xor(F.xxhash64("user_id", F.lit(name))) for name in ("a", "b"))]
    return ratings.groupBy("movie_id").agg(F.concat_ws(" ", *[f.cast("string") for f in fingerprint]).alias("raters"),
                                           F.array(*hashes).alias("signature"))


def agreement(a: str, b: str) -> Column:
    """Share of equal places of two signatures: an estimate of the Jaccard similarity of the sets."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, one: total + one) / F.lit(BANDS * BAND_SIZE)


def neighbouring_pairs(groups: DataFrame) -> DataFrame:
    """``a, b``: groups that lie at most ``REACH`` places apart in a band's order and agree in its first value; each pair once."""
    bands = F.array(*[F.slice("signature", i * BAND_SIZE + 1, BAND_SIZE) for i in range(BANDS)])
    keys = groups.select("group_id", F.posexplode(bands).alias("band", "part"))
    placed = global_row_number(keys, [F.col("band"), F.col("part"), F.col("group_id")], "place").select(
        "place", "band", F.col("part")[0].alias("start"), "group_id")
    ahead = placed.select("band", "start", F.col("group_id").alias("a"),
                          F.explode(F.sequence(F.col("place") + 1, F.col("place") + REACH)).alias("place"))
    met = ahead.join(placed, ["place", "band", "start"])
    return met.select(F.least("a", "group_id").alias("a"), F.greatest("a", "group_id").alias("b")).distinct()


def similar_by_raters(ratings: DataFrame, least: float = 0.5, k: int = 10) -> DataFrame:
    """``movie_id, group_id, rank, similar_group_id, similarity``: for every rated movie, up to ``k`` groups whose rater sets
    overlap its own with an estimated Jaccard similarity of at least ``least``.

    A group holds the movies with exactly the same raters and is named after its smallest id.  A movie without similar groups has one row
    with nulls, so the result always tells every movie's group."""
    config.ensure_checkpoint_dir(ratings.sparkSession)
    signatures = rater_signatures(ratings).checkpoint()
    groups = signatures.groupBy("raters").agg(F.min("movie_id").alias("group_id"), F.any_value("signature").alias("signature"))
    members = signatures.select("movie_id", "raters").join(groups.select("raters", "group_id"), "raters")
    signed = groups.select("group_id", "signature")
    scored = (neighbouring_pairs(signed)
              .join(signed.select(F.col("group_id").alias("a"), F.col("signature").alias("sa")), "a")
              .join(signed.select(F.col("group_id").alias("b"), F.col("signature").alias("sb")), "b")
              .select("a", "b", agreement("sa", "sb").alias("similarity")).filter(F.col("similarity") >= least))
    both = F.explode(F.array(F.struct(F.col("a").alias("group_id"), F.col("b").alias("similar_group_id")),
                             F.struct(F.col("b").alias("group_id"), F.col("a").alias("similar_group_id"))))
    ranked = top_k_per_group(scored.select(both.alias("pair"), "similarity").select("pair.*", "similarity"), ["group_id"],
                             [F.desc("similarity"), F.asc("similar_group_id")], k)
    return members.join(ranked, "group_id", "left").select("movie_id", "group_id", "rank", "similar_group_id", "similarity")
