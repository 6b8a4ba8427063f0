"""Current ratings: the newest valid rating of every (user_id, movie_id).

The raw log holds exact repeats, re-ratings, late rows, null and off-scale values.  A row is valid
when its rating is a half star 0.5 .. 5.0.  Among valid rows of a pair the newest wins: latest
rated_epoch (null oldest), then latest ingested_at, then the higher rating.  Exact repeats cannot
change a maximum, so they count once without a separate distinct step.

The winner is a ``max`` over a struct key, a single hash-partitioned aggregate with a map-side
partial step; the log's own order (user, then movie) lets the partial step collapse most repeats
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import epoch_to_timestamp, is_valid_rating, rating_issue, version_key

KEY = ["user_id", "movie_id"]


def valid_rows(log: DataFrame) -> DataFrame:
    """Rows of the log whose rating is on the half-star scale."""
    return log.filter(is_valid_rating("rating"))


def quarantine(log: DataFrame) -> DataFrame:
    """Invalid rows of the log, each with its ``reason`` (``null_rating`` or ``off_scale``)."""
    return log.withColumn("reason", rating_issue("rating")).filter(F.col("reason").isNotNull())


def newest_versions(rows: DataFrame) -> DataFrame:
    """For rows that are already valid, the newest row per (user_id, movie_id)."""
    best = (rows.groupBy(*KEY)
                .agg(F.max(version_key()).alias("v")))
    return best.select(
        "user_id", "movie_id",
        F.col("v.k_rating").alias("rating"),
        epoch_to_timestamp(F.col("v.rated_epoch")).alias("rated_at"),
        F.col("v.k_ingested").alias("ingested_at"),
    )


def current_ratings(log: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, ingested_at``: one row per pair with a valid rating."""
    return newest_versions(valid_rows(log))


def current_with_epoch(log: DataFrame) -> DataFrame:
    """Current ratings keeping ``rated_epoch`` (epoch seconds, nullable) instead of a timestamp."""
    best = (valid_rows(log).groupBy(*KEY).agg(F.max(version_key()).alias("v")))
    return best.select("user_id", "movie_id",
                       F.col("v.k_rating").alias("rating"),
                       F.col("v.rated_epoch").alias("rated_epoch"),
                       F.col("v.k_ingested").alias("ingested_at"))


def rating_triples(current: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating``: the columns the similarity operators need."""
    return current.select("user_id", "movie_id", "rating")


def merge_current(tables: DataFrame) -> DataFrame:
    """The newest version of every pair over the rows of several current-ratings tables.

    Repeated rows, their order and the way they are spread over the tables change nothing, so newly
    arrived ratings can be stored beside a table and merged when it is read.
    """
    return newest_versions(tables.withColumn("rated_epoch", F.unix_seconds("rated_at")))


def rating_revisions(log: DataFrame) -> DataFrame:
    """Pairs rated in two or more distinct valid versions: count, first and last rating."""
    versions = valid_rows(log).select(*KEY, version_key().alias("v")).distinct()
    agg = versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("num_versions"),
        F.min("v").alias("first"),
        F.max("v").alias("last"),
    ).filter(F.col("num_versions") >= 2)
    return agg.select(
        *KEY,
        F.col("num_versions"),
        F.col("first.k_rating").alias("first_rating"),
        F.col("last.k_rating").alias("last_rating"),
        (F.col("last.k_rating") - F.col("first.k_rating")).alias("change"),
        epoch_to_timestamp(F.col("first.rated_epoch")).alias("first_rated_at"),
        epoch_to_timestamp(F.col("last.rated_epoch")).alias("last_rated_at"),
    )
