"""Movie popularity as it stood at the end of each month, from the ratings that had arrived by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import timestamp_utc_month, version_key
from reelrank.operators.current import KEY, valid_rows


def monthly_changes(log: DataFrame) -> DataFrame:
    """``movie_id, month, more, stars``: by how much the number and the sum of a movie's current ratings changed with the rows
    that arrived in a month.  A re-rating changes the sum only, and only if it is newer than all ratings that arrived before it."""
    newest = (valid_rows(log).groupBy(*KEY, timestamp_utc_month("ingested_at").alias("month"))
              .agg(F.max(version_key()).alias("arrived")))
    so_far = Window.partitionBy(*KEY).orderBy("month")
    stars = F.max("arrived").over(so_far.rowsBetween(Window.unboundedPreceding, 0))["k_rating"]
    before = F.max("arrived").over(so_far.rowsBetween(Window.unboundedPreceding, -1))["k_rating"]
    return (newest.select("movie_id", "month", before.isNull().cast("long").alias("more"),
                          (stars - F.coalesce(before, F.lit(0.0))).alias("stars"))
            .groupBy("movie_id", "month").agg(F.sum("more").alias("more"), F.sum("stars").alias("stars")))


def popularity_history(log: DataFrame, catalog: DataFrame, min_ratings: int = 50) -> DataFrame:
    """``month, movie_id, rank, previous_rank, num_ratings, avg_rating``: the popular movies of every month in which rows arrived.

    The log is read as changes per month, so its size isn't multiplied by the number of months; only a movie's few totals are
    carried on to the months without changes."""
    months = log.select(F.sort_array(F.collect_set(timestamp_utc_month("ingested_at")))).scalar()
    by_movie = Window.partitionBy("movie_id").orderBy("month")
    totals = monthly_changes(log).select(
        "movie_id", "month", F.sum("more").over(by_movie).alias("num_ratings"), F.sum("stars").over(by_movie).alias("stars"),
        F.lead("month").over(by_movie).alias("until"))
    popular = totals.filter(F.col("num_ratings") >= min_ratings).join(catalog.select("movie_id"), "movie_id", "left_semi")
    valid = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    lists = popular.withColumn("months", months).select(
        F.explode(valid).alias("month"), "movie_id", "num_ratings", (F.col("stars") / F.col("num_ratings")).alias("avg_rating"))
    place = Window.partitionBy("month").orderBy(F.desc("num_ratings"), F.desc("avg_rating"), "movie_id")
    ranked = lists.withColumn("rank", F.row_number().over(place))
    # A movie never leaves the list, so its row before this one belongs to the preceding list.
    return ranked.select("month", "movie_id", "rank", F.lag("rank").over(by_movie).alias("previous_rank"), "num_ratings", "avg_rating")
