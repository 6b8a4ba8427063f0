"""Data-quality checks and descriptive statistics of the ratings log and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import (HALF_STARS, epoch_month, is_valid_rating,
                                        timestamp_utc_month)
from reelrank.functions.text import GENRE_NAMES, normalize_text, split_genres, title_year
from reelrank.operators import current as cur

MICROS_PER_DAY = 86_400_000_000


def rating_distribution(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Ten rows, one per half-star value, with counts and shares of current ratings; shares are null without ratings."""
    scale = spark.createDataFrame([(v,) for v in HALF_STARS], "rating double")
    counts = current.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    joined = scale.join(counts, "rating", "left").withColumn("num_ratings", F.coalesce("n", F.lit(0)))
    total = F.sum("num_ratings").over(Window.partitionBy())
    return joined.select("rating", F.col("num_ratings").cast("bigint"),
                         F.try_divide("num_ratings", total).alias("share"))


def monthly_activity(current_epoch: DataFrame) -> DataFrame:
    """Per UTC month of rating: ratings, active users, first-time raters and mean rating."""
    timed = (current_epoch.filter(F.col("rated_epoch").isNotNull())
                          .select("user_id", "rating", epoch_month("rated_epoch").alias("month")))
    volume = timed.groupBy("month").agg(F.count(F.lit(1)).alias("num_ratings"),
                                        F.countDistinct("user_id").alias("active_users"),
                                        F.avg("rating").alias("avg_rating"))
    first = (timed.groupBy("user_id").agg(F.min("month").alias("month"))
                  .groupBy("month").agg(F.count(F.lit(1)).alias("new_users")))
    return (volume.join(first, "month", "left")
                  .select("month", "num_ratings", "active_users",
                          F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
                          "avg_rating"))


def rating_quality_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Six rows: null_rating, off_scale, exact_repeat, superseded, uncatalogued, late."""
    raw = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~is_valid_rating("rating"), F.lit(1))).alias("off_scale"),
    )
    distinct_rows = log.distinct()
    distinct_count = distinct_rows.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(is_valid_rating("rating"), F.lit(1))).alias("distinct_valid"))
    current = cur.current_with_epoch(log)
    in_catalog = catalog.select("movie_id", F.lit(True).alias("catalogued"))
    current_counts = current.join(in_catalog, "movie_id", "left").agg(
        F.count(F.lit(1)).alias("current"),
        F.count(F.when(F.col("catalogued").isNull(), F.lit(1))).alias("uncatalogued"),
        F.count(F.when(F.unix_micros("ingested_at") - F.col("rated_epoch") * F.lit(1_000_000)
                       > F.lit(86_400_000_000), F.lit(1))).alias("late"))
    r = raw.alias("r")
    return (
        spark_union([
            r.select(F.lit("null_rating").alias("issue"), F.col("null_rating").alias("num_rows")),
            r.select(F.lit("off_scale").alias("issue"), F.col("off_scale").alias("num_rows")),
            raw.select(F.lit("exact_repeat").alias("issue"),
                       (F.col("rows") - distinct_count.select("distinct_rows").scalar()).alias("num_rows")),
            distinct_count.select(F.lit("superseded").alias("issue"),
                                  (F.col("distinct_valid") - current_counts.select("current").scalar())
                                  .alias("num_rows")),
            current_counts.select(F.lit("uncatalogued").alias("issue"), F.col("uncatalogued").alias("num_rows")),
            current_counts.select(F.lit("late").alias("issue"), F.col("late").alias("num_rows")),
        ]).select("issue", F.col("num_rows").cast("bigint"))
    )


def spark_union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_movies(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movie ids in the log but not in the catalog, with rows, raters and first arrival."""
    orphans = log.join(catalog.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.countDistinct("user_id").alias("num_users"),
        F.min("ingested_at").alias("first_ingested_at"))


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Normalised titles held by two or more catalog movies, with their ids ascending."""
    normed = catalog.select("movie_id", normalize_text("title").alias("title_norm"))
    return (normed.groupBy("title_norm")
                  .agg(F.count(F.lit(1)).alias("num_movies"),
                       F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
                  .filter(F.col("num_movies") >= 2))


def catalog_issues(catalog: DataFrame) -> DataFrame:
    """One row per (movie_id, issue) found in a single pass over the catalog."""
    known = F.array(*[F.lit(g) for g in GENRE_NAMES])
    checks = [
        ("untidy_title", F.col("title").rlike(r"(?U)^\s|\s$|\s\s")),
        ("missing_year", title_year("title").isNull()),
        ("null_genres", F.col("genres").isNull()),
        ("irregular_genre", F.col("genres").isNotNull()
         & F.exists(split_genres("genres"), lambda t: ~F.array_contains(known, t))),
        ("missing_link", F.col("imdb_link").isNull()),
        ("missing_poster", F.col("poster").isNull()),
        ("missing_score", F.col("imdb_score").isNull()),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (catalog.select("movie_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def movie_rating_median(current: DataFrame) -> DataFrame:
    """Exact lower median and population standard deviation per movie.

    A movie's ratings take at most ten values, so the median comes from a per-movie histogram of
    at most ten rows and a running count over it; no movie's ratings are ever sorted as a whole,
    which keeps the blockbuster movie as cheap as any other."""
    hist = current.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("movie_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("movie_id")
    hist = (hist.withColumn("cum", F.sum("c").over(w))
                .withColumn("n", F.sum("c").over(total)))
    medians = (hist.filter(F.col("cum") * 2 >= F.col("n"))
                   .groupBy("movie_id").agg(F.min("rating").alias("median_rating")))
    spread = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"),
                                             F.stddev_pop("rating").alias("stddev_rating"))
    return spread.join(medians, "movie_id").select("movie_id", "num_ratings", "median_rating",
                                                   "stddev_rating")


def approx_median_rating(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate lower median per movie from a quantile summary (Greenwald-Khanna)."""
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def arrival_lag_stats(log: DataFrame) -> DataFrame:
    """Per UTC month of arrival: rows, rows without a rating time, late rows, longest delay."""
    lag = F.unix_micros("ingested_at") - F.col("rated_epoch") * F.lit(1_000_000)
    rows = log.select(timestamp_utc_month("ingested_at").alias("month"),
                      F.col("rated_epoch"), lag.alias("lag"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count(F.when(F.col("rated_epoch").isNull(), F.lit(1))).alias("num_no_time"),
        F.count(F.when(F.col("lag") > F.lit(MICROS_PER_DAY), F.lit(1))).alias("num_late"),
        F.floor(F.max("lag") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"))


def distinct_users(log: DataFrame) -> DataFrame:
    """Every user of the log with its row count and valid-row count."""
    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count(F.when(is_valid_rating("rating"), F.lit(1))).alias("num_valid"))


def next_user_id(log: DataFrame) -> DataFrame:
    """One row: the largest user id of the log plus one."""
    return log.agg((F.max("user_id") + 1).alias("next_user_id"))


def impute_mean_rating(log: DataFrame) -> DataFrame:
    """Distinct log rows with null ratings filled by the mean valid rating, flagged.

    The mean is a scalar subquery, evaluated once and shared with every task."""
    rows = log.distinct()
    fill = rows.filter(is_valid_rating("rating")).select(F.avg("rating")).scalar()
    return rows.select(
        "user_id", "movie_id",
        F.when(F.col("rating").isNull(), fill).otherwise(F.col("rating")).alias("rating"),
        "rated_epoch", "ingested_at",
        F.col("rating").isNull().alias("imputed"))
