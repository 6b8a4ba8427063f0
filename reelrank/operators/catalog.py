"""Movie statistics, popularity and genre operators over current ratings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import epoch_day
from reelrank.functions.text import clean_title, split_genres, title_year
from reelrank.operators.ranking import global_rank

DETAIL_COLUMNS = ["title", "genres", "imdb_link", "imdb_score", "poster"]


def movie_stats(current: DataFrame) -> DataFrame:
    """``movie_id, num_ratings, avg_rating, min_rating, max_rating`` per rated movie."""
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def item_stats(current: DataFrame) -> DataFrame:
    """``movie_id, avg_rating, num_ratings``: the statistics the popularity rule uses."""
    return current.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("num_ratings"),
    )


def popular_set(current: DataFrame, catalog: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Catalog movies with at least ``min_ratings`` current ratings, with their statistics,
    unranked: what slates and genre picks draw from."""
    stats = item_stats(current).filter(F.col("num_ratings") >= F.lit(min_ratings))
    return catalog.select("movie_id", *DETAIL_COLUMNS).join(stats, "movie_id", "inner")


def popular_movies(current: DataFrame, catalog: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Catalog movies with at least ``min_ratings`` current ratings, ranked by popularity.

    The aggregate runs before the join and the threshold filter sits on the aggregate, so only
    qualifying movies meet the catalog.  The rank is a distributed global row number.
    """
    joined = popular_set(current, catalog, min_ratings)
    return global_rank(joined, [F.desc("num_ratings"), F.desc("avg_rating"), F.asc("movie_id")])


def explode_genres(catalog: DataFrame) -> DataFrame:
    """``movie_id, position, genre``: one row per listed genre token, written order from 1."""
    return (catalog.filter(F.col("genres").isNotNull())
                   .select("movie_id", F.posexplode(split_genres("genres")).alias("pos", "genre"))
                   .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"))


def movie_genres(catalog: DataFrame) -> DataFrame:
    """``movie_id, genre``: each distinct genre token of a movie once."""
    return explode_genres(catalog).select("movie_id", "genre").distinct()


def genre_counts(catalog: DataFrame) -> DataFrame:
    """``genre, num_movies, rank``: catalog movies per genre token over the whole catalog."""
    counts = movie_genres(catalog).groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"))
    return global_rank(counts, [F.desc("num_movies"), F.asc("genre")])


def frequent_genres(catalog: DataFrame, more_than: int = 50) -> DataFrame:
    """Genres listed by more than ``more_than`` catalog movies."""
    counts = movie_genres(catalog).groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"))
    return counts.filter(F.col("num_movies") > F.lit(more_than))


def filter_by_genre(items: DataFrame, genre: str, match: str = "token") -> DataFrame:
    """Movies in ``genre``: ``token`` matches a whole '|' token exactly, ``substring`` anywhere
    in the genres text (case-sensitive), ``regex`` treats ``genre`` as a pattern."""
    genres = F.col("genres")
    if match == "token":
        cond = F.array_contains(split_genres(genres), F.lit(genre))
    elif match == "substring":
        cond = genres.contains(F.lit(genre))
    elif match == "regex":
        cond = genres.rlike(genre)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return items.filter(genres.isNotNull() & cond)


def top_movie_per_genre(popular: DataFrame) -> DataFrame:
    """``genre, movie_id, title, avg_rating, num_ratings``: the most-rated popular movie of each
    genre token, then the higher mean, then the lower id."""
    per_genre = popular.select("movie_id", "title", "avg_rating", "num_ratings",
                               F.explode(F.array_distinct(split_genres("genres"))).alias("genre"))
    order = Window.partitionBy("genre").orderBy(F.desc("num_ratings"), F.desc("avg_rating"),
                                                F.asc("movie_id"))
    return (per_genre.withColumn("rn", F.row_number().over(order)).filter("rn = 1")
                     .select("genre", "movie_id", "title", "avg_rating", "num_ratings"))


def parse_title_year(catalog: DataFrame) -> DataFrame:
    """``movie_id, clean_title, year``."""
    return catalog.select("movie_id", clean_title("title").alias("clean_title"),
                          title_year("title").alias("year"))


def genre_rating_stats(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: rated movies, current ratings, distinct raters and mean rating.

    Ratings are summed per movie before meeting the genre list, so the heavy join carries one
    row per movie; distinct raters come from one set of genres per user, as a table of
    all (genre, user) pairs would fill a task's memory."""
    genres = movie_genres(catalog)
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("rating").alias("s"))
    volume = per_movie.join(genres, "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("num_movies"),
        F.sum("n").alias("num_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"))
    listed = genres.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))
    raters = (current.select("user_id", "movie_id").join(listed, "movie_id")
                     .groupBy("user_id").agg(F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genres"))
                     .select(F.explode("genres").alias("genre"))
                     .groupBy("genre").agg(F.count(F.lit(1)).alias("num_users")))
    return volume.join(raters, "genre").select("genre", "num_movies", "num_ratings",
                                               "num_users", "avg_rating")


def release_year_stats(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per release year: catalog movies, rated movies, current ratings and their mean."""
    years = catalog.select("movie_id", title_year("title").alias("year")).filter("year IS NOT NULL")
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("rating").alias("s"))
    joined = years.join(per_movie, "movie_id", "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("num_movies"),
        F.count("n").alias("num_rated_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def user_genre_affinity(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (user, genre): ratings, mean, and deviation from the user's overall mean."""
    user_mean = current.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    per_genre = (current.select("user_id", "movie_id", "rating")
                        .join(movie_genres(catalog), "movie_id")
                        .groupBy("user_id", "genre")
                        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")))
    return (per_genre.join(user_mean, "user_id")
                     .select("user_id", "genre", "num_ratings", "avg_rating",
                             (F.col("avg_rating") - F.col("user_mean")).alias("deviation")))


def user_rating_stats(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user: current ratings, mean, first and last rating time, uncatalogued count."""
    flagged = current.join(catalog.select("movie_id", F.lit(True).alias("in_catalog")),
                           "movie_id", "left")
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.count(F.when(F.col("in_catalog").isNull(), F.lit(1))).alias("num_uncatalogued"),
    )


def top_movies_per_year(current_epoch: DataFrame, catalog: DataFrame, min_ratings: int = 50,
                        top_n: int = 10) -> DataFrame:
    """The ``top_n`` most-rated catalog movies of each UTC calendar year of rating."""
    per_year = (current_epoch.filter(F.col("rated_epoch").isNotNull())
                .select("movie_id", "rating", F.year(epoch_day("rated_epoch")).alias("year"))
                .groupBy("year", "movie_id")
                .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
                .filter(F.col("num_ratings") >= F.lit(min_ratings)))
    joined = per_year.join(catalog.select("movie_id", "title"), "movie_id")
    order = Window.partitionBy("year").orderBy(F.desc("num_ratings"), F.desc("avg_rating"),
                                               F.asc("movie_id"))
    return (joined.withColumn("rank", F.row_number().over(order))
                  .filter(F.col("rank") <= F.lit(top_n))
                  .select(F.col("year").cast("int"), "rank", "movie_id", "title", "num_ratings",
                          "avg_rating"))
