"""Declared schemas of the rating-site tables.  Readers bind columns by name against these,
so a file with extra columns or another column order still loads, and nothing is inferred."""

from pyspark.sql import types as T

RATINGS_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_epoch", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CATALOG = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("imdb_link", T.StringType()),
    T.StructField("imdb_score", T.DoubleType()),
    T.StructField("poster", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_epoch", T.LongType()),
])

SLATE_REQUESTS = T.StructType([
    T.StructField("slate_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("refresh_no", T.IntegerType()),
])

SLATE_OFFERS = T.StructType([
    T.StructField("slate_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("movie_id", T.LongType()),
])

RATING_ANSWERS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

TABLES = {
    "movie_ratings": RATINGS_LOG,
    "movie_catalog": CATALOG,
    "movie_links": LINKS,
    "movie_tags": TAGS,
    "slate_requests": SLATE_REQUESTS,
    "slate_offers": SLATE_OFFERS,
    "rating_answers": RATING_ANSWERS,
}

# Current ratings: one row per (user_id, movie_id), the newest valid rating.
CURRENT_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Profiles made from rating-page answers.
PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("imdb_link", T.StringType()),
    T.StructField("imdb_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("support", T.LongType()),
])
