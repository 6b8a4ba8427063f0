"""External movie ids: validation, zero padding and URL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# URL prefix of a movie's external page; the padded id and a trailing slash follow.
EXTERNAL_URL_PREFIX = "https://films.example.org/title/tt"
EXTERNAL_ID_WIDTH = 7
# Unlike $, \z doesn't match before a final line break.
DIGITS_ONLY = r"^[0-9]+\z"


def quarantine_links(links: DataFrame) -> DataFrame:
    """Link rows whose external id is empty or holds anything but ASCII digits."""
    bad = F.col("imdb_id").isNull() | ~F.col("imdb_id").rlike(DIGITS_ONLY)
    return links.filter(bad).withColumn("reason", F.lit("malformed_imdb_id"))


def external_ids(links: DataFrame) -> DataFrame:
    """``movie_id, imdb_id, tmdb_id, imdb_url`` for well-formed ids, their lost leading zeros restored."""
    padded = F.when(F.length("imdb_id") >= EXTERNAL_ID_WIDTH, F.col("imdb_id")).otherwise(
        F.lpad("imdb_id", EXTERNAL_ID_WIDTH, "0"))
    return (links.filter(F.col("imdb_id").rlike(DIGITS_ONLY)).select("movie_id", padded.alias("imdb_id"), "tmdb_id")
                 .withColumn("imdb_url", F.concat(F.lit(EXTERNAL_URL_PREFIX), F.col("imdb_id"), F.lit("/"))))


def complete_catalog(movies: DataFrame, links: DataFrame, metadata: DataFrame) -> DataFrame:
    """The catalog of ``movies`` (``movie_id, title, genres``) with the external page, score and poster of each.

    ``metadata`` (``imdb_link, imdb_score, poster``, one row per link) knows no movie ids, so it is matched through the URL built
    from ``links``.  Every movie stays; ``has_metadata`` tells whether a metadata row was found."""
    urls = external_ids(links).select("movie_id", F.col("imdb_url").alias("imdb_link"))
    found = metadata.select("imdb_link", "imdb_score", "poster", F.lit(True).alias("has_metadata"))
    return (movies.join(urls, "movie_id", "left").join(found, "imdb_link", "left")
                  .select("movie_id", "title", "genres", "imdb_link", "imdb_score", "poster",
                          F.coalesce("has_metadata", F.lit(False)).alias("has_metadata")))


def clean_links(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """``movie_id, imdb_id, imdb_url, tmdb_id, matches_catalog`` for well-formed ids.

    ``matches_catalog`` is null for a movie missing from the catalog, else whether the
    catalog link equals the built URL (false when the catalog link is null)."""
    cat = catalog.select("movie_id", F.lit(True).alias("_in_catalog"), F.col("imdb_link").alias("_link"))
    return (external_ids(links).join(cat, "movie_id", "left")
                 .select("movie_id", "imdb_id", "imdb_url", "tmdb_id",
                         F.when(F.col("_in_catalog").isNull(), F.lit(None).cast("boolean"))
                          .otherwise(F.coalesce(F.col("_link") == F.col("imdb_url"), F.lit(False)))
                          .alias("matches_catalog")))
