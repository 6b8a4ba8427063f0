"""Ingestion jobs: load raw tables with declared schemas, quarantine bad rows, write clean tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import config
from reelrank.functions.text import split_genres, title_year
from reelrank.operators import current as cur
from reelrank.operators import links as lk
from reelrank.operators import tags as tg
from reelrank.plans.common import CURRENT_CTE
from reelrank.sources import csv, sinks, tables

# Rows that arrived before 2025-01-01 00:00 UTC (epoch seconds) form the initial table.
UPSERT_CUTOFF_EPOCH = 1735689600
DEFAULT_TAG = "Slow  Burn "


def load_csv_exports(spark: SparkSession, ratings_path: str, catalog_path: str, data_dir: str,
                     arrived_at: datetime) -> None:
    """Turn the site's CSV exports into the ``movie_ratings`` and ``movie_catalog`` tables of the new
    data folder ``data_dir``, which every job on ratings and movies can then read.

    ``arrived_at`` becomes the arrival time of all ratings.  Tables that exist already are not
    replaced: Spark raises an error instead.
    """
    ratings = csv.read_ratings_csv(spark, ratings_path).withColumn("ingested_at", F.lit(arrived_at))
    ratings.write.parquet(f"{data_dir}/movie_ratings.parquet")
    csv.read_catalog_csv(spark, catalog_path).write.parquet(f"{data_dir}/movie_catalog.parquet")


def load_csv_files(spark: SparkSession, ratings_path: str, catalog_path: str, data_dir: str) -> DataFrame:
    """Load the ratings and catalog CSV files into tables of the new folder ``data_dir``, and return what arrived per movie:
    its catalog row, if any, and the number, mean and latest time of its ratings rows, invalid ones included."""
    load_csv_exports(spark, ratings_path, catalog_path, data_dir, datetime.now(timezone.utc))
    counts = tables.read_ratings_log(spark, data_dir).groupBy("movie_id").agg(
        F.count("*").alias("num_rows"), F.avg("rating").alias("avg_rating"), F.max("rated_epoch").alias("last_epoch"))
    catalog = tables.read_catalog(spark, data_dir).withColumn("in_catalog", F.lit(True))
    return catalog.join(counts, "movie_id", "full").select(
        "movie_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "title", "genres", "imdb_link", "imdb_score",
        "poster", F.coalesce("num_rows", F.lit(0)).alias("num_rows"), "avg_rating", "last_epoch")


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ratings log, quarantine invalid ratings with their reason, and write the
    current-ratings table (one row per user and movie).  A rerun rewrites the same table."""
    log = tables.read_ratings_log(spark, data_dir)
    sinks.write_table(cur.quarantine(log), config.output_dir(spark, data_dir, "ratings_quarantine"))
    return sinks.write_table(cur.current_ratings(log), config.output_dir(spark, data_dir, "current_ratings"))


INGEST_RATINGS_SQL = f"""
WITH {CURRENT_CTE}
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM current_ratings
"""


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """``movie_id, title, genre_list, year, imdb_link, imdb_score, poster``; titles kept as is."""
    return catalog.select(
        "movie_id", "title",
        F.when(F.col("genres").isNull(), F.array().cast("array<string>"))
         .otherwise(split_genres("genres")).alias("genre_list"),
        title_year("title").alias("year"),
        "imdb_link", "imdb_score", "poster")


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog by column name, split genres into lists, parse the release year, and
    write the clean catalog; rows without a title are quarantined."""
    catalog = tables.read_catalog(spark, data_dir)
    blank = F.col("title").isNull() | (F.regexp_replace(F.col("title"), r"(?U)\s", "") == "")
    sinks.write_table(catalog.filter(blank).withColumn("reason", F.lit("missing_title")),
                      config.output_dir(spark, data_dir, "catalog_quarantine"))
    return sinks.write_table(clean_catalog(catalog.filter(~blank)),
                             config.output_dir(spark, data_dir, "catalog"))


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load external ids, quarantine malformed ones, restore zero padding, build and check URLs,
    and write the links table."""
    raw = tables.read_links(spark, data_dir)
    sinks.write_table(lk.quarantine_links(raw), config.output_dir(spark, data_dir, "links_quarantine"))
    out = lk.clean_links(raw, tables.read_catalog(spark, data_dir))
    return sinks.write_table(out, config.output_dir(spark, data_dir, "links"))


INGEST_LINKS_SQL = """
SELECT l.movie_id,
       CASE WHEN length(l.imdb_id) >= 7 THEN l.imdb_id ELSE lpad(l.imdb_id, 7, '0') END AS imdb_id,
       concat('https://films.example.org/title/tt',
              CASE WHEN length(l.imdb_id) >= 7 THEN l.imdb_id ELSE lpad(l.imdb_id, 7, '0') END, '/') AS imdb_url,
       l.tmdb_id,
       CASE WHEN c.movie_id IS NULL THEN NULL
            ELSE coalesce(c.imdb_link = concat('https://films.example.org/title/tt',
                 CASE WHEN length(l.imdb_id) >= 7 THEN l.imdb_id ELSE lpad(l.imdb_id, 7, '0') END, '/'), false)
       END AS matches_catalog
FROM movie_links l LEFT JOIN movie_catalog c USING (movie_id)
WHERE regexp_full_match(l.imdb_id, '[0-9]+')
"""


def ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user tags, normalise their text, drop repeats, quarantine empty tags, and write the
    tag table."""
    raw = tables.read_tags(spark, data_dir)
    sinks.write_table(tg.quarantine_tags(raw), config.output_dir(spark, data_dir, "tags_quarantine"))
    return sinks.write_table(tg.clean_tags(raw), config.output_dir(spark, data_dir, "tags"))


# Tag normal form in DuckDB: white-space runs to one space, trimmed, lower-cased.
TAG_NORM_SQL = r"""lower(regexp_replace(regexp_replace(tag, '[\t\n\x0B\f\r\pZ\x{85}]+', ' ', 'g'), '^ | $', '', 'g'))"""

TAG_USES_CTE = f"""
normed AS (SELECT user_id, movie_id, tag, tagged_epoch, {TAG_NORM_SQL} AS tag_norm FROM movie_tags),
uses AS (SELECT DISTINCT user_id, movie_id, tag_norm FROM normed WHERE tag_norm <> '')"""

INGEST_TAGS_SQL = f"""
WITH {TAG_USES_CTE}
SELECT user_id, movie_id, tag_norm, arg_min(tag, (tagged_epoch, tag)) AS tag,
       to_timestamp(min(tagged_epoch)) AS tagged_at
FROM normed WHERE tag_norm <> '' GROUP BY user_id, movie_id, tag_norm
"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each normalised tag is used, by how many users, on how many movies."""
    return tg.tag_counts(tables.read_tags(spark, data_dir))


TAG_COUNTS_SQL = f"""
WITH {TAG_USES_CTE}
SELECT tag_norm, count(*) AS num_uses, count(DISTINCT user_id) AS num_users, count(DISTINCT movie_id) AS num_movies,
       CAST(row_number() OVER (ORDER BY count(*) DESC, tag_norm COLLATE "binary") AS INTEGER) AS rank
FROM uses GROUP BY tag_norm
"""


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tags applied to each movie by the most users."""
    return tg.top_tags_per_movie(tables.read_tags(spark, data_dir))


TOP_TAGS_PER_MOVIE_SQL = f"""
WITH {TAG_USES_CTE},
mt AS (SELECT movie_id, tag_norm, count(*) AS num_users FROM uses GROUP BY 1, 2)
SELECT movie_id, rank, tag_norm, num_users FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY num_users DESC, tag_norm COLLATE "binary")
                   AS INTEGER) AS rank FROM mt) WHERE rank <= 3
"""


def movies_by_tag(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Catalog movies carrying a tag, ordered by how many users applied it."""
    return tg.movies_by_tag(tables.read_tags(spark, data_dir), tables.read_catalog(spark, data_dir), tag)


MOVIES_BY_TAG_SQL = f"""
WITH {TAG_USES_CTE},
mt AS (SELECT movie_id, count(*) AS num_users FROM uses WHERE tag_norm = 'slow burn' GROUP BY movie_id)
SELECT movie_id, title, num_users,
       CAST(row_number() OVER (ORDER BY num_users DESC, movie_id) AS INTEGER) AS rank
FROM mt JOIN movie_catalog USING (movie_id)
"""


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-ratings table from rows that arrived before 2025, then merge all later
    rows into it as one batch, twice; the final table equals a full ingest.

    A batch is stored beside the table, at the cost of its own rows only; the merged table is written once."""
    log = tables.read_ratings_log(spark, data_dir)
    cutoff_micros = F.lit(UPSERT_CUTOFF_EPOCH * 1_000_000)
    early = log.filter(F.unix_micros("ingested_at") < cutoff_micros)
    late = log.filter(F.unix_micros("ingested_at") >= cutoff_micros)
    base = config.output_dir(spark, data_dir, "upsert_ratings")
    stored = sinks.write_table(cur.current_ratings(early), f"{base}/table")
    for batch in (1, 2):
        stored = stored.unionByName(sinks.write_table(cur.current_ratings(late), f"{base}/batch-{batch}"))
    return sinks.write_table(cur.merge_current(stored), f"{base}/merged")
