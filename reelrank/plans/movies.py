"""Movie, genre and catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import config
from reelrank.operators import catalog as cat
from reelrank.operators import history
from reelrank.plans.common import CURRENT_CTE, HALF_STARS_SQL, current_ratings, current_with_epoch
from reelrank.sources import sinks, tables

DEFAULT_GENRE = "Comedy"


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies with at least 50 current ratings, with mean and count, ranked by count,
    then mean, then id.  Writes the popular-movies table and returns it."""
    result = cat.popular_movies(current_ratings(spark, data_dir), tables.read_catalog(spark, data_dir))
    result = result.select("movie_id", "title", "genres", "imdb_link", "imdb_score", "poster",
                           "avg_rating", "num_ratings", "rank")
    return sinks.write_table(result, config.output_dir(spark, data_dir, "popular_movies"))


POPULAR_MOVIES_SQL = f"""
WITH {CURRENT_CTE},
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
          FROM current_ratings GROUP BY movie_id HAVING count(*) >= 50)
SELECT c.movie_id, c.title, c.genres, c.imdb_link, c.imdb_score, c.poster,
       s.avg_rating, s.num_ratings,
       CAST(row_number() OVER (ORDER BY s.num_ratings DESC, s.avg_rating DESC, c.movie_id) AS INTEGER) AS rank
FROM movie_catalog c JOIN stats s USING (movie_id)
"""


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popular movies as they stood at the end of each month, with their rank in the list before."""
    return history.popularity_history(tables.read_ratings_log(spark, data_dir), tables.read_catalog(spark, data_dir))


POPULARITY_HISTORY_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM movie_ratings),
known AS (
    SELECT month, movie_id, rating FROM months JOIN movie_ratings ON ingested_at < month + INTERVAL 1 MONTH
    WHERE rating IN {HALF_STARS_SQL}
    QUALIFY row_number() OVER (PARTITION BY month, user_id, movie_id
                               ORDER BY rated_epoch DESC NULLS LAST, ingested_at DESC, rating DESC) = 1),
stats AS (SELECT month, movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
          FROM known SEMI JOIN movie_catalog USING (movie_id) GROUP BY ALL HAVING count(*) >= 50),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY num_ratings DESC, avg_rating DESC, movie_id) AS INTEGER) AS rank
           FROM stats),
numbered AS (SELECT month, row_number() OVER (ORDER BY month) AS number FROM months)
SELECT r.month, r.movie_id, r.rank, p.rank AS previous_rank, r.num_ratings, r.avg_rating
FROM ranked r JOIN numbered n USING (month) LEFT JOIN numbered b ON b.number = n.number - 1
LEFT JOIN ranked p ON p.month = b.month AND p.movie_id = r.movie_id
"""


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, lowest and highest current rating of every rated movie."""
    return cat.movie_stats(current_ratings(spark, data_dir))


MOVIE_STATS_SQL = f"""
WITH {CURRENT_CTE}
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM current_ratings GROUP BY movie_id
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per genre token, ranked by count then name."""
    return cat.genre_counts(tables.read_catalog(spark, data_dir)).select("genre", "num_movies", "rank")


GENRE_TOKENS_CTE = """
genre_tokens AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM movie_catalog WHERE genres IS NOT NULL
)"""

GENRE_COUNTS_SQL = f"""
WITH {GENRE_TOKENS_CTE},
counts AS (SELECT genre, count(*) AS num_movies FROM genre_tokens GROUP BY genre)
SELECT genre, num_movies,
       CAST(row_number() OVER (ORDER BY num_movies DESC, genre COLLATE "binary") AS INTEGER) AS rank
FROM counts
"""


def frequent_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres listed by more than 50 catalog movies: the pool rating slates draw from."""
    return cat.frequent_genres(tables.read_catalog(spark, data_dir))


FREQUENT_GENRES_SQL = f"""
WITH {GENRE_TOKENS_CTE}
SELECT genre, count(*) AS num_movies FROM genre_tokens GROUP BY genre HAVING count(*) > 50
"""


def filter_by_genre(spark: SparkSession, data_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """Catalog movies listing ``genre`` as one of their '|' tokens, exactly."""
    items = tables.read_catalog(spark, data_dir).select("movie_id", "title", "genres")
    return cat.filter_by_genre(items, genre, "token")


FILTER_BY_GENRE_SQL = f"""
SELECT movie_id, title, genres FROM movie_catalog
WHERE genres IS NOT NULL AND list_contains(string_split(genres, '|'), '{DEFAULT_GENRE}')
"""


def filter_by_genre_substring(spark: SparkSession, data_dir: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """Catalog movies whose genres text contains ``genre`` anywhere (case-sensitive)."""
    items = tables.read_catalog(spark, data_dir).select("movie_id", "title", "genres")
    return cat.filter_by_genre(items, genre, "substring")


FILTER_BY_GENRE_SUBSTRING_SQL = f"""
SELECT movie_id, title, genres FROM movie_catalog
WHERE genres IS NOT NULL AND strpos(genres, '{DEFAULT_GENRE}') > 0
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog movie and genre token, with the token's position from 1."""
    return cat.explode_genres(tables.read_catalog(spark, data_dir))


EXPLODE_GENRES_SQL = """
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM movie_catalog WHERE genres IS NOT NULL
"""


def top_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most popular movie of each genre among movies with at least 50 current ratings."""
    popular = cat.popular_set(current_ratings(spark, data_dir), tables.read_catalog(spark, data_dir))
    return cat.top_movie_per_genre(popular)


TOP_MOVIE_PER_GENRE_SQL = f"""
WITH {CURRENT_CTE},
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
          FROM current_ratings GROUP BY movie_id HAVING count(*) >= 50),
popular AS (SELECT c.movie_id, c.title, c.genres, s.avg_rating, s.num_ratings
            FROM movie_catalog c JOIN stats s USING (movie_id)),
per_genre AS (SELECT DISTINCT movie_id, title, avg_rating, num_ratings,
                     unnest(string_split(genres, '|')) AS genre
              FROM popular WHERE genres IS NOT NULL)
SELECT genre, movie_id, title, avg_rating, num_ratings FROM (
    SELECT *, row_number() OVER (PARTITION BY genre
                                 ORDER BY num_ratings DESC, avg_rating DESC, movie_id) AS rn
    FROM per_genre) WHERE rn = 1
"""


def parse_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog title split into a clean title and its release year."""
    return cat.parse_title_year(tables.read_catalog(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, distinct raters and mean rating per genre, over catalogued movies."""
    return cat.genre_rating_stats(current_ratings(spark, data_dir), tables.read_catalog(spark, data_dir))


GENRE_RATING_STATS_SQL = f"""
WITH {CURRENT_CTE}, {GENRE_TOKENS_CTE}
SELECT genre, count(DISTINCT r.movie_id) AS num_movies, count(*) AS num_ratings,
       count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating
FROM current_ratings r JOIN genre_tokens g USING (movie_id)
GROUP BY genre
"""


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size, rated movies, rating volume and mean rating per release year."""
    return cat.release_year_stats(current_ratings(spark, data_dir), tables.read_catalog(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: ratings, mean, and departure from the user's overall mean."""
    return cat.user_genre_affinity(current_ratings(spark, data_dir), tables.read_catalog(spark, data_dir))


USER_GENRE_AFFINITY_SQL = f"""
WITH {CURRENT_CTE}, {GENRE_TOKENS_CTE},
user_mean AS (SELECT user_id, avg(rating) AS m FROM current_ratings GROUP BY user_id)
SELECT r.user_id, g.genre, count(*) AS num_ratings, avg(r.rating) AS avg_rating,
       avg(r.rating) - any_value(u.m) AS deviation
FROM current_ratings r JOIN genre_tokens g USING (movie_id) JOIN user_mean u USING (user_id)
GROUP BY r.user_id, g.genre
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: current ratings, mean, first and last rating time, uncatalogued ratings."""
    return cat.user_rating_stats(current_ratings(spark, data_dir),
                                 tables.read_catalog(spark, data_dir))


USER_RATING_STATS_SQL = f"""
WITH {CURRENT_CTE}
SELECT user_id, count(*) AS num_ratings, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog)) AS num_uncatalogued
FROM current_ratings GROUP BY user_id
"""


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated catalog movies of each year of rating, among those with 50 or more."""
    return cat.top_movies_per_year(current_with_epoch(spark, data_dir), tables.read_catalog(spark, data_dir))


TOP_MOVIES_PER_YEAR_SQL = f"""
WITH {CURRENT_CTE},
per_year AS (
    SELECT CAST(year(to_timestamp(rated_epoch) AT TIME ZONE 'UTC') AS INTEGER) AS year, movie_id,
           count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM current_ratings WHERE rated_epoch IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 50)
SELECT year, rank, movie_id, title, num_ratings, avg_rating FROM (
    SELECT p.*, c.title, CAST(row_number() OVER (PARTITION BY year
           ORDER BY num_ratings DESC, avg_rating DESC, movie_id) AS INTEGER) AS rank
    FROM per_year p JOIN movie_catalog c USING (movie_id)) WHERE rank <= 10
"""



PARSE_TITLE_YEAR_SQL = r"""
WITH t AS (SELECT movie_id, regexp_replace(title, '^[\t\n\x0B\f\r\pZ\x{85}]+|[\t\n\x0B\f\r\pZ\x{85}]+$', '', 'g') AS t
           FROM movie_catalog),
y AS (SELECT movie_id, t,
             CASE WHEN regexp_matches(t, '\(\d{4}\)$') THEN CAST(regexp_extract(t, '\((\d{4})\)$', 1) AS INTEGER) END AS year
      FROM t)
SELECT movie_id,
       regexp_replace(regexp_replace(CASE WHEN year IS NULL THEN t ELSE regexp_replace(t, '\(\d{4}\)$', '') END,
                                     '[\t\n\x0B\f\r\pZ\x{85}]+', ' ', 'g'), '^ | $', '', 'g') AS clean_title,
       year
FROM y
"""

RELEASE_YEAR_STATS_SQL = r"""
WITH """ + CURRENT_CTE + r""",
t AS (SELECT movie_id, regexp_replace(title, '^[\t\n\x0B\f\r\pZ\x{85}]+|[\t\n\x0B\f\r\pZ\x{85}]+$', '', 'g') AS t
      FROM movie_catalog),
years AS (SELECT movie_id, CAST(regexp_extract(t, '\((\d{4})\)$', 1) AS INTEGER) AS year
          FROM t WHERE regexp_matches(t, '\(\d{4}\)$')),
per_movie AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM current_ratings GROUP BY movie_id)
SELECT year, count(*) AS num_movies, count(n) AS num_rated_movies, coalesce(sum(n), 0) AS num_ratings,
       sum(s) / sum(n) AS avg_rating
FROM years LEFT JOIN per_movie USING (movie_id) GROUP BY year
"""
