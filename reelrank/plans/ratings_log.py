"""Jobs over the ratings log: quality checks, descriptive statistics, splits and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import config
from reelrank.operators import current as cur
from reelrank.operators import evaluation as ev
from reelrank.operators import approx, matrix, quality
from reelrank.plans.common import CURRENT_CTE, HALF_STARS_SQL, current_ratings, current_with_epoch
from reelrank.sources import sinks, tables


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current ratings spread over the ten half-star values."""
    return quality.rating_distribution(spark, current_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH {CURRENT_CTE},
scale AS (SELECT unnest([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS rating),
counts AS (SELECT rating, count(*) AS n FROM current_ratings GROUP BY rating)
SELECT s.rating, coalesce(c.n, 0) AS num_ratings,
       coalesce(c.n, 0) / (SELECT count(*) FROM current_ratings) AS share
FROM scale s LEFT JOIN counts c USING (rating)
"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, active users and first-time raters per calendar month of rating."""
    return quality.monthly_activity(current_with_epoch(spark, data_dir))


MONTHLY_ACTIVITY_SQL = f"""
WITH {CURRENT_CTE},
timed AS (SELECT user_id, rating,
                 CAST(date_trunc('month', to_timestamp(rated_epoch) AT TIME ZONE 'UTC') AS DATE) AS month
          FROM current_ratings WHERE rated_epoch IS NOT NULL),
firsts AS (SELECT month, count(*) AS new_users FROM
           (SELECT user_id, min(month) AS month FROM timed GROUP BY user_id) GROUP BY month)
SELECT t.month, count(*) AS num_ratings, count(DISTINCT user_id) AS active_users,
       coalesce(any_value(f.new_users), 0) AS new_users, avg(rating) AS avg_rating
FROM timed t LEFT JOIN firsts f USING (month) GROUP BY t.month
"""


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the ratings log."""
    return quality.rating_quality_report(tables.read_ratings_log(spark, data_dir),
                                         tables.read_catalog(spark, data_dir))


RATING_QUALITY_REPORT_SQL = f"""
WITH {CURRENT_CTE}
SELECT 'null_rating' AS issue, (SELECT count(*) FROM movie_ratings WHERE rating IS NULL) AS num_rows
UNION ALL SELECT 'off_scale', (SELECT count(*) FROM movie_ratings
                               WHERE rating IS NOT NULL AND rating NOT IN {HALF_STARS_SQL})
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM movie_ratings)
                               - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings))
UNION ALL SELECT 'superseded', (SELECT count(*) FROM (SELECT DISTINCT * FROM valid_rows))
                             - (SELECT count(*) FROM current_ratings)
UNION ALL SELECT 'uncatalogued', (SELECT count(*) FROM current_ratings
                                  WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog))
UNION ALL SELECT 'late', (SELECT count(*) FROM current_ratings
                          WHERE epoch_us(ingested_at) - rated_epoch * 1000000 > 86400000000)
"""


def orphan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids rated in the log but missing from the catalog, with their volume."""
    return quality.orphan_movies(tables.read_ratings_log(spark, data_dir), tables.read_catalog(spark, data_dir))


ORPHAN_MOVIES_SQL = """
SELECT movie_id, count(*) AS num_rows, count(DISTINCT user_id) AS num_users,
       min(ingested_at) AS first_ingested_at
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog)
GROUP BY movie_id
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of catalog movies sharing a title once case and spacing are ignored."""
    return quality.duplicate_titles(tables.read_catalog(spark, data_dir))


# White space as the Unicode White_Space property, in DuckDB's regular-expression syntax.
WS_SQL = r"[\t\n\x0B\f\r\pZ\x{85}]"

DUPLICATE_TITLES_SQL = f"""
WITH normed AS (
    SELECT movie_id, lower(regexp_replace(regexp_replace(title, '{WS_SQL}+', ' ', 'g'),
                                          '^ | $', '', 'g')) AS title_norm
    FROM movie_catalog)
SELECT title_norm, count(*) AS num_movies, list(movie_id ORDER BY movie_id) AS movie_ids
FROM normed GROUP BY title_norm HAVING count(*) >= 2
"""


def catalog_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog defect, one row per movie and kind of problem."""
    return quality.catalog_issues(tables.read_catalog(spark, data_dir))


CATALOG_ISSUES_SQL = f"""
WITH t AS (SELECT *, regexp_replace(title, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS trimmed FROM movie_catalog)
SELECT movie_id, 'untidy_title' AS issue FROM t
WHERE regexp_matches(title, '^{WS_SQL}|{WS_SQL}$|{WS_SQL}{WS_SQL}')
UNION ALL SELECT movie_id, 'missing_year' FROM t WHERE NOT regexp_matches(trimmed, '\\(\\d{{4}}\\)$')
UNION ALL SELECT movie_id, 'null_genres' FROM t WHERE genres IS NULL
UNION ALL SELECT DISTINCT movie_id, 'irregular_genre' FROM
    (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM t WHERE genres IS NOT NULL)
    WHERE g NOT IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary',
                    'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
                    'Thriller', 'War', 'Western', '(no genres listed)')
UNION ALL SELECT movie_id, 'missing_link' FROM t WHERE imdb_link IS NULL
UNION ALL SELECT movie_id, 'missing_poster' FROM t WHERE poster IS NULL
UNION ALL SELECT movie_id, 'missing_score' FROM t WHERE imdb_score IS NULL
"""


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who changed their rating of a movie: how often, from what, to what."""
    return cur.rating_revisions(tables.read_ratings_log(spark, data_dir))


RATING_REVISIONS_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM movie_ratings WHERE rating IN {HALF_STARS_SQL}),
ordered AS (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY user_id, movie_id) AS n
            FROM versions
            WINDOW w AS (PARTITION BY user_id, movie_id
                         ORDER BY rated_epoch ASC NULLS FIRST, ingested_at, rating))
SELECT f.user_id, f.movie_id, f.n AS num_versions, f.rating AS first_rating, l.rating AS last_rating,
       l.rating - f.rating AS change, to_timestamp(f.rated_epoch) AS first_rated_at,
       to_timestamp(l.rated_epoch) AS last_rated_at
FROM ordered f JOIN ordered l ON f.user_id = l.user_id AND f.movie_id = l.movie_id
WHERE f.pos = 1 AND l.pos = l.n AND f.n >= 2
"""


def movie_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median rating and population spread of each rated movie."""
    return quality.movie_rating_median(current_ratings(spark, data_dir))


MOVIE_RATING_MEDIAN_SQL = f"""
WITH {CURRENT_CTE}
SELECT movie_id, count(*) AS num_ratings, quantile_disc(rating, 0.5) AS median_rating,
       stddev_pop(rating) AS stddev_rating
FROM current_ratings GROUP BY movie_id
"""


def approx_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each movie's current ratings, from a quantile summary."""
    return quality.approx_median_rating(current_ratings(spark, data_dir))


def arrival_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of arrival: rows, rows without a rating time, late rows and longest delay."""
    return quality.arrival_lag_stats(tables.read_ratings_log(spark, data_dir))


ARRIVAL_LAG_STATS_SQL = """
SELECT CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS num_rows, count(*) FILTER (WHERE rated_epoch IS NULL) AS num_no_time,
       count(*) FILTER (WHERE epoch_us(ingested_at) - rated_epoch * 1000000 > 86400000000) AS num_late,
       CAST(floor(max(epoch_us(ingested_at) - rated_epoch * 1000000) / 86400000000) AS BIGINT) AS max_lag_days
FROM movie_ratings GROUP BY 1
"""


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id of the ratings log, with its rows and valid rows."""
    return quality.distinct_users(tables.read_ratings_log(spark, data_dir))


DISTINCT_USERS_SQL = f"""
SELECT user_id, count(*) AS num_rows, count(*) FILTER (WHERE rating IN {HALF_STARS_SQL}) AS num_valid
FROM movie_ratings GROUP BY user_id
"""


def next_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first user id above every existing one."""
    return quality.next_user_id(tables.read_ratings_log(spark, data_dir))


NEXT_USER_ID_SQL = "SELECT max(user_id) + 1 AS next_user_id FROM movie_ratings"


def impute_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows with missing ratings filled by the mean valid rating, flagged."""
    return quality.impute_mean_rating(tables.read_ratings_log(spark, data_dir))


IMPUTE_MEAN_RATING_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM movie_ratings),
fill AS (SELECT avg(rating) AS m FROM rows WHERE rating IN {HALF_STARS_SQL})
SELECT user_id, movie_id, coalesce(rating, (SELECT m FROM fill)) AS rating, rated_epoch, ingested_at,
       rating IS NULL AS imputed
FROM rows
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 80/20 split of current ratings into train and test."""
    return ev.holdout_split(current_ratings(spark, data_dir))


HOLDOUT_CTE = f"""{CURRENT_CTE},
split_ratings AS (
    SELECT user_id, movie_id, rating,
           CASE WHEN CAST(concat('0x', substr(md5(concat('42:', user_id, ':', movie_id)), 1, 8)) AS BIGINT)
                     < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
    FROM current_ratings)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {HOLDOUT_CTE}
SELECT * FROM split_ratings
"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the movie-mean predictor on the test split: the bar for learned models."""
    return ev.baseline_rmse(ev.holdout_split(current_ratings(spark, data_dir)))


BASELINE_RMSE_SQL = f"""
WITH {HOLDOUT_CTE},
train AS (SELECT * FROM split_ratings WHERE split = 'train'),
means AS (SELECT movie_id, avg(rating) AS m FROM train GROUP BY movie_id),
pred AS (SELECT t.rating, coalesce(m.m, (SELECT avg(rating) FROM train)) AS p
         FROM split_ratings t LEFT JOIN means m USING (movie_id) WHERE t.split = 'test')
SELECT count(*) AS num_test, sqrt(avg((p - rating) * (p - rating))) AS rmse, avg(abs(p - rating)) AS mae
FROM pred
"""


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings packed into one sparse vector with its length and norm."""
    return matrix.user_vectors(current_ratings(spark, data_dir))


USER_VECTORS_SQL = f"""
WITH {CURRENT_CTE}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, list(rating ORDER BY movie_id) AS ratings,
       count(*) AS num_ratings, sqrt(sum(rating * rating)) AS norm
FROM current_ratings GROUP BY user_id
"""


def rating_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings as a sparse vector over a shared numbering of all rated movies.

    The numbering and the vectors, in the form that learning algorithms take, are written as tables."""
    current = current_ratings(spark, data_dir)
    numbers = sinks.write_table(matrix.number_movies(current), config.output_dir(spark, data_dir, "movie_numbers"))
    vectors = matrix.feature_vectors(current, numbers)
    stored = matrix.as_ml_vectors(vectors, config.output_dir(spark, data_dir, "rating_vectors"))
    unpacked = F.unwrap_udt("features")
    return stored.select("user_id", *[unpacked[c].alias(c) for c in ("size", "indices", "values")])


RATING_FEATURE_VECTORS_SQL = f"""
WITH {CURRENT_CTE},
numbers AS (SELECT movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS number
            FROM (SELECT DISTINCT movie_id FROM current_ratings))
SELECT user_id, (SELECT CAST(count(*) AS INTEGER) FROM numbers) AS size,
       list(number ORDER BY number) AS indices, list(rating ORDER BY number) AS "values"
FROM current_ratings JOIN numbers USING (movie_id) GROUP BY user_id
"""


def pivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-by-movie rating matrix: one row per user, whose vector has a place for every rated movie.

    Unrated places are zero and take no room, so there is no limit on the number of movies."""
    current = current_ratings(spark, data_dir)
    vectors = matrix.feature_vectors(current, matrix.number_movies(current))
    return matrix.as_ml_vectors(vectors, config.output_dir(spark, data_dir, "rating_matrix"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, an estimate of its distinct users from a HyperLogLog sketch."""
    return approx.approx_distinct_raters(tables.read_ratings_log(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated movies of the log with estimated counts, from a frequency summary."""
    return approx.approx_top_movies(tables.read_ratings_log(spark, data_dir))
