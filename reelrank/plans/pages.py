"""Rating-page jobs: answers, profiles, samples and slates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import config
from reelrank.operators import catalog as cat
from reelrank.operators import profiles as prof
from reelrank.operators import sampling, slates
from reelrank.plans.common import CURRENT_CTE, current_ratings
from reelrank.sources import sinks, tables

LABEL_VALUE_SQL = """CASE lower(trim(label))
        WHEN 'never saw it' THEN 0 WHEN 'bad' THEN 1 WHEN 'meh' THEN 2
        WHEN 'average' THEN 3 WHEN 'good' THEN 4 WHEN 'masterpiece' THEN 5 END"""

LATEST_ANSWERS_CTE = f"""
latest_answers AS (
    SELECT session_id, movie_id, label, {LABEL_VALUE_SQL} AS value, seq, answered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id, movie_id ORDER BY seq DESC) AS rn
          FROM rating_answers) WHERE rn = 1
)"""

PROFILES_CTE = f"""{LATEST_ANSWERS_CTE},
profiles AS (
    SELECT session_id AS profile_id, (SELECT max(user_id) FROM movie_ratings) + session_id AS user_id,
           movie_id, CAST(value AS DOUBLE) AS rating, seq, answered_at
    FROM latest_answers WHERE value >= 1
)"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer's label turned into its rating value; unreadable labels give null."""
    return prof.encode_labels(tables.read_rating_answers(spark, data_dir))


ENCODE_LABELS_SQL = f"""
SELECT DISTINCT session_id, seq, movie_id, label, CAST({LABEL_VALUE_SQL} AS INTEGER) AS value
FROM rating_answers
"""


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with the answer time kept, for the jobs that build on them."""
    return prof.build_profiles(tables.read_rating_answers(spark, data_dir),
                               tables.read_ratings_log(spark, data_dir))


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's latest answers as rating rows of a fresh user id; writes the profiles."""
    out = load_profiles(spark, data_dir).select("profile_id", "user_id", "movie_id", "rating", "seq")
    return sinks.write_table(out, config.output_dir(spark, data_dir, "profiles"))


BUILD_PROFILES_SQL = f"""
WITH {PROFILES_CTE}
SELECT profile_id, user_id, movie_id, rating, seq FROM profiles
"""


def save_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings store with the submitted profiles added as ratings of new users.

    The store is first written from the current ratings; profile rows are then appended, only
    for keys not yet in the store, so saving the same answers again adds nothing."""
    path = config.output_dir(spark, data_dir, "ratings_store")
    base = current_ratings(spark, data_dir).withColumn("is_profile", F.lit(False))
    store = sinks.write_table(base, path)
    return append_profiles(store, prof.profiles_as_ratings(load_profiles(spark, data_dir)), path)


def append_profiles(store: DataFrame, profile_rows: DataFrame, path: str) -> DataFrame:
    """Append profile rating rows whose (user_id, movie_id) the store lacks; return the store."""
    fresh = profile_rows.join(store.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    fresh.select(*store.columns).write.mode("append").parquet(path)
    return store.sparkSession.read.schema(store.schema).parquet(path)


SAVE_PROFILES_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE}
SELECT user_id, movie_id, rating, rated_at, ingested_at, false AS is_profile FROM current_ratings
UNION ALL
SELECT user_id, movie_id, rating, answered_at, answered_at, true FROM profiles
"""


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating-page session: slates, answered, rated, not seen and unreadable movies."""
    return prof.profile_summary(tables.read_rating_answers(spark, data_dir),
                                tables.read_slate_requests(spark, data_dir))


PROFILE_SUMMARY_SQL = f"""
WITH {LATEST_ANSWERS_CTE},
a AS (SELECT session_id, count(*) AS num_answered, count(*) FILTER (WHERE value >= 1) AS num_rated,
             count(*) FILTER (WHERE value = 0) AS num_unseen,
             count(*) FILTER (WHERE value IS NULL) AS num_unreadable,
             avg(value) FILTER (WHERE value >= 1) AS mean_rating
      FROM latest_answers GROUP BY session_id),
s AS (SELECT session_id, count(*) AS num_slates FROM slate_requests GROUP BY session_id)
SELECT coalesce(s.session_id, a.session_id) AS session_id, coalesce(num_slates, 0) AS num_slates,
       coalesce(num_answered, 0) AS num_answered, coalesce(num_rated, 0) AS num_rated,
       coalesce(num_unseen, 0) AS num_unseen, coalesce(num_unreadable, 0) AS num_unreadable,
       mean_rating, coalesce(num_rated, 0) > 0 AS has_profile
FROM s FULL OUTER JOIN a ON s.session_id = a.session_id
"""


def answer_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answered movie: how many sessions had seen it and how they rated it."""
    return prof.answer_label_rates(tables.read_rating_answers(spark, data_dir))


ANSWER_LABEL_RATES_SQL = f"""
WITH {LATEST_ANSWERS_CTE}
SELECT movie_id, count(*) AS num_sessions, count(*) FILTER (WHERE value = 0) AS num_unseen,
       count(*) FILTER (WHERE value >= 1) AS num_rated, count(*) FILTER (WHERE value IS NULL) AS num_unreadable,
       count(*) FILTER (WHERE value = 0) / count(*) AS unseen_share,
       avg(value) FILTER (WHERE value >= 1) AS mean_value
FROM latest_answers GROUP BY movie_id
"""


def sample_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 10% of the users with current ratings, by hash order."""
    return sampling.sample_users_exact(current_ratings(spark, data_dir), 0.1)


USERS_CTE = f"""{CURRENT_CTE},
users AS (SELECT user_id, count(*) AS num_ratings, md5(concat('42:', user_id)) AS h
          FROM current_ratings GROUP BY user_id)"""

SAMPLE_USERS_EXACT_SQL = f"""
WITH {USERS_CTE}
SELECT user_id FROM users ORDER BY h, user_id
LIMIT (SELECT CAST(round_even(count(*) * 0.1, 0) AS BIGINT) FROM users)
"""


def sample_users_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user kept with probability 0.4, decided by a hash."""
    return sampling.sample_users_bernoulli(current_ratings(spark, data_dir), 0.4)


SAMPLE_USERS_BERNOULLI_SQL = f"""
WITH {USERS_CTE}
SELECT user_id, num_ratings FROM users
WHERE CAST(concat('0x', substr(h, 1, 8)) AS BIGINT) < 0.4 * 4294967296
"""


def popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.popular_set(current_ratings(spark, data_dir), tables.read_catalog(spark, data_dir))


def sample_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each slate request, up to three distinct frequent genres drawn by hash."""
    return sampling.sample_genres(tables.read_slate_requests(spark, data_dir).select("slate_id"),
                                  cat.frequent_genres(tables.read_catalog(spark, data_dir)))


SAMPLED_GENRES_CTE = """
genre_tokens AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
                 FROM movie_catalog WHERE genres IS NOT NULL),
frequent AS (SELECT genre FROM genre_tokens GROUP BY genre HAVING count(*) > 50),
sampled_genres AS (
    SELECT slate_id, CAST(pos AS INTEGER) AS position, genre FROM (
        SELECT s.slate_id, f.genre, row_number() OVER (PARTITION BY s.slate_id
               ORDER BY md5(concat('42:', s.slate_id, ':', f.genre)), f.genre COLLATE "binary") AS pos
        FROM slate_requests s CROSS JOIN frequent f) WHERE pos <= 3)"""

SAMPLE_GENRES_SQL = f"""
WITH {SAMPLED_GENRES_CTE}
SELECT * FROM sampled_genres
"""


def random_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each slate's drawn genres, a uniform pick by hash of one popular movie in it."""
    return slates.random_movie_per_genre(sample_genres(spark, data_dir), popular(spark, data_dir))


POPULAR_CTE = f"""{CURRENT_CTE},
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
          FROM current_ratings GROUP BY movie_id HAVING count(*) >= 50),
popular AS (SELECT c.movie_id, c.title, c.genres, s.avg_rating, s.num_ratings
            FROM movie_catalog c JOIN stats s USING (movie_id))"""

RANDOM_MOVIE_PER_GENRE_SQL = f"""
WITH {POPULAR_CTE}, {SAMPLED_GENRES_CTE},
cands AS (SELECT g.slate_id, g.position, g.genre, p.movie_id,
                 md5(concat('42:', g.slate_id, ':', g.genre, ':', p.movie_id)) AS h
          FROM sampled_genres g JOIN popular p ON list_contains(string_split(p.genres, '|'), g.genre))
SELECT slate_id, position, genre, movie_id FROM (
    SELECT *, row_number() OVER (PARTITION BY slate_id, position ORDER BY h, movie_id) AS rn FROM cands)
WHERE rn = 1
"""


def diverse_slate_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three popular movies per slate from distinct frequent genres, drawn by hash,
    never repeating a title within a slate."""
    return slates.diverse_slate_random(tables.read_slate_requests(spark, data_dir).select("slate_id"),
                                       cat.frequent_genres(tables.read_catalog(spark, data_dir)),
                                       popular(spark, data_dir))


def diverse_slate_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most popular movie of each of three genres drawn by hash from all catalog genres."""
    catalog = tables.read_catalog(spark, data_dir)
    return slates.diverse_slate_top(tables.read_slate_requests(spark, data_dir).select("slate_id"),
                                    catalog, popular(spark, data_dir))


def diverse_slate_top_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`diverse_slate_top`, never repeating a title within a slate."""
    return slates.diverse_slate_top(tables.read_slate_requests(spark, data_dir).select("slate_id"),
                                    tables.read_catalog(spark, data_dir), popular(spark, data_dir), distinct=True)


DIVERSE_SLATE_TOP_CTE = f"""{POPULAR_CTE},
all_genres AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre
               FROM movie_catalog WHERE genres IS NOT NULL),
drawn AS (
    SELECT slate_id, CAST(pos AS INTEGER) AS position, genre FROM (
        SELECT s.slate_id, g.genre, row_number() OVER (PARTITION BY s.slate_id
               ORDER BY md5(concat('42:', s.slate_id, ':', g.genre)), g.genre COLLATE "binary") AS pos
        FROM slate_requests s CROSS JOIN all_genres g) WHERE pos <= 3),
tops AS (
    SELECT genre, movie_id, title, avg_rating, num_ratings FROM (
        SELECT g.genre, p.*, row_number() OVER (PARTITION BY g.genre
               ORDER BY p.num_ratings DESC, p.avg_rating DESC, p.movie_id) AS rn
        FROM all_genres g JOIN popular p ON strpos(p.genres, g.genre) > 0) WHERE rn = 1),
slate_top AS (
    SELECT d.slate_id, d.position, d.genre, t.movie_id, t.title, t.avg_rating, t.num_ratings
    FROM drawn d JOIN tops t USING (genre))"""

DIVERSE_SLATE_TOP_SQL = f"""
WITH {DIVERSE_SLATE_TOP_CTE}
SELECT * FROM slate_top
"""


def slate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display card of each offered slate movie."""
    catalog = tables.read_catalog(spark, data_dir)
    slate = slates.diverse_slate_top(tables.read_slate_requests(spark, data_dir).select("slate_id"),
                                     catalog, popular(spark, data_dir))
    return slates.slate_cards(slate, catalog)


SLATE_CARDS_SQL = f"""
WITH {DIVERSE_SLATE_TOP_CTE}
SELECT s.slate_id, s.position, s.movie_id, c.title, c.imdb_link,
       coalesce(c.poster, 'default_image.jpeg') AS poster_url,
       concat('How do you rate ', c.title, '?') AS question
FROM slate_top s JOIN movie_catalog c USING (movie_id)
"""


def genre_slate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent genre, how often slates offered it and how often its movie was rated rather than not seen."""
    return slates.genre_coverage(tables.read_slate_offers(spark, data_dir), tables.read_slate_requests(spark, data_dir),
                                 prof.latest_answers(tables.read_rating_answers(spark, data_dir)),
                                 cat.frequent_genres(tables.read_catalog(spark, data_dir)))


GENRE_SLATE_COVERAGE_SQL = f"""
WITH {SAMPLED_GENRES_CTE}, {LATEST_ANSWERS_CTE},
outcomes AS (SELECT o.genre, a.value FROM slate_offers o LEFT JOIN slate_requests s USING (slate_id)
             LEFT JOIN latest_answers a ON a.session_id = s.session_id AND a.movie_id = o.movie_id),
counts AS (SELECT f.genre, count(o.genre) AS num_offers, count(*) FILTER (value >= 1) AS num_rated,
                  count(*) FILTER (value = 0) AS num_unseen
           FROM frequent f LEFT JOIN outcomes o ON o.genre = f.genre GROUP BY f.genre)
SELECT *, num_offers - num_rated - num_unseen AS num_unanswered,
       CASE WHEN num_rated + num_unseen > 0 THEN num_rated / (num_rated + num_unseen) END AS rated_share
FROM counts
"""
