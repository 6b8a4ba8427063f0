"""Similarity, neighbour and recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import config
from reelrank.operators import catalog as cat
from reelrank.operators import evaluation as ev
from reelrank.operators import recommend as rec
from reelrank.operators import rater_sets, sampling, similarity
from reelrank.operators.neighbours import nearest_users
from reelrank.operators.ranking import top_k_per_group
from reelrank.plans.common import CURRENT_CTE, current_ratings
from reelrank.plans.pages import PROFILES_CTE, load_profiles
from reelrank.sources import sinks, tables

NEIGHBOURS = 30
RECOMMENDATIONS = 20
NEAR = 0.8

REC_COLUMNS = ["profile_id", "rank", "movie_id", "title", "genres", "imdb_link", "imdb_score",
               "score", "support"]


def _profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_profiles(spark, data_dir).select("profile_id", "movie_id", "rating")


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(spark, data_dir).select("user_id", "movie_id", "rating")


def user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between every profile and every user who rated one of its movies."""
    return similarity.profile_user_cosine(_profile_vectors(spark, data_dir), _triples(spark, data_dir))


USER_COSINE_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE},
pn AS (SELECT profile_id, sum(rating * rating) AS s2 FROM profiles GROUP BY profile_id),
un AS (SELECT user_id, sum(rating * rating) AS s2 FROM current_ratings GROUP BY user_id),
pairs AS (SELECT p.profile_id, r.user_id, sum(p.rating * r.rating) AS sxy, count(*) AS overlap
          FROM profiles p JOIN current_ratings r USING (movie_id) GROUP BY 1, 2)
SELECT profile_id, user_id, overlap, sxy / sqrt(pn.s2 * un.s2) AS similarity
FROM pairs JOIN pn USING (profile_id) JOIN un USING (user_id)
"""


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled Pearson between every profile and every user who rated one of its movies."""
    return similarity.profile_user_pearson(_profile_vectors(spark, data_dir), _triples(spark, data_dir))


def pearson_sql(ratings: str) -> str:
    return f"""
pm AS (SELECT profile_id, sum(rating) AS s1, sum(rating * rating) AS s2 FROM profiles GROUP BY profile_id),
um AS (SELECT user_id, sum(rating) AS s1, sum(rating * rating) AS s2 FROM {ratings} GROUP BY user_id),
plen AS (SELECT profile_id, (SELECT count(DISTINCT movie_id) FROM {ratings})
                 + count(DISTINCT movie_id) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM {ratings})) AS n
         FROM profiles GROUP BY profile_id),
pairs AS (SELECT p.profile_id, r.user_id, sum(p.rating * r.rating) AS sxy, count(*) AS overlap
          FROM profiles p JOIN {ratings} r USING (movie_id) GROUP BY 1, 2),
pearson AS (
    SELECT profile_id, user_id, overlap,
           CASE WHEN (n * pm.s2 - pm.s1 * pm.s1) * (n * um.s2 - um.s1 * um.s1) > 0 THEN
                (n * sxy - pm.s1 * um.s1) / sqrt((n * pm.s2 - pm.s1 * pm.s1) * (n * um.s2 - um.s1 * um.s1))
           END AS similarity
    FROM pairs JOIN pm USING (profile_id) JOIN um USING (user_id) JOIN plen USING (profile_id))"""


USER_PEARSON_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE}, {pearson_sql("current_ratings")}
SELECT * FROM pearson
"""


def item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled Pearson between every pair of movies with a common rater."""
    return similarity.item_pearson(_triples(spark, data_dir))


ITEM_MOMENTS_CTE = """
mm AS (SELECT movie_id, sum(rating) AS s1, sum(rating * rating) AS s2 FROM current_ratings GROUP BY movie_id),
ipairs AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS co_raters,
                  sum(a.rating * b.rating) AS sxy
           FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
           GROUP BY 1, 2)"""

ITEM_PEARSON_SQL = f"""
WITH {CURRENT_CTE}, {ITEM_MOMENTS_CTE},
nu AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS n FROM current_ratings)
SELECT movie_a, movie_b, co_raters,
       CASE WHEN (n * a.s2 - a.s1 * a.s1) * (n * b.s2 - b.s1 * b.s1) > 0 THEN
            (n * sxy - a.s1 * b.s1) / sqrt((n * a.s2 - a.s1 * a.s1) * (n * b.s2 - b.s1 * b.s1)) END AS similarity
FROM ipairs JOIN mm a ON a.movie_id = movie_a JOIN mm b ON b.movie_id = movie_b, nu
"""


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between every pair of movies with a common rater."""
    return similarity.item_cosine(_triples(spark, data_dir))


ITEM_COSINE_SQL = f"""
WITH {CURRENT_CTE}, {ITEM_MOMENTS_CTE}
SELECT movie_a, movie_b, co_raters, sxy / sqrt(a.s2 * b.s2) AS similarity
FROM ipairs JOIN mm a ON a.movie_id = movie_a JOIN mm b ON b.movie_id = movie_b
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie offered on the rating page, the 30 movies most correlated with it.

    Only the offered movies are joined against the ratings, not every pair of movies."""
    targets = tables.read_rating_answers(spark, data_dir).select("movie_id").distinct()
    sims = similarity.item_pearson(_triples(spark, data_dir), left_items=targets, ordered=False)
    ranked = top_k_per_group(sims.filter(F.col("similarity").isNotNull()), ["movie_a"],
                             [F.desc("similarity"), F.asc("movie_b")], NEIGHBOURS)
    return ranked.select(F.col("movie_a").alias("target_id"), "rank", F.col("movie_b").alias("movie_id"),
                         "similarity", "co_raters")


SIMILAR_MOVIES_SQL = f"""
WITH {CURRENT_CTE},
mm AS (SELECT movie_id, sum(rating) AS s1, sum(rating * rating) AS s2 FROM current_ratings GROUP BY movie_id),
nu AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS n FROM current_ratings),
targets AS (SELECT DISTINCT movie_id FROM rating_answers),
pairs AS (SELECT a.movie_id AS target_id, b.movie_id AS movie_id, count(*) AS co_raters,
                 sum(a.rating * b.rating) AS sxy
          FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          WHERE a.movie_id IN (SELECT movie_id FROM targets) GROUP BY 1, 2),
sims AS (SELECT target_id, pairs.movie_id, co_raters,
                CASE WHEN (n * a.s2 - a.s1 * a.s1) * (n * b.s2 - b.s1 * b.s1) > 0 THEN
                     (n * sxy - a.s1 * b.s1) / sqrt((n * a.s2 - a.s1 * a.s1) * (n * b.s2 - b.s1 * b.s1)) END AS similarity
         FROM pairs JOIN mm a ON a.movie_id = target_id JOIN mm b ON b.movie_id = pairs.movie_id, nu)
SELECT target_id, rank, movie_id, similarity, co_raters FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY target_id ORDER BY similarity DESC, movie_id) AS INTEGER) AS rank
    FROM sims WHERE similarity IS NOT NULL) WHERE rank <= 30
"""


def also_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each popular movie, the ten movies most often rated by the same users."""
    current = _triples(spark, data_dir)
    popular = cat.popular_set(current, tables.read_catalog(spark, data_dir)).select("movie_id", "num_ratings")
    pairs = similarity.item_pair_products(current, left_items=popular, ordered=False)
    ranked = top_k_per_group(pairs, ["movie_a"], [F.desc("co_raters"), F.asc("movie_b")], 10)
    return (ranked.join(popular.withColumnRenamed("movie_id", "movie_a"), "movie_a")
                  .select(F.col("movie_a").alias("movie_id"), "rank", F.col("movie_b").alias("other_id"),
                          "co_raters", (F.col("co_raters") / F.col("num_ratings")).alias("share")))


ALSO_RATED_SQL = f"""
WITH {CURRENT_CTE},
popular AS (SELECT movie_id, count(*) AS num_ratings FROM current_ratings
            WHERE movie_id IN (SELECT movie_id FROM movie_catalog) GROUP BY movie_id HAVING count(*) >= 50),
pairs AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS co_raters
          FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          WHERE a.movie_id IN (SELECT movie_id FROM popular) GROUP BY 1, 2)
SELECT movie_id, rank, other_id, co_raters, co_raters / num_ratings AS share FROM (
    SELECT p.*, CAST(row_number() OVER (PARTITION BY p.movie_id ORDER BY co_raters DESC, other_id) AS INTEGER) AS rank
    FROM pairs p) JOIN popular USING (movie_id) WHERE rank <= 10
"""


def _user_neighbours(ratings: DataFrame, least: float | None = None) -> DataFrame:
    """``qid, rank, uid, similarity, overlap``: every user's 30 most similar other users."""
    return nearest_users(ratings.withColumnRenamed("user_id", "qid"), ratings.withColumnRenamed("user_id", "uid"),
                         NEIGHBOURS, exclude_self=True, least=least)


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile, the 30 users most cosine-similar to it, over all users."""
    return _profile_neighbours(_profile_vectors(spark, data_dir), _triples(spark, data_dir))


TOP_NEIGHBOURS_CTE = f"""{CURRENT_CTE}, {PROFILES_CTE},
pn AS (SELECT profile_id, sum(rating * rating) AS s2 FROM profiles GROUP BY profile_id),
un AS (SELECT user_id, sum(rating * rating) AS s2 FROM current_ratings GROUP BY user_id),
pairs AS (SELECT p.profile_id, r.user_id, sum(p.rating * r.rating) AS sxy
          FROM profiles p JOIN current_ratings r USING (movie_id) GROUP BY 1, 2),
neighbours AS (
    SELECT * FROM (
        SELECT profile_id, user_id, sxy / sqrt(pn.s2 * un.s2) AS similarity,
               CAST(row_number() OVER (PARTITION BY profile_id ORDER BY sxy / sqrt(pn.s2 * un.s2) DESC, user_id)
                    AS INTEGER) AS rank
        FROM pairs JOIN pn USING (profile_id) JOIN un USING (user_id)) WHERE rank <= 30)"""

TOP_NEIGHBOURS_SQL = f"""
WITH {TOP_NEIGHBOURS_CTE}
SELECT profile_id, rank, user_id, similarity FROM neighbours
"""


def neighbour_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile, every movie its 30 nearest users rated, with their mean rating."""
    ratings = _triples(spark, data_dir)
    return rec.neighbour_scores(top_neighbours(spark, data_dir), ratings, "profile_id")


NEIGHBOUR_MOVIE_SCORES_SQL = f"""
WITH {TOP_NEIGHBOURS_CTE}
SELECT profile_id, movie_id, avg(rating) AS score, count(*) AS support
FROM neighbours JOIN current_ratings USING (user_id) GROUP BY 1, 2
"""


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the 30 other users with the most similar ratings by cosine."""
    ratings = _triples(spark, data_dir)
    nb = _user_neighbours(ratings)
    return nb.select(F.col("qid").alias("user_id"), "rank", F.col("uid").alias("neighbour_id"),
                     "similarity", "overlap")


def near_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, up to 30 users with a similarity of at least 0.8.

    Raters of a movie are put into buckets by how much of their vector lies in it and in more popular movies, and a user looks
    only into buckets that can hold a near user.  No bucket is cut, so none of the nearest is missed."""
    return _user_neighbours(_triples(spark, data_dir), least=NEAR).select(
        F.col("qid").alias("user_id"), "rank", F.col("uid").alias("neighbour_id"), "similarity")


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rated movie, up to ten groups of movies that mostly the same users rated, found by MinHash signatures."""
    return rater_sets.similar_by_raters(_triples(spark, data_dir))


def _user_neighbours_sql(ratings: str) -> str:
    return f"""
un AS (SELECT user_id, sum(rating * rating) AS s2 FROM {ratings} GROUP BY user_id),
upairs AS (SELECT a.user_id, b.user_id AS neighbour_id, sum(a.rating * b.rating) AS sxy, count(*) AS overlap
           FROM {ratings} a JOIN {ratings} b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
           GROUP BY 1, 2),
user_nb AS (
    SELECT * FROM (
        SELECT p.user_id, neighbour_id, sxy / sqrt(x.s2 * y.s2) AS similarity, overlap,
               CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY sxy / sqrt(x.s2 * y.s2) DESC, neighbour_id)
                    AS INTEGER) AS rank
        FROM upairs p JOIN un x ON x.user_id = p.user_id JOIN un y ON y.user_id = p.neighbour_id)
    WHERE rank <= 30)"""


USER_NEIGHBOURS_SQL = f"""
WITH {CURRENT_CTE}, {_user_neighbours_sql("current_ratings")}
SELECT user_id, rank, neighbour_id, similarity, overlap FROM user_nb
"""


NEAR_USERS_SQL = f"""
WITH {CURRENT_CTE}, {_user_neighbours_sql("current_ratings")}
SELECT user_id, rank, neighbour_id, similarity FROM user_nb WHERE similarity >= {NEAR}
"""


def all_user_recommendations(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Up to 20 movies per user from the 30 nearest users, leaving out movies the user rated;
    uncatalogued movies are dropped after ranking."""
    nb = _user_neighbours(ratings)
    neighbours = nb.select(F.col("qid").alias("owner"), F.col("uid").alias("user_id"))
    scores = rec.neighbour_scores(neighbours, ratings, "owner")
    own = ratings.select(F.col("user_id").alias("owner"), "movie_id")
    scores = rec.exclude_rated(scores, own, "owner")
    ranked = rec.rank_and_lookup(scores, catalog, "owner", RECOMMENDATIONS, with_details=False)
    return ranked.withColumnRenamed("owner", "user_id")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly batch: up to 20 recommendations for every user; writes the recommendations table."""
    out = all_user_recommendations(_triples(spark, data_dir), tables.read_catalog(spark, data_dir))
    return sinks.write_table(out.select("user_id", "rank", "movie_id", "score", "support"),
                             config.output_dir(spark, data_dir, "user_recommendations"))


def _all_user_recs_sql(ratings: str) -> str:
    return f"""{_user_neighbours_sql(ratings)},
nscores AS (SELECT n.user_id, r.movie_id, avg(r.rating) AS score, count(*) AS support
            FROM user_nb n JOIN {ratings} r ON r.user_id = n.neighbour_id
            WHERE NOT EXISTS (SELECT 1 FROM {ratings} o WHERE o.user_id = n.user_id AND o.movie_id = r.movie_id)
            GROUP BY 1, 2),
all_recs AS (
    SELECT user_id, rank, movie_id, score, support FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank
        FROM nscores) WHERE rank <= 20 AND movie_id IN (SELECT movie_id FROM movie_catalog))"""


RECOMMEND_ALL_USERS_SQL = f"""
WITH {CURRENT_CTE}, {_all_user_recs_sql("current_ratings")}
SELECT * FROM all_recs
"""


def _profile_neighbours(profiles: DataFrame, ratings: DataFrame, pearson: bool = False) -> DataFrame:
    """``profile_id, rank, user_id, similarity``: the 30 users of ``ratings`` most similar to each profile."""
    lengths = similarity.profile_vector_length(profiles, ratings).withColumnRenamed("profile_id", "qid") if pearson else None
    found = nearest_users(profiles.withColumnRenamed("profile_id", "qid"), ratings.withColumnRenamed("user_id", "uid"),
                          NEIGHBOURS, lengths=lengths)
    return found.select(F.col("qid").alias("profile_id"), "rank", F.col("uid").alias("user_id"), "similarity")


def _recommend(neighbours: DataFrame, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    scores = rec.neighbour_scores(neighbours, ratings, "profile_id")
    return rec.rank_and_lookup(scores, catalog, "profile_id", RECOMMENDATIONS).select(*REC_COLUMNS)


def cosine_recommender(current: DataFrame, catalog: DataFrame):
    """A function from profile vectors to their cosine recommendations over an exact 10% sample of the users of ``current``."""
    sample_ratings = current.join(sampling.sample_users_exact(current, 0.1), "user_id", "left_semi")

    def recommend(profiles: DataFrame) -> DataFrame:
        return _recommend(_profile_neighbours(profiles, sample_ratings), sample_ratings, catalog)

    return recommend


def cosine_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    recommend = cosine_recommender(_triples(spark, data_dir), tables.read_catalog(spark, data_dir))
    return recommend(_profile_vectors(spark, data_dir))


def recommend_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 movies per profile from its 30 most cosine-similar users in an exact 10% user
    sample; writes the recommendations table."""
    return sinks.write_table(cosine_recommendations(spark, data_dir),
                             config.output_dir(spark, data_dir, "recommendations_cosine"))


def pearson_recommender(current: DataFrame, catalog: DataFrame):
    """A function from profile vectors to their Pearson recommendations over a 40% hashed
    sample of ``current``; the sample is fixed, so profiles never affect each other.

    The sample's ratings are saved, as every call of the function reads them several times."""
    config.ensure_checkpoint_dir(current.sparkSession)
    sample = sampling.sample_users_bernoulli(current, 0.4)
    sample_ratings = current.join(sample, "user_id", "left_semi").checkpoint()

    def recommend(profiles: DataFrame) -> DataFrame:
        return _recommend(_profile_neighbours(profiles, sample_ratings, pearson=True), sample_ratings, catalog)

    return recommend


def pearson_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    recommend = pearson_recommender(_triples(spark, data_dir), tables.read_catalog(spark, data_dir))
    return recommend(_profile_vectors(spark, data_dir))


def recommend_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 movies per profile from its 30 highest zero-filled Pearson users in a 40% hashed
    user sample; writes the recommendations table."""
    return sinks.write_table(pearson_recommendations(spark, data_dir),
                             config.output_dir(spark, data_dir, "recommendations_pearson"))


def supported_recommender(current: DataFrame, catalog: DataFrame):
    """A function from profile vectors to recommendations that at least two of the 30 most correlated users rated, over all
    users, without the movies of the profile itself."""

    def recommend(profiles: DataFrame) -> DataFrame:
        scores = rec.neighbour_scores(_profile_neighbours(profiles, current, pearson=True), current, "profile_id")
        scores = rec.exclude_rated(scores, profiles, "profile_id")
        return rec.rank_and_lookup(scores, catalog, "profile_id", RECOMMENDATIONS, min_support=2).select(*REC_COLUMNS)

    return recommend


def recommend_pearson_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 new movies per profile that two or more of its 30 most correlated users rated; a single enthusiastic vote can't
    top the list.  Writes the recommendations table."""
    recommend = supported_recommender(_triples(spark, data_dir), tables.read_catalog(spark, data_dir))
    return sinks.write_table(recommend(_profile_vectors(spark, data_dir)),
                             config.output_dir(spark, data_dir, "recommendations_supported"))


def recommend_rowwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-by-row recommender, kept for parity checks: neighbours are the 30 lowest
    sampled user ids for every profile."""
    profiles = _profile_vectors(spark, data_dir)
    current = _triples(spark, data_dir)
    sample = sampling.sample_users_exact(current, 0.1)
    sample_ratings = current.join(sample, "user_id", "left_semi")
    return rec.rowwise_recommendations(profiles, sample_ratings, tables.read_catalog(spark, data_dir))


def recs_sql(sims: str, ratings: str, candidates: str = "") -> str:
    return f"""
nb AS (SELECT * FROM (SELECT profile_id, user_id,
              row_number() OVER (PARTITION BY profile_id ORDER BY similarity DESC, user_id) AS k
              FROM {sims} WHERE similarity IS NOT NULL) WHERE k <= 30),
sc AS (SELECT profile_id, movie_id, avg(rating) AS score, count(*) AS support
       FROM nb JOIN {ratings} USING (user_id) {candidates} GROUP BY 1, 2 {"HAVING count(*) >= 2" if candidates else ""}),
ranked AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, movie_id)
                                  AS INTEGER) AS rank FROM sc) WHERE rank <= 20)
SELECT profile_id, rank, movie_id, title, genres, imdb_link, imdb_score, score, support
FROM ranked JOIN movie_catalog USING (movie_id)"""


SAMPLE_EXACT_CTE = """
users AS (SELECT user_id, md5(concat('42:', user_id)) AS h FROM current_ratings GROUP BY user_id),
sample AS (SELECT user_id FROM users ORDER BY h, user_id
           LIMIT (SELECT CAST(round_even(count(*) * 0.1, 0) AS BIGINT) FROM users)),
sample_ratings AS (SELECT * FROM current_ratings WHERE user_id IN (SELECT user_id FROM sample))"""


def cosine_sql(ratings: str) -> str:
    return f"""
pn AS (SELECT profile_id, sum(rating * rating) AS s2 FROM profiles GROUP BY profile_id),
un AS (SELECT user_id, sum(rating * rating) AS s2 FROM {ratings} GROUP BY user_id),
sims AS (SELECT p.profile_id, r.user_id, sum(p.rating * r.rating) / sqrt(any_value(pn.s2) * any_value(un.s2)) AS similarity
         FROM profiles p JOIN {ratings} r USING (movie_id) JOIN pn ON pn.profile_id = p.profile_id
              JOIN un ON un.user_id = r.user_id GROUP BY 1, 2)"""


RECOMMEND_COSINE_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE}, {SAMPLE_EXACT_CTE},
{cosine_sql("sample_ratings")},
{recs_sql("sims", "sample_ratings")}
"""

RECOMMEND_PEARSON_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE},
sample_ratings AS (SELECT * FROM current_ratings
                   WHERE CAST(concat('0x', substr(md5(concat('42:', user_id)), 1, 8)) AS BIGINT) < 0.4 * 4294967296),
{pearson_sql("sample_ratings")},
{recs_sql("pearson", "sample_ratings")}
"""

NOT_IN_PROFILE_SQL = "WHERE (profile_id, movie_id) NOT IN (SELECT (profile_id, movie_id) FROM profiles)"

RECOMMEND_PEARSON_MIN_SUPPORT_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE}, {pearson_sql("current_ratings")},
{recs_sql("pearson", "current_ratings", NOT_IN_PROFILE_SQL)}
"""

RECOMMEND_ROWWISE_SQL = f"""
WITH {CURRENT_CTE}, {PROFILES_CTE}, {SAMPLE_EXACT_CTE},
lowest AS (SELECT DISTINCT user_id FROM sample_ratings ORDER BY user_id LIMIT 30),
sc AS (SELECT movie_id, avg(rating) AS score, count(*) AS support
       FROM lowest JOIN sample_ratings USING (user_id) GROUP BY movie_id),
ranked AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank
                          FROM sc) WHERE rank <= 20)
SELECT p.profile_id, rank, movie_id, title, genres, imdb_link, imdb_score, score, support
FROM (SELECT DISTINCT profile_id FROM profiles) p, ranked JOIN movie_catalog USING (movie_id)
"""


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile's Pearson recommendations as a CSV folder with a header and as
    Parquet, replacing earlier runs; return the rows read back from the CSV."""
    from reelrank import schemas

    recs = pearson_recommendations(spark, data_dir).select(*REC_COLUMNS)
    base = config.output_dir(spark, data_dir, "recommendations_export")
    stored = sinks.write_table(recs, base + "/parquet")
    sinks.write_csv(stored, base + "/csv")
    return sinks.read_csv(spark, base + "/csv", schemas.RECOMMENDATIONS)


def precision_at_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of each user's 20 neighbour-based recommendations, made from training ratings,
    among that user's highly rated test movies."""
    split = ev.holdout_split(current_ratings(spark, data_dir))
    train = split.filter(F.col("split") == "train").select("user_id", "movie_id", "rating")
    test = split.filter(F.col("split") == "test").select("user_id", "movie_id", "rating")
    recs = all_user_recommendations(train, tables.read_catalog(spark, data_dir))
    return ev.precision_at_k(recs, test, RECOMMENDATIONS)


PRECISION_AT_20_SQL = f"""
WITH {CURRENT_CTE},
split_ratings AS (
    SELECT user_id, movie_id, rating,
           CASE WHEN CAST(concat('0x', substr(md5(concat('42:', user_id, ':', movie_id)), 1, 8)) AS BIGINT)
                     < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
    FROM current_ratings),
train AS (SELECT user_id, movie_id, rating FROM split_ratings WHERE split = 'train'),
{_all_user_recs_sql("train")},
relevant AS (SELECT user_id, movie_id FROM split_ratings WHERE split = 'test' AND rating >= 4.0),
rel AS (SELECT user_id, count(*) AS num_relevant FROM relevant GROUP BY user_id),
nrec AS (SELECT user_id, count(*) AS num_recommended FROM all_recs GROUP BY user_id),
hits AS (SELECT user_id, count(*) AS hits FROM all_recs JOIN relevant USING (user_id, movie_id) GROUP BY user_id)
SELECT user_id, num_relevant, coalesce(num_recommended, 0) AS num_recommended, coalesce(hits, 0) AS hits,
       coalesce(hits, 0) / 20.0 AS precision, coalesce(hits, 0) / num_relevant AS recall
FROM rel LEFT JOIN nrec USING (user_id) LEFT JOIN hits USING (user_id)
"""
