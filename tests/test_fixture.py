"""Operators on a small hand-made table, with values worked out by hand, and the exact
neighbour search against brute force on random ratings."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import catalog as cat
from reelrank.operators import profiles as prof

# Item 5 repeats a title, item 6 is unrated, item 7 is rated but missing from the catalog.
ITEMS = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (1999)", "Action"),
    (3, 'Gamma "Live", Again (2001)', "Comedy|Drama"),
    (4, "Déjà (1995)", "Drama"),
    (5, "Alpha (1995)", "Action|Sci-Fi"),
    (6, "Zeta (2010)", "(no genres listed)"),
]
RATINGS = [
    (1, 1, 5.0), (1, 2, 4.0), (1, 3, 1.0),
    (2, 1, 4.0), (2, 2, 5.0), (2, 4, 2.5), (2, 5, 4.5),
    (3, 3, 5.0), (3, 4, 4.0), (3, 7, 5.0),
    (4, 1, 1.0), (4, 3, 4.5), (4, 5, 0.5),
]
# Made-up answers of one rating-page session: item 1 answered twice, item 3 not seen.
ANSWERS = [(1, 1, "Bad", 1), (1, 2, "Good", 2), (1, 3, "Never Saw It", 3), (1, 1, "Masterpiece", 4)]


@pytest.fixture(scope="module")
def items(spark):
    rows = [(i, t, g, None, None, None) for i, t, g in ITEMS]
    return spark.createDataFrame(rows, schemas.CATALOG)


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double")


@pytest.fixture(scope="module")
def profile(spark, ratings):
    answers = spark.createDataFrame(
        [(s, m, lbl, None, q) for s, m, lbl, q in ANSWERS], schemas.RATING_ANSWERS)
    log = ratings.withColumn("rated_epoch", F.lit(None).cast("long")).withColumn(
        "ingested_at", F.lit(None).cast("timestamp"))
    return prof.build_profiles(answers, log)


def test_item_stats(ratings):
    got = {r.movie_id: (r.num_ratings, round(r.avg_rating, 6)) for r in cat.item_stats(ratings).collect()}
    assert got == {1: (3, 3.333333), 2: (2, 4.5), 3: (3, 3.5), 4: (2, 3.25), 5: (2, 2.5), 7: (1, 5.0)}


def test_popular_ranking_and_threshold(ratings, items):
    got = cat.popular_movies(ratings, items, min_ratings=2).orderBy("rank").collect()
    assert [r.movie_id for r in got] == [3, 1, 2, 4, 5]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    assert [r.movie_id for r in cat.popular_movies(ratings, items, min_ratings=3).collect()] in ([3, 1], [1, 3])


def test_genres(items):
    counts = {r.genre: r.num_movies for r in cat.genre_counts(items).collect()}
    assert counts == {"Action": 3, "Comedy": 2, "Drama": 2, "Sci-Fi": 1, "(no genres listed)": 1}
    assert [r.genre for r in cat.frequent_genres(items, more_than=2).collect()] == ["Action"]


def test_top_movie_per_genre(ratings, items):
    popular = cat.popular_set(ratings, items, min_ratings=2)
    got = {r.genre: r.movie_id for r in cat.top_movie_per_genre(popular).collect()}
    assert got == {"Action": 1, "Comedy": 3, "Drama": 3, "Sci-Fi": 5}


def test_build_profiles(profile):
    got = sorted((r.user_id, r.movie_id, r.rating) for r in profile.collect())
    assert got == [(5, 1, 5.0), (5, 2, 4.0)]


def brute_force_neighbours(rows, k, exclude_self):
    by_user = {}
    for u, m, r in rows:
        by_user.setdefault(u, {})[m] = r
    out = {}
    for q, qv in by_user.items():
        q2 = sum(x * x for x in qv.values())
        scored = []
        for v, vv in by_user.items():
            if exclude_self and v == q:
                continue
            shared = set(qv) & set(vv)
            if not shared:
                continue
            dot = sum(qv[m] * vv[m] for m in shared)
            scored.append((-(dot / math.sqrt(q2 * sum(x * x for x in vv.values()))), v))
        out[q] = [v for _, v in sorted(scored)[:k]]
    return out
