"""Movies with overlapping rater sets, against the exact Jaccard similarity of all pairs."""

import random

from reelrank.operators import rater_sets
from reelrank.plans import recommenders
from tests.conftest import duck_run, to_pandas


def found_pairs(rows):
    """(group, similar group) -> similarity, and each movie's group."""
    pairs = {(int(r.group_id), int(r.similar_group_id)): r.similarity for r in rows if r.similar_group_id is not None}
    return pairs, {int(r.movie_id): int(r.group_id) for r in rows}


def test_recall_of_similar_sets(spark):
    """Invented raters: 300 families of three movies whose sets overlap by half or more, and 2,000 movies that share one busy user."""
    draw = random.Random(7)
    sets = {}
    for family in range(300):
        core = draw.sample(range(1, 50_000), draw.randint(8, 60))
        for i in range(3):
            own = draw.sample(range(50_000, 90_000), draw.randint(0, len(core) // 4))
            sets[family * 3 + i] = frozenset(core + own)
    for movie in range(1000, 3000):
        sets[movie] = frozenset([0, movie + 100_000]) if movie % 2 else frozenset([0])
    ratings = spark.createDataFrame([(user, movie) for movie, users in sets.items() for user in users], "user_id long, movie_id long")
    pairs, group = found_pairs(rater_sets.similar_by_raters(ratings).collect())

    assert set(group) == set(sets)
    smallest = {}
    for movie in sorted(sets):
        assert group[movie] == smallest.setdefault(sets[movie], movie)
    wanted = found = 0
    for family in range(300):
        for a in range(family * 3, family * 3 + 3):
            for b in range(family * 3, family * 3 + 3):
                true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if group[a] != group[b] and true >= 0.6:
                    wanted += 1
                    found += (group[a], group[b]) in pairs
    assert wanted > 1000 and found / wanted >= 0.9, (found, wanted)
    for (a, b), similarity in pairs.items():
        true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(true - similarity) < 0.3


def test_every_rated_movie_has_its_group(spark, odd):
    out = to_pandas(recommenders.approx_similar_movies(spark, odd))
    rated = duck_run(odd, "SELECT DISTINCT movie_id FROM movie_ratings WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)")
    assert set(out["movie_id"]) == set(rated["movie_id"])
    assert not out.duplicated(["movie_id", "similar_group_id"]).any()
    assert (out["rank"].dropna() <= 10).all() and (out["similarity"].dropna() >= 0.5).all()


def test_no_ratings(spark):
    assert rater_sets.similar_by_raters(spark.createDataFrame([], "user_id long, movie_id long")).count() == 0
