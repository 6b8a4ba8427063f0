"""Plan shape: no cartesian products or nested-loop joins, no row-at-a-time Python, and Parquet
scans that read only the columns a job needs."""

import re

import pytest

from reelrank.plans import movies, pages, ratings_log, recommenders


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    movies.movie_stats, movies.genre_rating_stats, movies.user_genre_affinity,
    pages.random_movie_per_genre, pages.diverse_slate_random, pages.diverse_slate_top,
    recommenders.user_cosine, recommenders.user_pearson, recommenders.item_pearson,
    recommenders.similar_movies, recommenders.also_rated, recommenders.recommend_rowwise,
    ratings_log.movie_rating_median, ratings_log.rating_quality_report, ratings_log.impute_mean_rating,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_are_pruned(spark, sf001):
    plan = physical_plan(movies.movie_stats(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,rated_epoch:bigint,ingested_at:timestamp>" in plan
    plan = physical_plan(movies.filter_by_genre(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint,title:string,genres:string>" in plan
    assert "PushedFilters: [IsNotNull(genres)]" in plan


def test_top_k_uses_a_group_limit(spark, sf001):
    plan = physical_plan(recommenders.similar_movies(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_neighbour_search_sends_each_tail_once(spark, sf001):
    """One shuffle for either side of the comparison and one for what it finds."""
    plan = physical_plan(recommenders.user_neighbours(spark, sf001))
    assert plan.count("Exchange hashpartitioning(") == 3


def test_genre_raters_are_counted_without_a_table_of_pairs(spark, sf001):
    plan = physical_plan(movies.genre_rating_stats(spark, sf001))
    assert re.search(r"keys=\[genre#\w+\]", plan)
    assert not re.search(r"keys=\[genre#\w+, user_id#", plan)
