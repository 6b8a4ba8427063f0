"""Ratings-log jobs against their DuckDB statements."""

import pytest

from reelrank.operators import quality
from reelrank.plans import movies, ratings_log as rl
from tests.conftest import check_against_sql, to_pandas

CASES = [
    (rl.rating_distribution, rl.RATING_DISTRIBUTION_SQL, None),
    (rl.monthly_activity, rl.MONTHLY_ACTIVITY_SQL, None),
    (rl.rating_quality_report, rl.RATING_QUALITY_REPORT_SQL, None),
    (rl.orphan_movies, rl.ORPHAN_MOVIES_SQL, None),
    (rl.duplicate_titles, rl.DUPLICATE_TITLES_SQL, ["title_norm"]),
    (rl.rating_revisions, rl.RATING_REVISIONS_SQL, ["user_id", "movie_id"]),
    (rl.movie_rating_median, rl.MOVIE_RATING_MEDIAN_SQL, None),
    (rl.arrival_lag_stats, rl.ARRIVAL_LAG_STATS_SQL, None),
    (rl.distinct_users, rl.DISTINCT_USERS_SQL, None),
    (rl.next_user_id, rl.NEXT_USER_ID_SQL, None),
    (rl.impute_mean_rating, rl.IMPUTE_MEAN_RATING_SQL, None),
    (rl.holdout_split, rl.HOLDOUT_SPLIT_SQL, None),
    (rl.baseline_rmse, rl.BASELINE_RMSE_SQL, None),
    (rl.user_vectors, rl.USER_VECTORS_SQL, ["user_id"]),
    (rl.rating_feature_vectors, rl.RATING_FEATURE_VECTORS_SQL, ["user_id"]),
    (movies.parse_title_year, movies.PARSE_TITLE_YEAR_SQL, None),
    (movies.release_year_stats, movies.RELEASE_YEAR_STATS_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, sort_by=keys)


def test_approx_median_is_a_near_median_rating(spark, odd):
    exact = to_pandas(rl.movie_rating_median(spark, odd)).set_index("movie_id")
    approx = to_pandas(rl.approx_median_rating(spark, odd)).set_index("movie_id")
    assert set(exact.index) == set(approx.index)
    assert (approx["num_ratings"] == exact.loc[approx.index, "num_ratings"]).all()
    small = exact[exact["num_ratings"] <= 100].index
    assert (approx.loc[small, "median_rating"] == exact.loc[small, "median_rating"]).all()


def test_quality_report_has_six_issues(spark, odd):
    out = to_pandas(rl.rating_quality_report(spark, odd))
    assert sorted(out["issue"]) == sorted(["null_rating", "off_scale", "exact_repeat", "superseded",
                                           "uncatalogued", "late"])
    assert (out["num_rows"] > 0).all()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_catalog_issues(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(rl.catalog_issues(spark, data_dir), data_dir, rl.CATALOG_ISSUES_SQL)


def test_rating_matrix_matches_feature_vectors(spark, sf001):
    matrix = {r.user_id: r.features for r in rl.pivot_ratings(spark, sf001).collect()}
    vectors = rl.rating_feature_vectors(spark, sf001).collect()
    assert len(vectors) == len(matrix) > 0
    for v in vectors:
        assert matrix[v.user_id].size == v.size
        assert list(matrix[v.user_id].indices) == v.indices and list(matrix[v.user_id].values) == v["values"]


def test_distribution_of_an_empty_log_has_ten_rows(spark):
    rows = quality.rating_distribution(spark, spark.createDataFrame([], "rating double")).collect()
    assert len(rows) == 10 and all(r.num_ratings == 0 and r.share is None for r in rows)
