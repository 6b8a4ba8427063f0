"""Movie and genre jobs against their DuckDB statements, at two scales and on the odd tables."""

import pytest

from reelrank.plans import movies
from tests.conftest import check_against_sql

CASES = [
    (movies.popular_movies, movies.POPULAR_MOVIES_SQL, None),
    (movies.movie_stats, movies.MOVIE_STATS_SQL, None),
    (movies.genre_counts, movies.GENRE_COUNTS_SQL, None),
    (movies.frequent_genres, movies.FREQUENT_GENRES_SQL, None),
    (movies.filter_by_genre, movies.FILTER_BY_GENRE_SQL, None),
    (movies.filter_by_genre_substring, movies.FILTER_BY_GENRE_SUBSTRING_SQL, None),
    (movies.explode_genres, movies.EXPLODE_GENRES_SQL, None),
    (movies.top_movie_per_genre, movies.TOP_MOVIE_PER_GENRE_SQL, None),
    (movies.genre_rating_stats, movies.GENRE_RATING_STATS_SQL, None),
    (movies.user_genre_affinity, movies.USER_GENRE_AFFINITY_SQL, ["user_id", "genre"]),
    (movies.user_rating_stats, movies.USER_RATING_STATS_SQL, ["user_id"]),
    (movies.top_movies_per_year, movies.TOP_MOVIES_PER_YEAR_SQL, ["year", "rank"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, sort_by=keys)
