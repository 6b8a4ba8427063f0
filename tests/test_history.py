"""The monthly lists of popular movies against their DuckDB statement, and the last list against today's."""

import pytest

from reelrank.plans import movies
from tests.conftest import check_against_sql, to_pandas


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_popularity_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lists = check_against_sql(movies.popularity_history(spark, data_dir), data_dir, movies.POPULARITY_HISTORY_SQL, ["month", "rank"])
    last = lists[lists["month"] == lists["month"].max()].sort_values("rank")
    today = to_pandas(movies.popular_movies(spark, data_dir)).sort_values("rank")
    assert last["movie_id"].tolist() == today["movie_id"].tolist()
