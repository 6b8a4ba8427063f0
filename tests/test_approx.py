"""Approximate summaries stay within their stated error bounds of the exact answers."""

import pytest

from reelrank.operators import approx
from reelrank.plans import ratings_log as rl
from tests.conftest import duck_run, to_pandas


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_raters_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = to_pandas(rl.approx_distinct_raters(spark, data_dir)).set_index("movie_id")
    exact = duck_run(data_dir, "SELECT movie_id, count(DISTINCT user_id) AS n FROM movie_ratings GROUP BY 1").set_index("movie_id")
    assert set(got.index) == set(exact.index)
    rel = (got["approx_users"] - exact.loc[got.index, "n"]).abs() / exact.loc[got.index, "n"]
    assert rel.max() <= 0.05


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_top_movies_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = to_pandas(rl.approx_top_movies(spark, data_dir)).set_index("movie_id")
    exact = duck_run(data_dir, "SELECT movie_id, count(*) AS c FROM movie_ratings WHERE rating IN "
                               "(0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) GROUP BY 1").set_index("movie_id")["c"]
    total = exact.sum()
    assert len(got) == min(100, len(exact))
    assert ((got["est_count"] - exact.loc[got.index]).abs() <= 0.001 * total).all()
    c100 = exact.sort_values(ascending=False).iloc[min(100, len(exact)) - 1]
    must = exact[exact > c100 + 0.002 * total].index
    never = exact[exact < c100 - 0.002 * total].index
    assert set(must) <= set(got.index)
    assert not (set(never) & set(got.index))
    assert exact.idxmax() in got.index


def test_a_summary_that_cuts_still_lists_enough_movies(spark):
    events = spark.range(5001).selectExpr("id AS movie_id", "4.0D AS rating").coalesce(1)
    assert approx.approx_top_movies(events).count() == 100
