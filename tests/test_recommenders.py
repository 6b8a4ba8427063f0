"""Similarity, neighbour and recommendation jobs against their DuckDB statements."""

import pytest

from reelrank.plans import recommenders as rc
from reelrank.plans.common import current_ratings
from reelrank.sources import tables
from tests.conftest import check_against_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_precision_at_20(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(rc.precision_at_20(spark, data_dir), data_dir, rc.PRECISION_AT_20_SQL, sort_by=["user_id"])


def test_a_prepared_recommender_does_not_read_the_log_again(spark, sf001):
    recommend = rc.pearson_recommender(current_ratings(spark, sf001), tables.read_catalog(spark, sf001))
    profiles = spark.createDataFrame([(1, 1, 5.0)], "profile_id long, movie_id long, rating double")
    assert {name.split("/")[-1] for name in recommend(profiles).inputFiles()} == {"movie_catalog.parquet"}
