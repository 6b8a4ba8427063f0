"""Ingestion and tag jobs against their DuckDB statements, plus rerun and quarantine checks."""

import pytest

from reelrank.operators import links
from reelrank.plans import ingest
from reelrank.plans.common import CURRENT_CTE
from tests.conftest import check_against_sql, duck_run, to_pandas

CASES = [
    (ingest.ingest_ratings, ingest.INGEST_RATINGS_SQL, None),
    (ingest.upsert_ratings, ingest.INGEST_RATINGS_SQL, None),
    (ingest.ingest_links, ingest.INGEST_LINKS_SQL, None),
    (ingest.ingest_tags, ingest.INGEST_TAGS_SQL, ["user_id", "movie_id", "tag_norm"]),
    (ingest.tag_counts, ingest.TAG_COUNTS_SQL, None),
    (ingest.top_tags_per_movie, ingest.TOP_TAGS_PER_MOVIE_SQL, ["movie_id", "rank"]),
    (ingest.movies_by_tag, ingest.MOVIES_BY_TAG_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, sort_by=keys)


def test_ingest_ratings_rerun_and_quarantine(spark, odd):
    first = to_pandas(ingest.ingest_ratings(spark, odd))
    second = to_pandas(ingest.ingest_ratings(spark, odd))
    assert first.sort_values(["user_id", "movie_id"]).reset_index(drop=True).equals(
        second.sort_values(["user_id", "movie_id"]).reset_index(drop=True))
    from reelrank import config
    q = to_pandas(spark.read.parquet(config.output_dir(spark, odd, "ratings_quarantine")))
    expected = duck_run(odd, "SELECT count(*) AS n FROM movie_ratings WHERE rating IS NULL OR rating NOT IN "
                             "(0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)")["n"][0]
    assert len(q) == expected
    assert set(q["reason"]) == {"null_rating", "off_scale"}


def test_ingest_catalog(spark, odd):
    out = to_pandas(ingest.ingest_catalog(spark, odd)).set_index("movie_id")
    raw = duck_run(odd, "SELECT * FROM movie_catalog").set_index("movie_id")
    assert len(out) == len(raw[raw["title"].str.strip() != ""])
    for mid, row in out.iterrows():
        assert row["title"] == raw.loc[mid, "title"]
        genres = raw.loc[mid, "genres"]
        assert list(row["genre_list"]) == ([] if genres is None else genres.split("|"))


def test_current_ratings_cte_is_shared(odd):
    n = duck_run(odd, f"WITH {CURRENT_CTE} SELECT count(*) AS n FROM current_ratings")["n"][0]
    assert n > 0


def test_an_external_id_with_a_line_break_is_quarantined(spark):
    rows = spark.createDataFrame([(1, "0123\n", 5), (2, "0123", 6)], "movie_id long, imdb_id string, tmdb_id long")
    assert [r.movie_id for r in links.quarantine_links(rows).collect()] == [1]
