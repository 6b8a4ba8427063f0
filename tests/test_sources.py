"""CSV readers and the CSV sink: quoted commas, doubled quotes, accents, surrounding spaces,
null versus empty text, and columns bound by header name in any order."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row

from reelrank import schemas
from reelrank.operators import links
from reelrank.plans import ingest, movies
from reelrank.sources import csv as csv_source
from reelrank.sources import sinks


def test_catalog_csv_binds_by_header(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-csv-")
    path = os.path.join(folder, "catalog.csv")
    # Made-up catalog rows; columns in another order, with an extra column.
    with open(path, "w", encoding="utf-8") as f:
        f.write('Poster,IMDB Score,title,movieId,extra,genres,Imdb Link\n')
        f.write(',7.5,"Beta, The (1999)",2,x,Action,https://films.example.org/title/tt0000002/\n')
        f.write('p.jpg,,"Gamma ""Live"", Again (2001)",3,y,Comedy|Drama,\n')
        f.write('p4.jpg,6.0,Déjà (1995),4,z,,\n')
    got = {r.movie_id: r for r in csv_source.read_catalog_csv(spark, path).collect()}
    assert got[2].title == "Beta, The (1999)" and got[2].imdb_score == 7.5 and got[2].poster is None
    assert got[3].title == 'Gamma "Live", Again (2001)' and got[3].genres == "Comedy|Drama"
    assert got[4].title == "Déjà (1995)" and got[4].genres is None


def test_ratings_csv(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-csv-")
    path = os.path.join(folder, "ratings.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("userId,movieId,rating,timestamp\n1,31,2.5,1260759144\n1,1029,3.0,1260759179\n")
    rows = csv_source.read_ratings_csv(spark, path).collect()
    assert [(r.user_id, r.movie_id, r.rating, r.rated_epoch) for r in rows] == [
        (1, 31, 2.5, 1260759144), (1, 1029, 3.0, 1260759179)]
    assert [f.name for f in csv_source.read_ratings_csv(spark, path).schema.fields] == \
        [f.name for f in schemas.RATINGS_LOG.fields]


def test_jobs_run_on_loaded_csv_exports(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-csv-")
    ratings, catalog = os.path.join(folder, "ratings.csv"), os.path.join(folder, "catalog.csv")
    # Made-up exports.
    with open(ratings, "w", encoding="utf-8") as f:
        f.write("userId,movieId,rating,timestamp\n1,2,2.5,1260759144\n2,2,3.5,1260759179\n3,2,,1260759179\n")
    with open(catalog, "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n2,"Beta,\nThe (1999)",Action\n3,Gamma (2001),Comedy\n')
    data_dir, arrived_at = os.path.join(folder, "data"), datetime(2026, 1, 2, tzinfo=timezone.utc)
    ingest.load_csv_exports(spark, ratings, catalog, data_dir, arrived_at)
    stats = {r.movie_id: r for r in movies.movie_stats(spark, data_dir).collect()}
    assert stats[2].num_ratings == 2 and stats[2].avg_rating == 3.0
    arrivals = ingest.ingest_ratings(spark, data_dir).selectExpr("unix_seconds(ingested_at) AS s").distinct().collect()
    assert [r.s for r in arrivals] == [int(arrived_at.timestamp())]
    with pytest.raises(AnalysisException):
        ingest.load_csv_exports(spark, ratings, catalog, data_dir, arrived_at)


def test_csv_sink_round_trip(spark):
    rows = [Row(profile_id=1, rank=1, movie_id=2, title=" Beta, The (1999) ", genres=None,
                imdb_link="", imdb_score=0.1 + 0.2, score=4.333333333333333, support=3),
            Row(profile_id=1, rank=2, movie_id=3, title='Gamma "Live",\nAgain', genres="Comedy|Drama",
                imdb_link=None, imdb_score=None, score=1.0, support=1)]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATIONS)
    path = os.path.join(tempfile.mkdtemp(prefix="reelrank-csv-"), "out")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)
    back = sorted(sinks.read_csv(spark, path, schemas.RECOMMENDATIONS).collect(), key=lambda r: r.rank)
    assert back == sorted(df.collect(), key=lambda r: r.rank)


def test_csv_files_arrive_unchanged(spark):
    # Made-up titles with every sign that a CSV file treats specially.
    catalog = [(1, 'Quote " and, comma', "", None, 7.1, "p"), (2, "back\\slash \\", None, "", None, None),
               (3, "two\r\nlines\n", "Drama|Action", "link", 1.0, ""), (4, "  spaces, Déjà 映画 ", "\\\"", "#x", -0.1, "'")]
    ratings = [(1, 1, 4.5, 100), (1, 1, 4.5, 100), (2, 1, None, None), (2, 9, 45.0, None)]
    folder = tempfile.mkdtemp(prefix="reelrank-csv-")
    names = list(csv_source.CATALOG_HEADER)
    rows = spark.createDataFrame(catalog, "movieId long, title string, genres string, a string, b double, Poster string").toDF(*names)
    sinks.write_csv(rows.select(*names[::-1]), folder + "/movies")
    sinks.write_csv(spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long"), folder + "/ratings")
    got = ingest.load_csv_files(spark, folder + "/ratings", folder + "/movies", folder + "/tables")
    assert sorted(map(tuple, got.collect())) == sorted(
        [(m[0], True, *m[1:], *((3, 4.5, 100) if m[0] == 1 else (0, None, None))) for m in catalog]
        + [(9, False, None, None, None, None, None, 1, 45.0, None)])


def test_complete_catalog_keeps_every_movie(spark):
    movies_ = spark.createDataFrame([(i, f"m{i}", None) for i in range(1, 6)], "movie_id long, title string, genres string")
    ids = spark.createDataFrame([(1, "12"), (2, "0000012"), (3, "x1"), (4, "123456789"), (9, "7")], "movie_id long, imdb_id string")
    url = "https://films.example.org/title/tt{}/".format
    metadata = spark.createDataFrame([(url("0000012"), 5.0, "p"), (url("0000007"), 1.0, "q")],
                                     "imdb_link string, imdb_score double, poster string")
    found = links.complete_catalog(movies_, ids.selectExpr("*", "0L as tmdb_id"), metadata)
    assert {r.movie_id: (r.imdb_link, r.imdb_score, r.has_metadata) for r in found.collect()} == {
        1: (url("0000012"), 5.0, True), 2: (url("0000012"), 5.0, True), 3: (None, None, False),
        4: (url("123456789"), None, False), 5: (None, None, False)}
