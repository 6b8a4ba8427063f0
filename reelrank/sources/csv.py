"""Readers for the rating site's CSV exports: a headed ratings file and the movie catalog.

Columns are bound by header name and typed by a declared schema; quoted fields may hold commas
and doubled quotes, and text is UTF-8.  The catalog export names its link and score columns
"Imdb Link" and "IMDB Score"; they are mapped to the library's column names here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.sources.sinks import READ_NULL_MARKER
from reelrank.sources.tables import bind_by_name

# An unquoted empty field is null, a quoted one is empty text.
READ_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
                "multiLine": "true", "mode": "PERMISSIVE", "nullValue": READ_NULL_MARKER}

# Header names of the CSV exports, mapped to the library's column names.
RATINGS_HEADER = {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "rated_epoch"}
CATALOG_HEADER = {"movieId": "movie_id", "title": "title", "genres": "genres", "Imdb Link": "imdb_link",
                  "IMDB Score": "imdb_score", "Poster": "poster"}


def _read_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return spark.read.options(**READ_OPTIONS | {"multiLine": str(multi_line).lower()}).csv(path)


def _rename(df: DataFrame, header: dict[str, str]) -> DataFrame:
    present = {c: header[c] for c in df.columns if c in header}
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in present.items()])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed ratings CSV (userId, movieId, rating, timestamp) as a ratings log; the arrival
    time is unknown in such a file and left null.  Its fields hold no line breaks, so Spark splits
    a large file among tasks."""
    df = _rename(_read_strings(spark, path, multi_line=False), RATINGS_HEADER)
    if "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    for f in schemas.RATINGS_LOG.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return bind_by_name(df, schemas.RATINGS_LOG)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog CSV, bound by header name whatever the column order or extra columns."""
    df = _rename(_read_strings(spark, path), CATALOG_HEADER)
    for f in schemas.CATALOG.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return bind_by_name(df, schemas.CATALOG)
