"""Shared pieces of the jobs: table loading and the SQL text of current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import current as cur
from reelrank.sources import tables

# Half-star scale as SQL.
HALF_STARS_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Current ratings in DuckDB SQL: valid rows, newest version per (user_id, movie_id).
CURRENT_CTE = f"""
valid_rows AS (
    SELECT * FROM movie_ratings WHERE rating IN {HALF_STARS_SQL}
),
current_ratings AS (
    SELECT user_id, movie_id, rating, rated_epoch, ingested_at,
           to_timestamp(rated_epoch) AS rated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY rated_epoch DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn
        FROM valid_rows)
    WHERE rn = 1
)"""


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.current_ratings(tables.read_ratings_log(spark, data_dir))


def current_with_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.current_with_epoch(tables.read_ratings_log(spark, data_dir))
