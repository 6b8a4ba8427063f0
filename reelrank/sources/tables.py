"""Parquet readers for the rating-site tables.

Each reader selects the declared columns by name and casts them to the declared types, so the
scan reads only those columns (Parquet column pruning) and later filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    return bind_by_name(spark.read.schema(schema).parquet(table_path(data_dir, name)), schema)


def read_ratings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_catalog")


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_links")


def read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_tags")


def read_slate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slate_requests")


def read_rating_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_answers")


def read_slate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slate_offers")
