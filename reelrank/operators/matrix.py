"""User rating vectors: sparse packed arrays, and feature vectors over a shared numbering of movies."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelrank.operators.ranking import global_rank


def user_vectors(current: DataFrame) -> DataFrame:
    """``user_id, movie_ids, ratings, num_ratings, norm``: each user's ratings as a sparse
    vector, movie ids ascending.  A vector holds at most one entry per catalog movie."""
    packed = current.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("entries"),
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    return packed.select(
        "user_id",
        F.col("entries.movie_id").alias("movie_ids"),
        F.col("entries.rating").alias("ratings"),
        F.size("entries").cast("bigint").alias("num_ratings"),
        "norm")


def number_movies(current: DataFrame) -> DataFrame:
    """``movie_id, number``: rated movies numbered 0, 1, ... by ascending id, without gaps."""
    return (global_rank(current.select("movie_id").distinct(), [F.asc("movie_id")], name="number")
            .withColumn("number", F.col("number") - 1))


def feature_vectors(current: DataFrame, numbers: DataFrame) -> DataFrame:
    """``user_id, size, indices, values``: each user's ratings as a sparse vector over the numbered movies."""
    size = numbers.select(F.count(F.lit(1)).cast("int")).scalar()
    packed = (current.join(numbers, "movie_id").groupBy("user_id")
              .agg(F.array_sort(F.collect_list(F.struct("number", "rating"))).alias("entries")))
    return packed.select("user_id", size.alias("size"), F.col("entries.number").alias("indices"),
                         F.col("entries.rating").alias("values"))


def as_ml_vectors(vectors: DataFrame, path: str) -> DataFrame:
    """``user_id, features`` with the vector type of Spark's learning algorithms, written at ``path``.

    A sparse vector is stored as a struct of this form, so the written table reads back as vectors."""
    stored = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    vectors.select("user_id", stored.alias("features")).write.mode("overwrite").parquet(path)
    schema = StructType([StructField("user_id", LongType()), StructField("features", VectorUDT())])
    return vectors.sparkSession.read.schema(schema).parquet(path)
