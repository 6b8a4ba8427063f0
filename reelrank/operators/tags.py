"""User tags: normalisation, deduplication and usage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import epoch_to_timestamp
from reelrank.functions.text import normalize_text
from reelrank.operators.ranking import global_rank, top_k_per_group

TAG_KEY = ["user_id", "movie_id", "tag_norm"]


def with_tag_norm(tags: DataFrame) -> DataFrame:
    """Add ``tag_norm``: white-space runs to one space, trimmed, Unicode lower case."""
    return tags.withColumn("tag_norm", normalize_text("tag"))


def quarantine_tags(tags: DataFrame) -> DataFrame:
    """Tag rows whose normal form is empty, with their reason."""
    return (with_tag_norm(tags).filter(F.col("tag_norm") == "")
                               .withColumn("reason", F.lit("empty_tag")).drop("tag_norm"))


def clean_tags(tags: DataFrame) -> DataFrame:
    """``user_id, movie_id, tag_norm, tag, tagged_at``: one row per distinct normalised tag of a
    user on a movie, from its earliest use (the smallest original text on a tie)."""
    normed = with_tag_norm(tags).filter(F.col("tag_norm") != "")
    first = normed.groupBy(*TAG_KEY).agg(F.min(F.struct("tagged_epoch", "tag")).alias("f"))
    return first.select(*TAG_KEY, F.col("f.tag").alias("tag"),
                        epoch_to_timestamp(F.col("f.tagged_epoch")).alias("tagged_at"))


def tag_usage(tags: DataFrame) -> DataFrame:
    """``tag_norm, num_uses, num_users, num_movies`` over distinct (user, movie, tag_norm)."""
    uses = with_tag_norm(tags).filter(F.col("tag_norm") != "").select(*TAG_KEY).distinct()
    return uses.groupBy("tag_norm").agg(
        F.count(F.lit(1)).alias("num_uses"),
        F.countDistinct("user_id").alias("num_users"),
        F.countDistinct("movie_id").alias("num_movies"))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Tag usage ranked by uses, then tag text (binary order)."""
    return global_rank(tag_usage(tags), [F.desc("num_uses"), F.asc("tag_norm")])


def movie_tag_users(tags: DataFrame) -> DataFrame:
    """``movie_id, tag_norm, num_users``: distinct users who applied each tag to each movie."""
    uses = with_tag_norm(tags).filter(F.col("tag_norm") != "").select(*TAG_KEY).distinct()
    return uses.groupBy("movie_id", "tag_norm").agg(F.count(F.lit(1)).alias("num_users"))


def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    """Each movie's ``k`` tags applied by the most users, ties to the smaller tag text."""
    ranked = top_k_per_group(movie_tag_users(tags), ["movie_id"],
                             [F.desc("num_users"), F.asc("tag_norm")], k)
    return ranked.select("movie_id", "rank", "tag_norm", "num_users")


def movies_by_tag(tags: DataFrame, catalog: DataFrame, tag: str) -> DataFrame:
    """Catalog movies carrying ``tag`` (compared in normal form), ranked by distinct users."""
    wanted = movie_tag_users(tags).filter(F.col("tag_norm") == normalize_text(F.lit(tag)))
    joined = wanted.join(catalog.select("movie_id", "title"), "movie_id")
    ranked = global_rank(joined, [F.desc("num_users"), F.asc("movie_id")])
    return ranked.select("movie_id", "title", "num_users", "rank")
