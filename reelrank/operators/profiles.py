"""Rating-page answers turned into profiles: rating rows of new users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.labels import label_value

ANSWER_KEY = ["session_id", "movie_id"]


def encode_labels(answers: DataFrame) -> DataFrame:
    """``session_id, seq, movie_id, label, value`` for every answer row."""
    return answers.select("session_id", "seq", "movie_id", "label", label_value("label").alias("value"))


def latest_answers(answers: DataFrame) -> DataFrame:
    """The answer with the highest ``seq`` for each (session_id, movie_id), valued.

    ``seq`` is unique within a session, so the maximum is one answer; copies of a row are equal
    and collapse in the same aggregate."""
    best = answers.groupBy(*ANSWER_KEY).agg(
        F.max(F.struct("seq", "label", "answered_at")).alias("a"))
    return best.select("session_id", "movie_id",
                       F.col("a.label").alias("label"),
                       label_value(F.col("a.label")).alias("value"),
                       F.col("a.seq").alias("seq"),
                       F.col("a.answered_at").alias("answered_at"))


def build_profiles(answers: DataFrame, ratings_log: DataFrame) -> DataFrame:
    """``profile_id, user_id, movie_id, rating, seq`` (plus ``answered_at``): one row per session
    and movie whose latest answer is a rating 1..5.  ``profile_id`` is the session, and the new
    user id is the largest existing user id plus the session id, so it never collides."""
    base = ratings_log.select(F.max("user_id")).scalar()
    latest = latest_answers(answers).filter(F.col("value") >= 1)
    return latest.select(
        F.col("session_id").alias("profile_id"),
        (base + F.col("session_id")).alias("user_id"),
        "movie_id",
        F.col("value").cast("double").alias("rating"),
        "seq",
        "answered_at")


def profile_ratings(profiles: DataFrame) -> DataFrame:
    """``profile_id, movie_id, rating``: what the similarity operators take from a profile."""
    return profiles.select("profile_id", "movie_id", "rating")


def profile_summary(answers: DataFrame, slate_requests: DataFrame) -> DataFrame:
    """Per session: slate requests, movies answered, rated, not seen, unreadable; mean rating."""
    latest = latest_answers(answers)
    answered = latest.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("num_answered"),
        F.count(F.when(F.col("value") >= 1, F.lit(1))).alias("num_rated"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("num_unseen"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("num_unreadable"),
        F.avg(F.when(F.col("value") >= 1, F.col("value"))).alias("mean_rating"))
    slates = slate_requests.groupBy("session_id").agg(F.count(F.lit(1)).alias("num_slates"))
    joined = slates.join(answered, "session_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "session_id",
        F.coalesce("num_slates", zero).alias("num_slates"),
        F.coalesce("num_answered", zero).alias("num_answered"),
        F.coalesce("num_rated", zero).alias("num_rated"),
        F.coalesce("num_unseen", zero).alias("num_unseen"),
        F.coalesce("num_unreadable", zero).alias("num_unreadable"),
        "mean_rating",
        (F.coalesce("num_rated", zero) > 0).alias("has_profile"))


def answer_label_rates(answers: DataFrame) -> DataFrame:
    """Per answered movie: sessions, not-seen, rated and unreadable answers, mean value."""
    latest = latest_answers(answers)
    return latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("num_unseen"),
        F.count(F.when(F.col("value") >= 1, F.lit(1))).alias("num_rated"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("num_unreadable"),
        F.avg(F.when(F.col("value") >= 1, F.col("value"))).alias("mean_value"),
    ).withColumn("unseen_share", F.col("num_unseen") / F.col("num_sessions")).select(
        "movie_id", "num_sessions", "num_unseen", "num_rated", "num_unreadable", "unseen_share",
        "mean_value")


def profiles_as_ratings(profiles: DataFrame) -> DataFrame:
    """Profile rows in the shape of the current-ratings table, flagged as profiles; both
    times are the time of the answer that gave the rating."""
    return profiles.select("user_id", "movie_id", "rating",
                           F.col("answered_at").alias("rated_at"),
                           F.col("answered_at").alias("ingested_at"),
                           F.lit(True).alias("is_profile"))
