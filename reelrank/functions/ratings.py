"""Rating-scale expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Stand-in for a missing rated_epoch when ordering versions: a null time counts as oldest.
OLDEST_EPOCH = -(2 ** 63)


def is_valid_rating(rating: Column | str = "rating") -> Column:
    """True for a half-star rating 0.5 .. 5.0; false for null and off-scale values."""
    col = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(col.isin(HALF_STARS), F.lit(False))


def rating_issue(rating: Column | str = "rating") -> Column:
    """Why a log row's rating is invalid: ``null_rating``, ``off_scale`` or null when valid."""
    col = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(col.isNull(), F.lit("null_rating"))
             .when(~col.isin(HALF_STARS), F.lit("off_scale")))


def version_key() -> Column:
    """Ordering key of a rating version: newest rated_epoch (null oldest), then latest
    ingested_at, then the higher rating.  The original rated_epoch rides along as a field."""
    return F.struct(
        F.coalesce(F.col("rated_epoch"), F.lit(OLDEST_EPOCH)).alias("k_epoch"),
        F.col("ingested_at").alias("k_ingested"),
        F.col("rating").alias("k_rating"),
        F.col("rated_epoch").alias("rated_epoch"),
    )


def epoch_to_timestamp(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c)


def epoch_day(col: Column | str) -> Column:
    """UTC calendar day of epoch seconds, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def epoch_month(col: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(epoch_day(col), "month")


def timestamp_epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds (fractional) of a timestamp; independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c) / F.lit(1_000_000.0)


def timestamp_utc_month(col: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")
