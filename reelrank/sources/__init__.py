"""Readers for the rating-site tables and sinks for results."""

from reelrank.sources.tables import (
    read_table,
    read_ratings_log,
    read_catalog,
    read_links,
    read_tags,
    read_slate_requests,
    read_rating_answers,
)

__all__ = [
    "read_table",
    "read_ratings_log",
    "read_catalog",
    "read_links",
    "read_tags",
    "read_slate_requests",
    "read_rating_answers",
]
