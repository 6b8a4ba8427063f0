"""Text expressions: titles, years, tags and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense (Java regex with UNICODE_CHARACTER_CLASS).
WS_RUN = r"(?U)\s+"

# The genre names of the catalog, plus the marker for a movie without genres.
GENRE_NAMES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western", "(no genres listed)",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_trim(col) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def collapse_spaces(col) -> Column:
    """Replace each run of white space by one space and trim."""
    return unicode_trim(F.regexp_replace(_c(col), WS_RUN, " "))


def normalize_text(col) -> Column:
    """Collapse white space, trim and lower-case: the normal form of tags and titles."""
    return F.lower(collapse_spaces(col))


def ascii_trim(col) -> Column:
    return F.trim(_c(col))


def title_year(title) -> Column:
    """Release year from a final '(dddd)' of the trimmed title, else null."""
    t = unicode_trim(title)
    return F.when(t.rlike(r"\(\d{4}\)$"),
                  F.regexp_extract(t, r"\((\d{4})\)$", 1).cast("int"))


def clean_title(title) -> Column:
    """Trimmed title without a final '(dddd)', white-space runs collapsed."""
    t = unicode_trim(title)
    stripped = F.when(t.rlike(r"\(\d{4}\)$"), F.regexp_replace(t, r"\(\d{4}\)$", "")).otherwise(t)
    return collapse_spaces(stripped)


def split_genres(genres="genres") -> Column:
    """Split a genres string on the literal '|', tokens kept exactly as written."""
    return F.split(_c(genres), r"\|", -1)
