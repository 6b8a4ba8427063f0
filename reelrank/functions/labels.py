"""Rating-page answer labels and their values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answer labels of the rating page and the rating each stands for; 0 means "not seen".
LABEL_VALUES = {
    "Never Saw It": 0,
    "Bad": 1,
    "Meh": 2,
    "Average": 3,
    "Good": 4,
    "Masterpiece": 5,
}

DEFAULT_POSTER = "default_image.jpeg"


def label_value(label: Column | str = "label") -> Column:
    """Value of an answer label, read trimmed and case-insensitively; null when unreadable."""
    col = F.col(label) if isinstance(label, str) else label
    key = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    mapping = F.create_map(*[x for name, value in LABEL_VALUES.items()
                             for x in (F.lit(name.lower()), F.lit(value))])
    return F.try_element_at(mapping, key).cast("int")
