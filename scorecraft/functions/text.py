"""Normalisation of free-text fields such as job titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c) -> Column:
    """Lower-case, turn every character outside a-z and 0-9 into a space, collapse and trim.

    Accented, full-width and other non-ASCII letters become spaces too. An empty
    result or a NULL input gives NULL. Idempotent.
    """
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.trim(F.regexp_replace(F.lower(col), "[^a-z0-9]+", " "))
    return F.when(cleaned != "", cleaned)
