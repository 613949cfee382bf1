"""Normalisation of airport and carrier codes and of category text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing category value in the export.
MISSING_CATEGORY = "NA"


def clean_code(col: Column | str) -> Column:
    """Trim and upper-case a code so listed and used codes compare alike."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def category_text(col: Column | str) -> Column:
    """Category value as exact raw text, with NULL read as ``'NA'``."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(MISSING_CATEGORY))
