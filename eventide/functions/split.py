"""Splitting a string the way Java's ``String.split`` does.

Java keeps leading and inner empty tokens but removes trailing ones; the
empty string gives one empty token, and a string made only of separators gives
none. Spark's ``split`` keeps trailing empties, so they are cut off.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.config import SPLIT_SEPARATOR


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E" if "\\E" not in sep else re.escape(sep)


def java_split(value, sep: str = SPLIT_SEPARATOR) -> Column:
    """Array of tokens of ``value`` split on the literal ``sep``; null for a null value."""
    v = F.col(value) if isinstance(value, str) else value
    if len(sep) > 1:
        # Separators count from the left, so one that overlaps itself can't be trimmed from the right.
        tokens = F.split(v, _quote(sep), -1)
        last = F.array_max(F.transform(tokens, lambda token, i: F.when(token != "", i + 1).otherwise(0)))
        return F.when(v == "", tokens).otherwise(F.slice(tokens, F.lit(1), last))
    trimmed = F.rtrim(v, F.lit(sep))
    return (
        F.when(v.isNull(), F.lit(None))
        .when((v != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quote(sep), -1))
    )

