"""Tumbling event-time windows aligned to the Unix epoch (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.config import WINDOW_MICROS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts, width_micros: int = WINDOW_MICROS) -> Column:
    """Start of the tumbling window holding ``ts``: start inclusive, end exclusive.

    Plain long arithmetic on microseconds, so it stays inside generated code;
    ``pmod`` keeps times before 1970 in the right window.
    """
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def window_end(ts, width_micros: int = WINDOW_MICROS) -> Column:
    return F.timestamp_micros(F.unix_micros(window_start(ts, width_micros)) + F.lit(width_micros))


def shift(ts, micros: int) -> Column:
    """``ts`` moved by a fixed number of microseconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(micros))
