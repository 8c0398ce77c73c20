"""Byte-level helpers: long keys, UTF-8 text and hex views of binary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_bytes(value) -> Column:
    """8-byte big-endian two's complement encoding of a long (null stays null)."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("long")), 16, "0"))


def bytes_to_long(key) -> Column:
    """Signed big-endian long of an exactly 8-byte value, else null."""
    k = _col(key)
    return F.when(F.octet_length(k) == 8, F.conv(F.hex(k), 16, -10).cast("long"))


def utf8_decode(data) -> Column:
    """Bytes decoded as UTF-8; each maximal ill-formed subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def utf8_encode(text) -> Column:
    return F.encode(_col(text), "UTF-8")


def is_valid_utf8(data) -> Column:
    return F.is_valid_utf8(_col(data).cast("string"))
