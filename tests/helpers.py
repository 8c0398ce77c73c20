"""Builders of small made-up topic tables for tests."""

import datetime as dt

from eventide import schemas

DAY = dt.datetime(2024, 1, 1)


def at(minutes: float = 0, seconds: float = 0, day: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, minutes=minutes, seconds=seconds)


def txn_table(spark, rows):
    """rows: (id, user_id, ts, country[, partition, offset]); offsets default to row order."""
    full = []
    for i, r in enumerate(rows):
        tid, user, ts, country = r[:4]
        part = r[4] if len(r) > 4 else 0
        off = r[5] if len(r) > 5 else i
        full.append((tid, 10.0, True, "purchase", country, user, ts, part, off))
    return spark.createDataFrame(full, schemas.TXN_LOG)


def user_table(spark, rows):
    """rows: (user_id, email or None for a delete, ts, offset[, partition])."""
    full = []
    for r in rows:
        uid, email, ts, off = r[:4]
        part = r[4] if len(r) > 4 else 0
        profile = None if email is None else (uid, email, None)
        full.append((uid, profile, ts, part, off))
    return spark.createDataFrame(full, schemas.USER_LOG)
