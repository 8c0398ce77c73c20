"""Steps that several corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize

# A side of a join is broadcast only if its measured content is smaller.
BROADCAST_BYTES = 16 * 1024 * 1024


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application; they may not have it installed.

    Texts can be long, so their Python workers also get at most BATCH_ROWS of them at a time.
    """
    context = spark.sparkContext
    if int(spark.conf.get(ARROW_ROWS)) > BATCH_ROWS:
        spark.conf.set(ARROW_ROWS, BATCH_ROWS)
    if context.applicationId not in _shipped:
        root = Path(__file__).parents[2]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/eventide", "zip", root, "eventide")
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def join_measured(big: DataFrame, small: DataFrame, on: str | list[str], row_bytes: Column, how: str = "left") -> DataFrame:
    """Join with a written table, broadcast if the sum of ``row_bytes`` proves it small.

    Otherwise Spark shuffles both sides, neither of them aggregated, so that it
    can split the partitions of frequent keys.
    """
    total = small.agg(F.sum(row_bytes)).first()[0] or 0
    return big.join(F.broadcast(small) if total <= BROADCAST_BYTES else small, on, how)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) of every id in the edges; a component is named by its least id.

    Each round maps every id to its least neighbour, follows these pointers
    twice, and rewrites the edges by them; edges inside a component vanish. All
    steps are joins and aggregations over written tables.
    """
    edges = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "edges")
    mapped: DataFrame | None = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("id"), F.least("a", "to").alias("to"))
        least = materialize(least, "least")
        for _ in range(2):
            least = materialize(_follow(least, least), "least")
        mapped = least if mapped is None else materialize(_follow(mapped, least), "components")
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(least.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")), end)
        edges = materialize(
            ends.where("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "edges"
        )
        if edges.isEmpty():
            return mapped.withColumnRenamed("to", "component")


def _follow(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    step = onward.select(F.col("id").alias("to"), F.col("to").alias("next"))
    return pointers.join(step, "to", "left").select("id", F.coalesce("next", "to").alias("to"))


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal integer ``keys``, from batches that are sorted by them."""
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        values = batch[keys].to_numpy()
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *changes.tolist(), len(batch)]):
            if start == stop:
                continue
            if held and (values[start] != last).any():
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:stop])
            last = values[start]
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and edges a-b, the least node of each node's component."""
    least = np.arange(size)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = new[new]
        if (new == least).all():
            return least
        least = new
