"""Near-duplicate embeddings by sign hashes of random hyperplanes.

Equal vectors are first joined into one class. Each class gets a code in every
hash table: the signs of its products with the table's random planes. Vectors
that share a code in any table are compared exactly, in double precision. A pair
that meets in several tables is counted in the first of them only, so links are
counted without ever being listed. Buckets that are too large for one task are
cut into blocks, and every pair of blocks is a task of its own.

Of two vectors at a cosine of 0.9, one sign agrees with probability 0.856. Planes
are added with the number of vectors, so that buckets keep their size, and tables
with the planes, so that such a pair is missed with a probability of 0.0005 at
most; closer vectors are missed less. Tenfold the vectors then meet less than
twice as many others each.

A vector that is null, zero, or holds null or non-finite components links with
nothing. Vectors of different length are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import complete_groups, components, join_measured, local_components, ship_package
from eventide.session import materialize

LEAST_COSINE = 0.9
MISSED = 0.0005
# Vectors that an average bucket holds; with fewer than a thousand times as many, LEAST_PLANES decides.
BUCKET = 100
LEAST_PLANES = 10
# Vectors of one bucket that are compared in one task at a time.
BLOCK = 1_000
SEED = 20_240_229


@F.pandas_udf(T.BinaryType())
def _digest(vectors: pd.Series) -> pd.Series:
    """A digest of each vector's bytes, null for those that can't be compared."""

    def one(vector: np.ndarray | None) -> bytes | None:
        if vector is None:
            return None
        x = np.array(vector, dtype=np.float64)  # null components become NaN
        return xxhash.xxh3_128_digest((x + 0.0).tobytes()) if np.isfinite(x).all() and x.any() else None

    return pd.Series([one(x) for x in vectors], dtype=object)


def hash_tables(vectors: int) -> tuple[int, int]:
    """Planes of a table and number of tables for that many different vectors."""
    planes = max(LEAST_PLANES, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    agree = (1 - math.acos(LEAST_COSINE) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log1p(-agree))


def _codes(planes: int, tables: int):
    """A function that gives a vector's code in each table; its length is part of the codes."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def run(vectors: pd.Series) -> pd.Series:
        normals: dict[int, np.ndarray] = {}

        def one(vector: np.ndarray) -> np.ndarray:
            size = len(vector)
            if size not in normals:
                normals[size] = np.random.default_rng(SEED + size).standard_normal((size, tables * planes))
            signs = (np.asarray(vector, dtype=np.float64) @ normals[size] > 0).reshape(tables, planes)
            return signs @ (1 << np.arange(planes)) + (size % 2**20 << planes)

        return pd.Series([one(x) for x in vectors], dtype=object)

    return run


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each vector within its bucket, and the least vector it is connected with there."""
    for group in complete_groups(batches, ["table", "code", "left", "right"]):
        if len(group) < 2:
            continue
        vectors = np.stack(group["vector"].to_list()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # else squares may overflow
        vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= LEAST_COSINE, 1))
        table = int(group["table"].iloc[0])
        if group["left"].iloc[0] != group["right"].iloc[0]:  # pairs inside a block have their own task
            block = group["block"].to_numpy()
            across = block[a] != block[b]
            a, b = a[across], b[across]
        if table and len(a):
            codes = np.stack(group["codes"].to_list())[:, :table]
            new = np.ones(len(a), dtype=bool)
            for k in range(table):
                new &= codes[a, k] != codes[b, k]
            a, b = a[new], b[new]
        if not len(a):
            continue
        ids, sizes = group["id"].to_numpy(), group["copies"].to_numpy()
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order, kind="stable")
        links = np.bincount(a, sizes[b], len(ids)) + np.bincount(b, sizes[a], len(ids))
        least = ids[order][local_components(len(ids), place[a], place[b])[place]]
        found = links > 0
        yield pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64), "least": least[found]})


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) of every vector."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    digests = materialize(rows.select("id", _digest("vector").alias("digest")), "vector-digests")
    classes = digests.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = materialize(classes, "vector-classes")
    distinct = rows.join(classes.select("id", "copies"), "id").dropDuplicates(["id"])
    coded = materialize(distinct.withColumn("codes", _codes(*hash_tables(classes.count()))("vector")), "vector-codes")

    buckets = coded.select("id", F.posexplode("codes").alias("table", "code")).groupBy("table", "code").agg(F.count("*").alias("n"))
    large = materialize(buckets.where(F.col("n") > BLOCK), "large-buckets")
    large = large.select(F.struct("table", "code").alias("bucket"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = coded.select("*", F.posexplode("codes").alias("table", "code")).withColumn("bucket", F.struct("table", "code"))
    members = join_measured(members, large, "bucket", F.lit(48)).drop("bucket")
    blocks = F.coalesce("blocks", F.lit(1))
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    members = members.select("*", other.alias("other")).select(
        "table", "code", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "block", "id", "copies", "vector", "codes",
    )
    keys = ["table", "code", "left", "right"]
    compared = members.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_compare, "id long, links long, least long")
    compared = materialize(compared, "vector-links")

    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(compared.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = classes.join(links, "id", "left").join(joined, "id", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    result = digests.join(materialize(found, "vector-results"), "digest", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
