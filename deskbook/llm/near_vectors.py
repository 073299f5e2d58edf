"""Near-duplicate embeddings: every pair compared, most of them on a few dimensions.

Vectors are rotated onto the principal axes of the whole table, so the leading
dimensions carry most of a product. Tiles of vectors are compared with each
other: the product over the leading dimensions comes first, and what the rest
can add is at most the product of the norms of the two remainders. Pairs that
cannot reach the threshold stop there; those that are left take in more
dimensions, and the last decide by their exact cosine.

A pair of tiles reports, for each vector, how many others it is linked with and
one link into each connected group, so dense regions make no list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.components import components
from deskbook.llm.shared import stored

TILE = 4096

#: Dimensions after which the bound is applied again.
STEPS = (20, 32, 48)

#: What the bounds allow for rounding in single precision.
SLACK = 1e-4


def usable(vector: str) -> Column:
    """True for a vector that has a direction: neither null nor zero, and every component finite."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``first, size, vector``: every usable vector once, with its smallest key and number of keys."""
    return (vectors.where(usable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("size")))


def _axes(classes: DataFrame, width: int) -> np.ndarray:
    """Principal axes of the unit vectors, strongest first; the driver receives one matrix per task."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())],
                                         names=["place", "value"])
    seen = classes.select("vector").mapInArrow(moments, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("value")).orderBy("place").toArrow()
    strength, axes = np.linalg.eigh(seen["value"].to_numpy().reshape(width, width))
    return axes[:, np.argsort(-strength)]


def _pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs whose cosine reaches ``threshold``, some rows of ``a`` at a time."""
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b)]
    x, y = ((u @ axes).astype(np.float32) for u in unit)
    steps = [s for s in STEPS if s < x.shape[1]] or [x.shape[1]]
    rest = [[np.sqrt((m[:, s:] ** 2).sum(axis=1)) for s in steps] for m in (x, y)]
    least = threshold - SLACK
    for start in range(0, len(x), 256):
        rows = slice(start, start + 256)
        product = x[rows, :steps[0]] @ y[:, :steps[0]].T
        i, j = np.nonzero(product + rest[0][0][rows, None] * rest[1][0] >= least)
        for cut in range(0, len(i), 1 << 17):
            p, q = i[cut:cut + (1 << 17)] + start, j[cut:cut + (1 << 17)]
            so_far = product[p - start, q]
            for k, (s, e) in enumerate(zip(steps, steps[1:]), 1):
                so_far = so_far + np.einsum("ij,ij->i", x[p, s:e], y[q, s:e])
                open_ = so_far + rest[0][k][p] * rest[1][k][q] >= least
                p, q, so_far = p[open_], q[open_], so_far[open_]
            near = np.einsum("ij,ij->i", unit[0][p], unit[1][q]) >= threshold
            yield p[near], q[near]


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """Group vectors by cosine similarity.

    Returns ``key, n_links, component_id, kept`` for every row: how many other
    rows have a cosine of at least ``threshold`` with it, the smallest key it
    reaches over such links, and whether that is its own. Null and zero vectors
    and those with null or non-finite components are linked with nothing, nor
    are vectors of different lengths with each other. Equal vectors are
    compared as one. Rows that repeat a key count as rows of their own.
    """
    classes = stored(distinct_vectors(vectors, key, vector).withColumn("width", F.size("vector")), "vector-classes")
    found = []
    for width, n in sorted((r["width"], r["count"]) for r in classes.groupBy("width").count().collect()):
        found.append(_links(classes.where(F.col("width") == width), width, n, threshold))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable(vector), F.col(vector).cast("array<double>")).alias("vector"))
    if not found:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = stored(links, "vector-links")
    counts = links.groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "first")
    groups = components(links.where("a <> b")).withColumnRenamed("node", "first")
    judged = stored(classes.drop("width").join(counts, "first", "left").join(groups, "first", "left").select(
        "vector", "first", (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id")), "judged-vectors")
    return rows.join(judged, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))


def _links(classes: DataFrame, width: int, n: int, threshold: float) -> DataFrame:
    """``a, b, n`` for vectors of one length: vector ``a`` has ``n`` links, one of which leads to ``b``'s group."""
    shared = classes.sparkSession.sparkContext.broadcast(_axes(classes, width))
    tiles = -(-n // TILE)
    dealt = classes.withColumn("tile", F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("int"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": [rows["tile"].iat[0]], "ids": [rows["first"].to_numpy(np.int64).tobytes()],
                             "sizes": [rows["size"].to_numpy(np.int64).tobytes()],
                             "values": [np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes()]})

    packed = stored(dealt.select("tile", "first", "size", "vector").groupBy("tile").applyInPandas(
        pack, "tile int, ids binary, sizes binary, values binary"), "vector-tiles")
    left = packed.withColumn("other", F.explode(F.sequence("tile", F.lit(tiles - 1))))
    right = packed.withColumnRenamed("tile", "other").withColumn("tile", F.explode(F.sequence(F.lit(0), "other")))

    def compare(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
        if one.empty or two.empty:
            return empty
        same = one["tile"].iat[0] == one["other"].iat[0]
        ids, sizes, values = ([np.frombuffer(t[c].iat[0], kind) for t in ((one,) if same else (one, two))]
                              for c, kind in (("ids", np.int64), ("sizes", np.int64), ("values", np.float64)))
        shift = 0 if same else len(ids[0])
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        first, last = values[0].reshape(-1, width), values[-1].reshape(-1, width)
        for p, q in _pairs(first, last, shared.value, threshold):
            q = q + shift
            if same:
                p, q = p[p < q], q[p < q]
            np.add.at(links, p, sizes[q])
            np.add.at(links, q, sizes[p])
            while True:  # join the groups at both ends of every link
                low = np.minimum(group[p], group[q])
                if (group[p] == low).all() and (group[q] == low).all():
                    break
                np.minimum.at(group, group[p], low)
                np.minimum.at(group, group[q], low)
                while (group[group] != group).any():
                    group = group[group]
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]], "n": links[linked]}) if len(linked) else empty

    return left.groupBy("tile", "other").cogroup(right.groupBy("tile", "other")).applyInPandas(
        compare, "a long, b long, n long")
