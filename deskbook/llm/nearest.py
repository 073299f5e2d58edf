"""Approximate nearest neighbours from a navigable small-world graph per shard.

The table is dealt into shards of a fixed size. Each shard's graph has layers:
all its vectors at the bottom and ever fewer above, every vector linked with a
few near but mutually distant ones. A search walks down the layers and keeps the
best vectors found so far; its answers from all shards are merged. A shard is
stored as one row of flat arrays, and searches run for many queries at a time.

The largest inner product becomes the smallest distance once every vector has
one more component that brings all to the same length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.llm.near_vectors import usable
from deskbook.llm.shared import stored

SHARD, QUERY_BLOCK = 8192, 2048

#: Links of a vector at the bottom and above, and how many candidates inserting and searching keep.
LINKS, UPPER_LINKS, BUILD_BEAM, SEARCH_BEAM = 32, 16, 64, 160


class Graph(NamedTuple):
    """Vectors of equal length, and for each layer every vector's links (-1: none)."""

    points: np.ndarray
    layers: list[np.ndarray]


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """For each query the best ``beam`` vectors that a walk from ``start`` finds, best first (-1: none)."""
    m, at_once = len(queries), 1 if beam == 1 else 4
    rows = np.arange(m)[:, None]
    seen = np.zeros((m, len(points)), np.int32)
    ids = np.full((m, beam), -1)
    ids[:, 0] = start
    near = np.full((m, beam), -np.inf, np.float32)
    near[:, 0] = np.einsum("md,md->m", queries, points[start])
    seen[rows, ids[:, :1]] = -1
    done = np.zeros((m, beam), bool)
    while True:
        waiting = np.where(done | (ids < 0), -np.inf, near)
        chosen = np.argsort(-waiting, axis=1)[:, :at_once]
        live = np.take_along_axis(waiting, chosen, 1) > -np.inf
        if not live.any():
            return ids
        np.put_along_axis(done, chosen, np.take_along_axis(done, chosen, 1) | live, 1)
        around = np.where(live[:, :, None], links[np.take_along_axis(ids, chosen, 1)], -1).reshape(m, -1)
        fresh = (around >= 0) & (seen[rows, around] == 0)
        r, c = np.nonzero(fresh)
        seen[r, around[r, c]] = c + 1
        first = seen[r, around[r, c]] == c + 1  # a vector met twice in this step counts once
        r, c = r[first], c[first]
        seen[r, around[r, c]] = -1
        new = np.full(around.shape, -np.inf, np.float32)
        new[r, c] = np.einsum("nd,nd->n", queries[r], points[around[r, c]])
        all_near = np.concatenate([near, new], axis=1)
        order = np.argsort(-all_near, axis=1)[:, :beam]
        near = np.take_along_axis(all_near, order, 1)
        ids = np.where(near > -np.inf, np.take_along_axis(np.concatenate([ids, around], axis=1), order, 1), -1)
        done = np.take_along_axis(np.concatenate([done, np.zeros(new.shape, bool)], axis=1), order, 1)


def _choose(points: np.ndarray, nodes: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links per node: first those nearer to it than to a link already chosen, then the nearest."""
    found = np.where(found == nodes[:, None], -1, found)
    there = points[found]
    near = np.where(found >= 0, np.einsum("md,mcd->mc", points[nodes], there), -np.inf)
    order = np.argsort(-near, axis=1)
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    again = np.zeros(found.shape, bool)
    by_id = np.argsort(found, axis=1, kind="stable")
    ordered = np.take_along_axis(found, by_id, 1)
    np.put_along_axis(again, by_id, np.concatenate([np.zeros((len(found), 1), bool), ordered[:, 1:] == ordered[:, :-1]], 1), 1)
    found = np.where(again, -1, found)
    there = points[found]
    between = there @ there.transpose(0, 2, 1)
    kept = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        nearest = np.where(kept, between[:, k], -np.inf).max(axis=1)
        kept[:, k] = (found[:, k] >= 0) & (near[:, k] > nearest)
    order = np.argsort(np.where(found < 0, 2, ~kept), axis=1, kind="stable")[:, :most]
    out = np.full((len(nodes), most), -1)
    out[:, :order.shape[1]] = np.take_along_axis(found, order, 1)
    return out


def build(points: np.ndarray) -> Graph:
    """Insert all vectors (rows in random order) in growing batches."""
    n = len(points)
    rng = np.random.default_rng(n)
    level = np.floor(-np.log(1 - rng.random(n)) / np.log(UPPER_LINKS)).astype(int)
    level[0] = level.max()  # the first vector is where every walk begins
    layers = [np.full((n, LINKS if k == 0 else UPPER_LINKS), -1) for k in range(level.max() + 1)]
    size = 1
    while size < n:
        batch = np.arange(size, min(n, size + max(1, min(512, size // 2))))
        start = np.zeros(len(batch), int)
        for k in range(len(layers) - 1, -1, -1):
            member = level[batch] >= k
            for own, beam in ((~member, 1), (member, BUILD_BEAM)):
                if own.any():
                    found = _walk(points, layers[k], points[batch[own]], start[own], beam)
                    start[own] = found[:, 0]
                    if beam > 1:
                        nodes, links = batch[own], layers[k]
                        beside = points[nodes] @ points[nodes].T
                        nearest = nodes[np.argsort(-beside, axis=1)[:, :UPPER_LINKS]]
                        links[nodes] = _choose(points, nodes, np.concatenate([found, nearest], 1), links.shape[1])
                        _link_back(points, links, nodes)
        size += len(batch)
    return Graph(points, layers)


def _link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Let the vectors that ``nodes`` link to link back, as far as they have room for them."""
    to, by = links[nodes].ravel(), np.repeat(nodes, links.shape[1])
    to, by = to[to >= 0], by[to >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", points[to], points[by]), to))
    to, by = to[order], by[order]
    target, first, count = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(first, count)
    room = place < links.shape[1]
    new = np.full((len(target), min(links.shape[1], count.max())), -1)
    new[np.repeat(np.arange(len(target)), count)[room], place[room]] = by[room]
    links[target] = _choose(points, target, np.concatenate([links[target], new], 1), links.shape[1])


def search(graph: Graph, queries: np.ndarray, beam: int = SEARCH_BEAM) -> np.ndarray:
    """Positions of the best vectors found for each query (-1: none); all of them if there are at most ``beam``."""
    if len(graph.points) <= beam:
        return np.tile(np.arange(len(graph.points)), (len(queries), 1))
    found = []
    for part in np.array_split(queries, max(1, len(queries) // 256)):
        start = np.zeros(len(part), int)
        for links in graph.layers[:0:-1]:
            start = _walk(graph.points, links, part, start, 1)[:, 0]
        found.append(_walk(graph.points, graph.layers[0], part, start, beam))
    return np.concatenate(found)


def index_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", copies: int = 21) -> DataFrame:
    """Build the graphs: one row per shard with ``width, shard, ids, values, links, layers``.

    Equal vectors are one point of a graph, which carries their ``copies``
    smallest keys; a search for the nearest ``copies - 1`` needs no more.
    """
    rows = vectors.where(usable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    by_id = Window.partitionBy("vector").orderBy("id")
    points = stored(rows.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= copies)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "graph-points")
    shards = max(1, -(-points.count() // SHARD))

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["order"].to_numpy())]
        values = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        square = (values**2).sum(axis=1)
        points = np.column_stack([values, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)
        layers = build(points).layers
        ids = np.full((len(rows), copies), -1, np.int64)
        for i, own in enumerate(rows["ids"]):
            ids[i, :len(own)] = own
        has = np.array([[j < len(own) for j in range(copies)] for own in rows["ids"]])
        return pd.DataFrame({
            "width": [values.shape[1]], "shard": [rows["shard"].iat[0]], "ids": [ids.tobytes()], "has": [has.tobytes()],
            "values": [values.tobytes()], "layers": [len(layers)],
            "links": [b"".join(x.astype(np.int32).tobytes() for x in layers)]})

    return stored(points.withColumns({"width": F.size("vector"), "order": F.xxhash64("vector", F.lit(1)),
                                      "shard": F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")})
                  .groupBy("width", "shard").applyInPandas(
        make, "width int, shard int, ids binary, has binary, values binary, layers int, links binary"), "graphs")


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
            k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query row.

    Returns ``query_id, rank, key, score``, nearest first, ties to the smaller
    key. A query never finds its own key. ``score`` is the exact product of the
    original vectors. Null and zero vectors and those with null or non-finite
    components neither ask nor answer, and only vectors of the query's length answer.
    """
    graphs = index_vectors(vectors, key, vector, k + 1)
    asked = stored(vectors.where(is_query & usable(vector)).select(
        F.col(key).alias("query_id"), F.col(vector).cast("array<double>").alias("vector")).distinct(), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumns({"width": F.size("vector"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")})
    # every block of queries visits every shard
    visits = asked.join(F.broadcast(graphs.groupBy("width").agg(F.collect_list("shard").alias("shards"))), "width").select(
        "query_id", "vector", "width", "block", F.explode("shards").alias("shard"))
    held = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def look(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
        row = shard.iloc[0]
        values = np.frombuffer(row["values"]).reshape(-1, row["width"])
        n = len(values)
        ids, has = np.frombuffer(row["ids"], np.int64).reshape(n, -1), np.frombuffer(row["has"], bool).reshape(n, -1)
        flat, layers = np.frombuffer(row["links"], np.int32), []
        for width in [LINKS] + [UPPER_LINKS] * (row["layers"] - 1):
            layers.append(flat[:n * width].reshape(n, width))
            flat = flat[n * width:]
        square = (values**2).sum(axis=1)
        points = np.column_stack([values, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        found = search(Graph(points, layers), np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32))
        out = []
        for query, q, at in zip(queries["query_id"], asked, found):
            at = at[at >= 0]
            score = np.repeat(values[at] @ q, has.shape[1])[has[at].ravel()]
            own = ids[at][has[at]]
            score, own = score[own != query], own[own != query]
            best = np.lexsort((own, -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "id": own[best], "score": score[best]}))
        return pd.concat(out)

    found = held.groupBy("width", "shard", "block").cogroup(visits.groupBy("width", "shard", "block")).applyInPandas(
        look, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
