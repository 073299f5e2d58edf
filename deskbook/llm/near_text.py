"""Near-duplicate texts: b-bit MinHash signatures joined through a multi-index on their parts.

A signature has ``PARTS * PART`` MinHash values of 16 bits. Two signatures that
differ in fewer than ``PARTS * (ERRORS + 1)`` values must, by the pigeonhole
principle, have a part with at most ``ERRORS`` differing values. So a text is
indexed under every part with every choice of ``ERRORS`` values left out, and
all pairs below that distance meet under a common key. A pair of similarity 0.8
misses every key once in about 30,000 times; links are then confirmed on the
full shingle sets.

Copies never become pairs. Texts with equal shingle sets are one class; under
each key its members are first compared with the smallest one only, and after
that only with members that are still in another group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.components import components
from deskbook.llm.shared import flat, mixed, over_slices, shingles, stored, words

PARTS, PART, ERRORS = 6, 4, 1

#: Texts in one block when the members of a key are compared.
BLOCK = 512

_SEEDS = np.random.default_rng(811).integers(1, 2**63, (2, PARTS * PART, 1), dtype=np.uint64) | np.uint64(1)
_PLACES = np.arange(1, PARTS * PART + 1, dtype=np.uint64) << np.uint64(16)


def _index_keys(found: np.ndarray) -> np.ndarray:
    """The keys of a shingle set: each part of its signature with ``ERRORS`` values left out."""
    lows = np.concatenate([((found[i:i + 65536] ^ _SEEDS[0]) * _SEEDS[1]).min(axis=1, keepdims=True)
                           for i in range(0, len(found), 65536)], axis=1).min(axis=1)
    values = mixed((mixed(lows) & np.uint64(0xFFFF)) | _PLACES).reshape(PARTS, PART)
    kept = [values[:, list(c)].sum(axis=1, dtype=np.uint64) for c in combinations(range(PART), PART - ERRORS)]
    return mixed(np.concatenate(kept))


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """``key, n_shingles, set_id, index_keys`` of every text; the last two are null for an empty set."""
    def sign(part: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sets, keys = [], [], []
        for found in shingles(words(*flat(part.column(text))), width):
            sizes.append(len(found))
            sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            keys.append(_index_keys(found).view(np.int64) if len(found) else None)
        return pa.RecordBatch.from_arrays(
            [part.column(key), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], names=[key, "n_shingles", "set_id", "index_keys"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        over_slices(text, sign), f"`{key}` {kind}, n_shingles long, set_id binary, index_keys array<long>")


def _sets(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``doc, shingles``: the full set of every text."""
    def list_them(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [x.view(np.int64) for x in shingles(words(*flat(part.column(text))), width)]
        return pa.RecordBatch.from_arrays([part.column(key), pa.array(found, pa.list_(pa.int64()))],
                                          names=["doc", "shingles"])
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(over_slices(text, list_them), f"doc {kind}, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets share at least ``percent`` per cent of their union."""
    a, b = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join different groups of ``members`` (``index_key, doc, component``).

    Under each key, every member outside the largest group is compared with all
    members that are not in its own group. Both sides are dealt into blocks of
    about ``BLOCK`` texts, each pair of blocks is one small piece of work, and a
    text yields at most one link to each group, so no list of pairs arises.
    """
    counts = members.groupBy("index_key", "component").agg(F.count("*").alias("n"))
    mixed_keys = (counts.groupBy("index_key")
                  .agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                       F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("outside"))
                  .where("outside > 0")
                  .select("index_key", "main", F.ceil(F.col("all") / BLOCK).alias("all_blocks"),
                          F.ceil(F.col("outside") / BLOCK).alias("outside_blocks")))
    rows = members.join(stored(mixed_keys, "mixed-keys"), "index_key").join(sets, "doc")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    columns = ["index_key", "doc", "component", "shingles"]
    asking = rows.where("component <> main").select(
        *columns, F.lit(True).alias("asks"), block("outside_blocks").alias("i"), every("all_blocks").alias("j"))
    asked = rows.select(*columns, F.lit(False).alias("asks"), every("outside_blocks").alias("i"),
                        block("all_blocks").alias("j"))
    cells = (asking.unionByName(asked).withColumn("cell", F.xxhash64("index_key", "i", "j"))
             .select("cell", "doc", "component", "shingles", "asks")
             .repartition("cell").sortWithinPartitions("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end > start:
                    if waiting and waiting[0].column("cell")[0].as_py() != cell[start]:
                        yield _links_in_cell(pa.Table.from_batches(waiting), percent)
                        waiting = []
                    waiting.append(batch.slice(start, end - start))
        if waiting:
            yield _links_in_cell(pa.Table.from_batches(waiting), percent)

    kind = members.schema["doc"].dataType.simpleString()
    return cells.mapInArrow(compare, f"a {kind}, b {kind}")


def _links_in_cell(cell: pa.Table, percent: int) -> pa.RecordBatch:
    """For every asking text one link to each other group in which some asked text is similar enough."""
    asks = cell["asks"].to_numpy()
    lists = cell["shingles"].combine_chunks()
    at, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
    docs, (_, group) = cell["doc"], np.unique(cell["component"].to_numpy(), return_inverse=True)
    others, askers = np.flatnonzero(~asks), np.flatnonzero(asks)
    a, b = [], []
    if len(others) and len(askers):
        sizes = (at[1:] - at[:-1])[others]
        known, place = np.unique(np.concatenate([values[at[i]:at[i + 1]] for i in others]), return_inverse=True)
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for i in askers:
            own = values[at[i]:at[i + 1]]
            found = np.searchsorted(known, own).clip(max=len(known) - 1)
            mark = np.zeros(len(known), np.int32)
            mark[found[known[found] == own]] = 1
            both = np.add.reduceat(mark[place], begins)
            near = others[(100 * both >= percent * (sizes + len(own) - both)) & (group[others] != group[i])]
            for j in near[np.unique(group[near], return_index=True)[1]]:
                a.append(i)
                b.append(j)
    take = docs.combine_chunks().take
    return pa.RecordBatch.from_arrays([take(pa.array(a, pa.int64())), take(pa.array(b, pa.int64()))], names=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per key: ``key, n_shingles, component_id, kept``. The
    component is the smallest key reachable over links; that row is kept.
    Words are split at white space, with A-Z lower-cased. A text with fewer
    words than ``width`` counts as one shingle; null, empty and blank texts have
    none and are linked with nothing. Rows that repeat a key count as one text,
    the one with the most shingles; rows without a key are left out.
    """
    signed = stored(signatures(docs.where(F.col(key).isNotNull()), key, text, width), "signatures")
    signed = signed.withColumnRenamed(key, "doc")
    texts = signed.groupBy("doc").agg(F.max(F.struct("n_shingles", "set_id")).alias("best")).select("doc", "best.*")
    classes = stored(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc").alias("doc"), F.first("index_keys").alias("index_keys")),
        "text-classes")
    indexed = classes.select("doc", F.explode("index_keys").alias("index_key"))
    shared = stored(indexed.groupBy("index_key").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("index_key", "first"), "shared-keys")
    members = stored(indexed.join(shared, "index_key"), "index-members")

    needed = members.select("doc").distinct()
    sets = stored(_sets(docs.join(needed.withColumnRenamed("doc", key), key, "left_semi"), key, text, width)
                  .groupBy("doc").agg(F.max_by("shingles", F.size("shingles")).alias("shingles")), "shingle-sets")
    stars = stored(members.where("doc <> first").select(F.col("first").alias("a"), F.col("doc").alias("b"))
                   .distinct(), "first-pairs")
    links = stored(_confirmed(stars, sets, percent), "first-links")

    groups = components(links).withColumnRenamed("node", "doc")
    grouped = stored(members.join(groups, "doc", "left").select(
        "index_key", "doc", F.coalesce("component", "doc").alias("component")), "grouped-members")
    links = links.unionByName(stored(_links_between_groups(grouped, sets, percent), "other-links"))

    groups = components(links).withColumnRenamed("node", "first")
    same = classes.select("set_id", F.col("doc").alias("first"))
    return (texts.join(same, "set_id", "left").join(groups, "first", "left")
            .withColumn("component_id", F.coalesce("component", "first", "doc"))
            .select(F.col("doc").alias(key), "n_shingles", "component_id",
                    (F.col("doc") == F.col("component_id")).alias("kept")))
