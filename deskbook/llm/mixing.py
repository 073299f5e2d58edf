"""Mixing sources to target weights by Pareto order sampling, in Spark expressions only.

A source that should give 1.3 times its words gives every document once, and
30% of its words a second time. Which documents come again is decided by order
sampling: each draws a uniform number u and is ranked by the odds u / (1 - u)
divided by the odds of its inclusion probability; the first in that order are
taken until the source's words reach the target. The odds of inclusion are in
proportion to a document's words, so long documents are likelier to come again
than short ones, which a mix counted in words would otherwise favour.

The order is never sorted as a whole. Documents are counted into bins of the
rank, the bin where a source's target falls is found from the bins' sums, and
only the documents of that bin are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskbook.llm.shared import WORD, stored

BINS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, texts, target`` from rows of ``source, size``.

    Sources in code point order, null last, take the ``weights`` in turn, and
    share ``share`` times all sizes in that proportion. A target stops at
    ``most`` times its source's size and the excess goes to the others, so every
    target is the smaller of that limit and a common level times the weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("texts")).withColumn("weight", weight)
    # those that reach their limit first are settled first; the others share what remains
    settled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = settled.rowsBetween(Window.unboundedPreceding, -1), settled.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # the level rises while sources reach their limit and falls after that, so the common one is the highest
    return (sources.withColumn("limit", F.col("source_size") * float(most)).withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(Window.partitionBy()) * F.col("weight")))
            .select("source", "source_size", "texts", "target"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns ``key, source, size, source_size, target, copies, taken`` for every
    row; ``size`` counts the words, ``taken`` is ``size * copies``, and a
    source's ``taken`` words miss its target by less than one document. Null
    texts have size 0 and are not taken; null sources form one source. Ties in
    the draw, such as rows that repeat a key, are ordered by size. The result
    depends on keys, texts and ``seed`` alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), size.alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, share, most).withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
        "part": F.greatest(F.lit(0.0), F.col("target") - F.col("source_size") * F.when(
            F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)),
    }), "targets")

    u = (F.pmod(F.xxhash64("doc", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.col("part") / F.col("source_size")
    # a document of mean size has the odds that all would have if sizes were equal
    rank = (u / (1 - u)) / (chance / (1 - chance) * F.col("size") * F.col("texts") / F.col("source_size"))
    joined = sized.join(targets.withColumnRenamed("source", "target_source"),
                        F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    ranked = (joined.withColumn("rank", F.when((F.col("part") > 0) & (F.col("size") > 0), rank))
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)))

    bins = (ranked.where("bin IS NOT NULL").groupBy("source", "bin")
            .agg(F.sum("size").alias("words"), F.first("part").alias("part")))
    so_far = Window.partitionBy("source").orderBy("bin")
    cut = (bins.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
           .where("before < part AND before + words >= part")
           .select(F.col("source").alias("cut_source"), F.col("bin").alias("cut"), (F.col("part") - F.col("before")).alias("room")))
    placed = ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")

    edge = placed.where("bin = cut")
    in_order = Window.partitionBy("source").orderBy("rank", "size", "doc")
    # the document across the edge is taken if that brings the source nearer to its target
    edge = edge.withColumn("extra", (F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
                                     - F.col("size") / 2 <= F.col("room")).cast("long"))
    others = placed.where("NOT (bin <=> cut) OR bin IS NULL").withColumn(
        "extra", F.coalesce((F.col("bin") < F.coalesce("cut", F.lit(BINS + 1))).cast("long"), F.lit(0)))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).cast("long")
    return (others.unionByName(edge).withColumn("copies", copies)
            .select(F.col("doc").alias(key), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
