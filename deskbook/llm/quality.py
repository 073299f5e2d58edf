"""Document quality by hierarchical empirical Bayes over hosts and paths.

A classifier reads each document by itself. How good a site's documents are on
the whole says more about a borderline one, but a site with three documents
says little. So each host's rate of good documents is shrunk towards the rate
of all, each path's towards its host's, by as much as their number and the
spread between sites justify, and the document's own evidence is added to it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import flat, over_slices, stored, words

FEATURES = 256 + 3


class QualityModel(NamedTuple):
    """Weights of a logistic regression (the last one is the intercept) and the share of good rows it saw."""

    weights: np.ndarray
    prior: float


def _features(column: pa.Array) -> np.ndarray:
    """Per text the share of each byte (as a root), of distinct words, the mean word length, and 1."""
    data, at = flat(column)
    sizes = np.diff(at)
    out = np.zeros((len(sizes), FEATURES))
    text = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(text * 256 + data, minlength=256 * len(sizes)).reshape(-1, 256)
    out[:, :256] = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    w = words(data, at)
    number = np.diff(w.first)
    for i, (start, end) in enumerate(zip(w.first[:-1], w.first[1:])):
        if end > start:
            out[i, 256] = len(np.unique(w.hash[start:end])) / np.sqrt(end - start) / np.sqrt(min(end - start, 200))
    letters = np.concatenate([[0], np.cumsum(w.end - w.start)])
    out[:, 257] = (letters[w.first[1:]] - letters[w.first[:-1]]) / np.maximum(number, 1) / 10
    out[:, 258] = 1
    return out


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          most: int = 20000, penalty: float = 1e-3) -> QualityModel:
    """Fit the document classifier on a random draw of about ``most`` rows of ``labels`` at most.

    The draw comes before the join, so it is small enough to broadcast and no text is shuffled.
    Rows without key, text or label are ignored, and a repeated key counts once. With no row, or only
    one class, every text gets the same evidence. The driver receives the features of the draw, about 20 MB.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    total = usable.count()
    draw = usable.sample(min(1.0, most / total), seed=5) if total else usable
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(draw), "key")

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("key"), part.column("label"),
             pa.array(list(_features(part.column("text")).astype(np.float32)), pa.list_(pa.float32()))],
            names=["key", "label", "features"])

    kind = rows.schema["key"].dataType.simpleString()
    drawn = rows.mapInArrow(over_slices("text", measure), f"key {kind}, label double, features array<float>"
                            ).dropDuplicates(["key"]).toArrow()
    y = drawn["label"].to_numpy()
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(FEATURES), float(y.mean()) if len(y) else 0.5)
    x = np.array(drawn["features"].to_pylist(), float)
    weights = np.zeros(FEATURES)
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) / len(y) + penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(FEATURES)
        weights -= np.linalg.solve(bend, slope)
    return QualityModel(weights, float(y.mean()))


def _pull(groups: DataFrame, number: str, centre: Column) -> float:
    """How many documents the prior weighs, from the spread of the groups' rates around ``centre``."""
    rate = F.col("good") / F.col(number)
    inside, spread = groups.agg(F.avg(centre * (1 - centre)),
                                F.sum(F.col(number) * F.pow(rate - centre, 2)) / F.sum(number)).first()
    return min(max((inside or 0.0) / max(spread or 0.0, 1e-9) - 1, 1.0), 1e4)


def assess(docs: DataFrame, model: QualityModel, host: Column, path: Column, key: str = "doc_id", text: str = "text",
           least: float = 0.5) -> DataFrame:
    """Returns ``key, document_score, site_score, quality, kept`` for every row.

    ``document_score`` is the classifier's probability, ``site_score`` the
    shrunk rate of good documents under the row's host and path (itself left
    out), ``quality`` both together; ``kept`` says whether that is at least
    ``least``. Null hosts form one host, null paths one path of their host.
    Null, empty and blank texts carry no evidence of quality and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        x = _features(part.column("text"))
        p = np.where(x[:, 257] > 0, 1 / (1 + np.exp(-np.clip(x @ shared.value.weights, -30, 30))), 0.0)
        return pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(p)], names=["doc", "host", "path", "p"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                       F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text).alias("text"))
    scored = stored(rows.mapInArrow(over_slices("text", score), f"doc {kind}, host string, path string, p double"),
                    "document-scores")

    paths = stored(scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("host_n"))
    mean = F.lit(hosts.agg(F.sum("good") / F.sum("host_n")).first()[0] or 0.0)
    pull = _pull(hosts, "host_n", mean)
    hosts = hosts.select("host", ((F.col("good") + pull * mean) / (F.col("host_n") + pull)).alias("host_rate"))
    sites = stored(paths.join(hosts, "host"), "sites")
    pull = _pull(sites, "n", F.col("host_rate"))

    site = (F.col("good") - F.col("p") + pull * F.col("host_rate")) / (F.col("n") - 1 + pull)
    site = F.least(F.greatest(site, F.lit(1e-6)), F.lit(1 - 1e-6))
    prior = min(max(model.prior, 1e-6), 1 - 1e-6)
    odds = F.col("p") / (1 - F.col("p")) * ((1 - prior) / prior) * F.col("site_score") / (1 - F.col("site_score"))
    return (scored.join(sites, ["host", "path"]).withColumn("site_score", site)
            .withColumn("quality", odds / (1 + odds))
            .select(F.col("doc").alias(key), F.col("p").alias("document_score"), "site_score", "quality",
                    (F.col("quality") >= least).alias("kept")))
