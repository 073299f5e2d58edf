"""Labels learned from hand-labelled notes: logistic regression over words and word pairs.

A note's label depends on its text alone: words are lower-cased runs of letters
and digits, so case and spacing do not matter. The model is fitted on a bounded
number of labelled notes and becomes a table of weights, one row per word or
pair. Labelling joins every distinct text's words to that table and adds up, so
each text is scored once, however many trades carry it, and in built-in
expressions only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.functions.text import tokens

#: Labelled notes the model is fitted on; more hardly change it.
MOST_NOTES = 10_000
#: Notes in which a word or pair has to occur before it counts.
LEAST_NOTES = 2
#: Steps of the fit, their size, and the pull of every weight towards zero.
STEPS, RATE, PULL = 150, 0.3, 1e-4


class NoteModel(NamedTuple):
    """The labels in order, their weights beforehand, and a table of (term, weights), one weight per label."""

    labels: list[str]
    prior: list[float]
    weights: DataFrame


def _terms(texts: DataFrame, key: str, text: Column) -> DataFrame:
    """(key, term): the distinct words and pairs of neighbouring words of every text."""
    words = texts.select(key, tokens(text).alias("words"))
    pairs = F.transform(F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b")),
                        lambda p: F.when(p["b"].isNotNull(), F.concat_ws(" ", p["a"], p["b"])))
    return words.select(key, F.explode(F.array_compact(F.array_distinct(F.concat("words", pairs)))).alias("term"))


def _fit(row: np.ndarray, term: np.ndarray, label: np.ndarray, terms: int, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights per term and label, and per label alone; ``row`` is sorted and every row has a term."""
    weights, prior = np.zeros((terms, labels)), np.zeros(labels)
    size, prior_size = np.full((terms, labels), 1e-8), np.full(labels, 1e-8)
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    truth = np.eye(labels)[label]
    for _ in range(STEPS):
        fit = np.add.reduceat(weights[term], begins) + prior
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        miss = (fit / fit.sum(axis=1, keepdims=True) - truth) / len(label)
        slope = np.column_stack([np.bincount(term, miss[row, k], terms) for k in range(labels)]) + PULL * weights
        size += slope ** 2
        prior_size += miss.sum(axis=0) ** 2
        weights -= RATE * slope / np.sqrt(size)
        prior -= RATE * miss.sum(axis=0) / np.sqrt(prior_size)
    return weights, prior


def train_note_classifier(labelled: DataFrame, text_col: str, label_col: str, most: int = MOST_NOTES) -> NoteModel:
    """Learn from ``most`` of the rows that have a text and a label, drawn by a hash of their text."""
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
            .orderBy(F.xxhash64("text", "label"), "text", "label").limit(most))
    key = F.struct(F.md5("text").alias("text"), "label").alias("row")
    seen = _terms(rows.select(key, "text"), "row", F.col("text")).toArrow()
    spark = labelled.sparkSession
    if not seen.num_rows:
        return NoteModel([], [], spark.createDataFrame([], "term string, weights array<double>"))
    keys = pc.binary_join_element_wise(pc.struct_field(seen["row"], 0), pc.struct_field(seen["row"], 1), " ")
    names, row = np.unique(keys.to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    labels, label = np.unique([name.split(" ", 1)[1] for name in names], return_inverse=True)
    terms, term, notes = np.unique(seen["term"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True, return_counts=True)
    # rare terms share one place, whose weight is not kept
    place = np.where(notes >= LEAST_NOTES, np.cumsum(notes >= LEAST_NOTES), 0)
    order = np.argsort(row, kind="stable")
    weights, prior = _fit(row[order], place[term][order], label, int(place.max()) + 1, len(labels))
    table = [(str(t), weights[p].tolist()) for t, p in zip(terms, place) if p]
    return NoteModel(labels.tolist(), prior.tolist(), spark.createDataFrame(table, "term string, weights array<double>"))


def predict_labels(model: NoteModel, df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` with the likeliest label of each row's text; other columns unchanged.

    A text without a known word gets the label that is likeliest beforehand. Ties go to the first
    label in alphabetical order. NULL texts, and all texts if nothing was
    learned, get NULL.
    """
    if not model.labels:
        return df.withColumn(out_col, F.lit(None).cast("string"))
    key = F.md5(F.col(text_col))
    texts = df.where(F.col(text_col).isNotNull()).select(key.alias("_text_key"), F.col(text_col).alias("_text")).distinct()
    fits = [(F.sum(F.col("weights")[i]) + prior).alias(f"_{i}") for i, prior in enumerate(model.prior)]
    scored = _terms(texts, "_text_key", F.col("_text")).join(model.weights, "term").groupBy("_text_key").agg(*fits)

    def likeliest(fit: list[Column]) -> Column:
        best = F.greatest(*fit) if len(fit) > 1 else fit[0]
        return F.coalesce(*(F.when(f == best, F.lit(label)) for f, label in zip(fit, model.labels)))

    labels = scored.select("_text_key", likeliest([F.col(f"_{i}") for i in range(len(fits))]).alias("_label"))
    label = F.when(F.col(text_col).isNotNull(), F.coalesce("_label", likeliest([F.lit(p) for p in model.prior])))
    return df.join(labels, key == F.col("_text_key"), "left").select(*(c for c in df.columns if c != out_col), label.alias(out_col))
