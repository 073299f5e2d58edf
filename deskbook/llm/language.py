"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskbook.llm.shared import flat, over_slices, schema_with, slices, with_columns

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class LanguageModel(NamedTuple):
    """Languages, their log priors, and log P(bucket | language), one row per language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(len(out)):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _grams(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every character, by order; where each text begins; its letters.

    Characters that are no letters count as one blank; an n-gram of blanks only,
    or one that runs into the next text, has the bucket past the last.
    """
    data, at = flat(column)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    at = leads[at]
    chars = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    letters = np.concatenate([[0], np.cumsum(chars > 0)])
    found = []
    for n in ORDERS:
        size = max(0, len(chars) - n + 1)
        mix, some = np.full(size, n * 0x27D4EB2F, np.uint32), np.zeros(size, bool)
        for k in range(n):
            part = chars[k:k + size]
            mix = (mix ^ part) * _FACTORS[k]
            mix ^= mix >> np.uint32(15)
            some |= part > 0
        bucket = np.full(len(chars), BUCKETS, np.int32)
        bucket[:size] = np.where(some, mix & np.uint32(BUCKETS - 1), BUCKETS)
        for k in range(1, n):
            ends = at[1:] - k
            bucket[ends[ends >= 0]] = BUCKETS
        found.append(bucket)
    return found, at, letters[at[1:]] - letters[at[:-1]]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 4000,
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from labelled texts; rows without text or label are ignored.

    At most about ``per_language`` texts of each language are read, drawn at
    random: more would not change the estimates. Counting is spread over the
    cluster; the driver receives one row per language and bucket.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1), np.float32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, at, _ = _grams(part.column("text"))
                for i, name in enumerate(part.column("lang").to_pylist()):
                    own = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    for b in buckets:
                        own += np.bincount(b[at[i]:at[i + 1]], minlength=BUCKETS + 1)
        for name, own in counts.items():
            some = np.flatnonzero(own[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(own[some])],
                names=["lang", "bucket", "n"])

    drawn = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=7)
    seen = (drawn.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(sizes)
    counts = np.zeros((len(languages), BUCKETS))
    row = {name: i for i, name in enumerate(languages)}
    counts[[row[x] for x in seen["lang"].to_pylist()], seen["bucket"].to_numpy()] = seen["n"].to_numpy()
    counts += smoothing
    weights = np.zeros((len(languages), BUCKETS + 1), np.float32)
    weights[:, :BUCKETS] = np.log(counts / counts.sum(axis=1, keepdims=True))
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), weights)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score``, replacing columns of those names.

    ``score`` is the posterior probability of the language. A text that is null
    or has no letter gets ``und`` and 0, as does every text if the model has no
    language. Ties go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(part: pa.RecordBatch) -> pa.RecordBatch:
        languages, prior, weights = shared.value
        buckets, at, letters = _grams(part.column(text))
        names, best = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
        if languages:
            fit = np.empty((part.num_rows, len(languages)))
            for k, own in enumerate(weights):
                total = np.zeros(len(at) and at[-1] + 1)
                np.cumsum(sum(own[b] for b in buckets), out=total[1:], dtype=np.float64)
                # the orders overlap, so together they count as one reading of the text
                fit[:, k] = prior[k] + (total[at[1:]] - total[at[:-1]]) / len(ORDERS)
            top = fit.argmax(axis=1)
            best = np.where(letters > 0, 1 / np.exp(fit - fit.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            names = [languages[k] if n else UNDETERMINED for k, n in zip(top, letters)]
        return with_columns(part, lang_pred=pa.array(names, pa.string()), score=pa.array(best))

    return docs.mapInArrow(over_slices(text, label), schema_with(docs, [], lang_pred=T.StringType(),
                                                                  score=T.DoubleType()))


def fold(key: str, parts: int) -> Column:
    """A stable split of rows into ``parts`` by their key's text; a null key is in part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))
