"""Collocations: phrases whose words stand together more often than apart, by dynamic itemset counting.

A phrase can only be frequent if the two phrases one word shorter inside it
are. The texts are dealt into shards that are scanned in turn, again and again.
Words are counted from the start; a longer phrase is counted from the first
shard after both of its parts have reached the threshold, so lengths are
counted side by side instead of one after another. Each phrase is counted for
one full cycle of shards, wherever it began, and then its count is exact.

Which phrases have reached the threshold, and when, is kept as one byte per
place of a table that all tasks hold. Phrases that share a place only cause
others to be counted early or in vain: the beginning of a phrase's cycle is
still the same in every shard, so no count is wrong and none is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskbook.llm.shared import Words, flat, mixed, slices, stored, words

UNLABELLED = "und"

#: Places of the table of frequent phrases: as the amount of text asks for, up to 16 MB.
MOST_PLACES = 1 << 24

#: Bytes between words, and bytes that no phrase crosses.
_BLANK, _BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"

_SEPARATORS, _ENDS = np.zeros(256, bool), np.zeros(256, bool)
_SEPARATORS[list(_BLANK + _BREAK)] = True
_ENDS[list(_BREAK)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)

_COUNTS = "lang string, phrase string, length int, begun int, n long"


def _phrases(data: np.ndarray, at: np.ndarray, langs: list[str], longest: int
             ) -> tuple[Words, np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """The words, the text of each, and for every length the phrases' hashes and whether a phrase starts there."""
    w = words(data, at, _SEPARATORS)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(w.first))
    codes = {x: mixed(np.array([zlib.crc32(x.encode())], np.uint64) + _STEP)[0] for x in set(langs)}
    owner = np.array([codes[x] for x in langs], np.uint64)[doc]
    breaks = np.concatenate([[0], np.cumsum(_ENDS[data])])[w.start]

    def by_length() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        runs, whole = w.hash, np.ones(len(w.hash), bool)
        joined = (breaks[1:] == breaks[:-1]) & (doc[1:] == doc[:-1])
        for n in range(1, longest + 1):
            if n > 1:
                runs = mixed(runs[:-1] * _STEP + w.hash[n - 1:])
                whole = whole[:-1] & joined[n - 2:]
            yield n, mixed(runs ^ owner[:len(runs)]), whole
            if len(runs) < 2:
                return

    return w, doc, by_length()


def _texts(data: np.ndarray, w: Words, start: np.ndarray, n: int) -> pa.Array:
    """The ``n`` words from each of the places ``start``, joined by single spaces."""
    place = (start[:, None] + np.arange(n)).ravel()
    last = np.arange(len(place)) % n == n - 1
    length = w.end[place] - w.start[place]
    ends = np.cumsum(length + ~last)
    begins = ends - length - ~last
    at = np.arange(ends[-1] if len(ends) else 0)
    letters = data[np.minimum(at + np.repeat(w.start[place] - begins, length + ~last), len(data) - 1)]
    letters[ends[~last] - 1] = 0x20
    offsets = np.concatenate([[0], ends[last]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                     shards: int = 2) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns (lang, phrase, length, n) and the number of all words per language
    (lang, words). A-Z count as a-z; phrases do not cross punctuation or line
    ends, and overlapping occurrences all count. Null texts are empty, a null
    language is ``und``.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNLABELLED)).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # no more than a tenth of all words can begin a frequent phrase, so a quarter as many places as words is ample
    table = np.zeros(min(MOST_PLACES, max(1 << 10, 1 << int(size // 15).bit_length())), np.uint8)
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))
    context = docs.sparkSession.sparkContext

    def count(step: int, shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reached = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    data, at = flat(part.column("text"))
                    data, langs = _LOWER[data], part.column("lang")
                    w, doc, lengths = _phrases(data, at, langs.to_pylist(), longest)
                    parts = None
                    for n, codes, whole in lengths:
                        begun = np.zeros(len(codes), np.uint8)
                        if n > 1:
                            whole = whole & (parts[:-1] > 0) & (parts[1:] > 0)
                            begun = np.maximum(parts[:-1], parts[1:])
                        now = np.flatnonzero(whole & (begun <= step) & (begun + shards > step))
                        parts = reached[(codes % np.uint64(len(reached))).astype(np.int64)]
                        if len(now):
                            _, some, number = np.unique(codes[now], return_index=True, return_counts=True)
                            some = now[some]
                            yield pa.RecordBatch.from_arrays(
                                [langs.take(pa.array(doc[some])), _texts(data, w, some, n), pa.array(np.full(len(some), n, np.int32)),
                                 pa.array(begun[some].astype(np.int32)), pa.array(number)],
                                names=["lang", "phrase", "length", "begun", "n"])
        return run

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column("phrase"))
            w, _, lengths = _phrases(data, at, batch.column("lang").to_pylist(), longest)
            own, out = np.diff(w.first), np.zeros(batch.num_rows, np.uint64)
            for n, codes, _ in lengths:
                out[own == n] = codes[w.first[:-1][own == n]]
            yield pa.RecordBatch.from_arrays([pa.array((out % np.uint64(len(table))).astype(np.int32))], names=["place"])

    counts, complete, step = None, [], 0
    while True:
        shared = context.broadcast(table)
        new = rows.where(shard == step % shards).mapInArrow(count(step, shared), _COUNTS)
        if counts is not None:
            new = new.unionByName(counts.where(F.col("begun") > step - shards))
        counts = stored(new.groupBy("lang", "phrase", "length", "begun").agg(F.sum("n").alias("n")), "phrase-counts")
        done = F.col("begun") == step - shards + 1
        complete.append(counts.where(done))
        reached = (counts.where((F.col("n") >= least) & (F.col("length") < longest)).select("lang", "phrase")
                   .mapInArrow(places, "place int").distinct().toArrow()["place"].to_numpy())
        fresh = reached[table[reached] == 0]
        if not len(fresh) and counts.where(~done).isEmpty():
            break
        table = table.copy()
        table[fresh] = step + 1
        step += 1
    every = reduce(DataFrame.unionByName, complete)
    totals = every.where("length = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    return stored(every.where(F.col("n") >= least).drop("begun"), "frequent-phrases"), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 most: int = 2000) -> DataFrame:
    """The ``most`` firmest phrases of two to ``longest`` words of every language.

    A phrase that occurs a times is cut in two where its parts, occurring l and
    r times, hold together least: its score is the floor of 2000000 a / (l + r).
    A phrase is left out if a longer frequent one contains it and occurs at
    least 0.8 times as often. Returns ``lang, rank, phrase, a, l, r, n, score``,
    where n is the number of words in the language; equal scores are ranked by a
    and then by the phrase's bytes. Languages without such phrases have no rows.
    """
    frequent, totals = frequent_phrases(docs, text, lang, longest, least)
    phrases = frequent.where("length > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumns({
        "head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - length)")})
    heads, tails = (frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0] + "_n")) for side in ("head", "tail"))
    score = F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) div (CAST(h_n AS DECIMAL(20,0)) + t_n)")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", F.col("h_n").alias("l"), F.col("t_n").alias("r"))).alias("cut")))

    inner = (phrases.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("skip", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
             .withColumn("phrase", F.expr("substring_index(substring_index(phrase, ' ', skip + size), ' ', -size)"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(inner, ["lang", "phrase"], "left").where(
        "longer IS NULL OR CAST(longer AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * 80")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"))
