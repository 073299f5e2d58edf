"""Answers inside a sentence: the run of words that most resembles hand-labelled answers.

Every word has a weight, the logarithm of how much more often it stands inside
a labelled answer than outside one after the same word before it ("risk limit"
and "desk limit" differ), or after any word where that pair is new. An answer
is the run of neighbouring words with the greatest sum of weights, found in one
pass over the sentence. Words never seen in an answer, such as tickers, amounts
and reference numbers, count against a run, so that it ends before them.

Most words of a text are of that last kind, and most answers can be told without
knowing how much each of them counts. So only the weights of words that favour a
run are sent to the texts; the others are looked up for the few sentences in
which a run might reach across such words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.operators.text import SENTENCE_SPLIT
from deskbook.sources import store_for_reuse

# Occurrences added to each word's counts inside and outside answers, so that unseen words have a weight too.
INSIDE, OUTSIDE = 0.1, 1.0
#: Up to so many weights are sent to every task; more are met by shuffling the words.
SENT_WEIGHTS = 2_000_000


def _spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _written(text: Column) -> Column:
    """The words of a text in lower case, as written between white space; marks standing alone are no words."""
    return F.filter(F.split(_spaced(text), " "), lambda w: w.rlike(r"(?U)\w"))


def _bare(word: Column) -> Column:
    """A word without the marks at its ends."""
    return F.regexp_replace(word, r"(?U)^\W+|\W+$", "")


def _unseen() -> Column:
    """The weight of a word that was never seen."""
    return F.ln(F.lit(INSIDE / OUTSIDE))


def _after(words: Column) -> Column:
    """For every word, the word before it; the first one has an empty one."""
    return F.concat(F.array(F.lit("")), words)


def learn_word_weights(labelled: DataFrame, text_col: str, answer_col: str) -> DataFrame:
    """One row (before, word, weight) per pair of neighbouring words, and one per word with NULL for ``before``.

    Texts in which no sentence holds the labelled answer teach nothing.
    """
    answer = _spaced(F.col(answer_col))
    known = labelled.where(F.contains(_spaced(F.col(text_col)), answer) & (answer != ""))
    sentences = known.select(answer.alias("answer"), F.explode(F.split(text_col, SENTENCE_SPLIT)).alias("sentence"))
    start = F.instr(_spaced(F.col("sentence")), F.col("answer"))
    parts = sentences.select(_spaced(F.col("sentence")).alias("sentence"), "answer", start.alias("start")).select(
        _written(F.when(F.col("start") > 0, F.expr("left(sentence, start - 1)")).otherwise(F.col("sentence"))).alias("first"),
        _written(F.when(F.col("start") > 0, F.col("answer")).otherwise("")).alias("inside"),
        _written(F.when(F.col("start") > 0, F.expr("substring(sentence, start + length(answer))")).otherwise("")).alias("last"))
    words = F.transform(F.concat("first", "inside", "last"), _bare)
    flags = F.concat(F.transform("first", lambda _: F.lit(0)), F.transform("inside", lambda _: F.lit(1)),
                     F.transform("last", lambda _: F.lit(0)))
    rows = parts.select(F.inline(F.arrays_zip(_after(words).alias("before"), words.alias("word"), flags.alias("inside"))))
    counts = (rows.where("word IS NOT NULL").withColumn("before", F.explode(F.array("before", F.lit(None))))
              .groupBy("before", "word").agg(F.sum("inside").alias("inside"), F.count("*").alias("all")))
    return counts.select("before", "word", F.ln(
        (F.col("inside") + INSIDE) / (F.col("all") - F.col("inside") + OUTSIDE)).alias("weight"))


def _best_run(words: Column) -> Column:
    """(sum, start, length) of the run with the greatest sum of weights; of equal ones the first."""
    none = F.struct(F.lit(0.0).alias("sum"), F.lit(1).alias("start"), F.lit(0).alias("length"))

    def step(state: Column, word: Column) -> Column:
        run, alone = state["run"], state["run"]["sum"] <= 0
        longer = F.struct(
            (F.when(alone, 0.0).otherwise(run["sum"]) + word["weight"]).alias("sum"),
            F.when(alone, state["read"] + 1).otherwise(run["start"]).alias("start"),
            (F.when(alone, 0).otherwise(run["length"]) + 1).alias("length"))
        best = F.when(longer["sum"] > state["best"]["sum"], longer).otherwise(state["best"])
        return F.struct((state["read"] + 1).alias("read"), longer.alias("run"), best.alias("best"))

    start = F.struct(F.lit(0).alias("read"), none.alias("run"), none.alias("best"))
    return F.aggregate(words, start, step, lambda state: state["best"])


def _split_weights(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weights in a form to look words up in: after the word before them, and after any word."""
    return (weights.where("before IS NOT NULL").withColumnRenamed("weight", "pair_weight"),
            weights.where("before IS NULL").drop("before"))


def _favoured(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All weights of the words that anywhere weigh more than an unseen one; the other words never do."""
    words = weights.groupBy("word").agg(F.max("weight").alias("most")).where(F.col("most") > _unseen())
    own = weights.join(words, "word", "left_semi")
    few = own.count() <= SENT_WEIGHTS
    return tuple(F.broadcast(part) if few else part for part in _split_weights(own))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column by a one-row generator, so that it is worked out once however often it is read."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _with_words(sentences: DataFrame) -> DataFrame:
    """Add the words of ``_text`` as ``written``, and without the marks at their ends as ``bare``."""
    return _once(_once(sentences, "written", _written(F.col("_text"))), "bare", F.transform("written", _bare))


def _sentence_runs(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """The best run of every sentence with a word in favour of one, if all others weigh as much as unseen words.

    Words that are not favoured weigh that much at most. So a run without them is
    the best one whatever they weigh; else ``words`` holds the sentence's words
    for an exact search. All steps stay in the partitions that the texts are in.
    """
    pairs, alone = _favoured(weights)
    sentences = texts.select("text_key", F.posexplode(F.split("_text", SENTENCE_SPLIT)).alias("sentence", "_text"))
    neighbours = F.arrays_zip(_after(F.col("bare")).alias("before"), F.col("bare").alias("word"))
    found = (_with_words(sentences).select("text_key", "sentence", F.posexplode(neighbours).alias("place", "at"))
             .select("text_key", "sentence", "place", "at.*").join(alone, "word").join(pairs, ["before", "word"], "left")
             .groupBy("text_key", "sentence").agg(
                 F.max(F.coalesce("pair_weight", "weight")).alias("most"),
                 F.map_from_entries(F.collect_list(F.struct("place", F.coalesce("pair_weight", "weight")))).alias("found"))
             .where("most > 0"))
    own = _with_words(found.join(texts, "text_key").select(
        "text_key", "sentence", "found", F.get(F.split("_text", SENTENCE_SPLIT), F.col("sentence")).alias("_text")))
    words = F.transform(
        F.slice(F.arrays_zip(_after(F.col("bare")).alias("before"), F.col("bare").alias("word"), "written"), 1, F.size("written")),
        lambda w, place: F.struct(place.alias("place"), w["written"].alias("written"), w["before"].alias("before"),
                                  w["word"].alias("word"), F.try_element_at("found", place).alias("known")))
    weighted = F.transform("words", lambda w: F.struct(
        w["written"].alias("written"), F.coalesce(w["known"], _unseen()).alias("weight"), w["known"].isNull().alias("guessed")))
    runs = _once(_once(_once(own, "words", words), "weighted", weighted), "run", _best_run(F.col("weighted")))
    unsure = F.exists(F.slice("weighted", F.col("run.start"), F.col("run.length")), lambda w: w["guessed"])
    return runs.select("text_key", "sentence", F.col("run.sum").alias("sum"), _answer("weighted.written"),
                       F.when(unsure, F.col("words")).alias("words"))


def _answer(written: str) -> Column:
    words = F.slice(written, F.col("run.start"), F.col("run.length"))
    return F.regexp_replace(F.array_join(words, " "), r"(?U)^\W+|\W+$", "").alias("answer")


def _exact_runs(unsure: DataFrame, weights: DataFrame) -> DataFrame:
    """The best run of each sentence, with the weight of every word looked up."""
    pairs, alone = _split_weights(weights)
    words = unsure.select("text_key", "sentence", F.inline("words"))
    weighted = words.join(pairs, ["before", "word"], "left").join(alone, "word", "left").withColumn(
        "weight", F.coalesce("known", "pair_weight", "weight", _unseen()))
    return (weighted.groupBy("text_key", "sentence")
            .agg(F.array_sort(F.collect_list(F.struct("place", "written", "weight"))).alias("words"))
            .transform(_once, "run", _best_run(F.col("words")))
            .select("text_key", "sentence", F.col("run.sum").alias("sum"), _answer("words.written")))


def extract_spans(df: DataFrame, weights: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the best span of every sentence that has one, as a ranked list of (answer, score).

    A score lies between 0 and 1 and rises with the sum of weights; equal ones
    keep their order in the text. A text without a fitting word gives an empty
    list, and NULL gives NULL. Each distinct text is searched once.
    """
    weights = store_for_reuse(weights, "word-weights")
    keyed = df.withColumn("text_key", F.unhex(F.md5(F.col(text_col))))
    texts = (keyed.where("text_key IS NOT NULL").select("text_key", F.col(text_col).alias("_text"))
             .repartition("text_key").distinct())
    runs = store_for_reuse(_sentence_runs(texts, weights), "sentence-runs")
    exact = _exact_runs(runs.where("words IS NOT NULL"), weights)
    spans = runs.where("words IS NULL").drop("words").unionByName(exact).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("sum")).alias("order"), "sentence", "answer",
                                             (F.col("sum") / (F.col("sum") + 1)).alias("score")))).alias("_spans"))
    ranked = F.transform("_spans", lambda s: F.struct(s["answer"].alias("answer"), s["score"].alias("score")))
    found = F.when(F.col("text_key").isNotNull(), F.coalesce(ranked, F.array().cast("array<struct<answer:string,score:double>>")))
    return keyed.join(spans, "text_key", "left").select(*df.columns, found.alias(out_col))
