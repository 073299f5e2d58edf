"""Answers are spans inside sentences, learned from labelled notes."""

import re

from pyspark.sql import functions as F

from deskbook.operators import answer_spans


def test_spans_of_small_notes(spark):
    labelled = spark.createDataFrame(
        [("Followed the trend, quickly in AAA. Fine fill.", "followed the trend, quickly"),
         ("Followed the trend at 12.5.", "followed the trend"), ("Nothing here", "not in the note")],
        "notes string, answer string")
    weights = answer_spans.learn_word_weights(labelled, "notes", "answer")
    assert "nothing" not in {r.word for r in weights.collect()}
    texts = ["Fine fill.  FOLLOWED the\ttrend, quickly in ZZZ!", "trend. Followed the trend.", "Unknown words", " ", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, notes string")
    got = {r.id: r.signal for r in answer_spans.extract_spans(rows, weights, "notes", "signal").collect()}
    answers = {i: None if s is None else [a.answer for a in s] for i, s in got.items()}
    assert answers == {0: ["followed the trend, quickly"], 1: ["followed the trend", "trend"], 2: [], 3: [], 4: [], 5: None}
    assert all(0 < a.score < 1 for a in got[1]) and got[1][0].score > got[1][1].score


def test_texts_meet_weights_where_they_are(spark, monkeypatch):
    """Only texts are shuffled, not their words, and runs across words that count against them stay exact."""
    labelled = spark.createDataFrame([(f"alpha beta x{i}", "alpha beta") for i in range(30)] + [("and so", "so"), ("and on", "on")] + [
        ("and then and more", "more")], "notes string, answer string")
    weights = answer_spans.learn_word_weights(labelled, "notes", "answer").cache()
    texts = ["alpha beta and alpha beta.", "alpha beta unknown alpha beta", "alpha beta a b c d e f alpha beta; x1 alpha", "x1 x2"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, notes string")

    def spans():
        return {r.id: [a.answer for a in r.signal] for r in answer_spans.extract_spans(rows, weights, "notes", "signal").collect()}

    want = {0: ["alpha beta and alpha beta"], 1: ["alpha beta unknown alpha beta"], 2: ["alpha beta", "alpha"], 3: []}
    assert spans() == want
    monkeypatch.setattr(answer_spans, "SENT_WEIGHTS", 0)
    assert spans() == want
    monkeypatch.undo()

    keyed = rows.select(F.md5("notes").alias("text_key"), F.col("notes").alias("_text")).repartition("text_key")
    plan = answer_spans._sentence_runs(keyed, weights)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(text_key" in plan and not re.search(r"hashpartitioning\([^)]*sentence#", plan), plan
