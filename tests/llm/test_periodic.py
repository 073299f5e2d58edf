"""Periodic runs against a search that tries every period at every place."""

import random
import re

import numpy as np

from deskbook.llm.periodic import find_runs

LEAST = 12


def _brute(ws, least=LEAST):
    best = {}
    for q in range(1, len(ws) // 2 + 1):
        i = 0
        while i + q < len(ws):
            j = i
            while j + q < len(ws) and ws[j] == ws[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                best.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in best.items())


def _collapse(ws, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(ws) if i not in gone)


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", " ".join("a" * 11), " ".join("a" * 12), "A a " * 6, "x " + "é b\tc  " * 9 + "b y", "a b " * 3000]
    for letters, size in ((1, 30), (2, 60), (3, 200), (2, 400)):
        texts += [" ".join(rng.choices("abc"[:letters], k=rng.randint(0, size))) for _ in range(40)]
    for _ in range(60):  # nested repetitions, as when a repeated line stands in a repeated passage
        text = ["p", "q"]
        for _ in range(rng.randint(2, 4)):
            text = (text + rng.choices("xyz", k=rng.randint(0, 3))) * rng.randint(1, 4)
        texts.append(" ".join(text[rng.randint(0, 2):]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in find_runs(docs).collect()}
    for i, text in enumerate(texts):
        ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _brute(ws) if len(ws) < 5000 else [(0, 6000, 2)]
        assert [tuple(r) for r in out[i].runs] == runs, text
        assert out[i].collapsed == _collapse(ws, runs)
    few = {r.doc_id: r for r in find_runs(docs, least=4).collect()}
    assert all([tuple(r) for r in few[i].runs] == _brute((texts[i] or "").split(), 4) for i in range(9, len(texts)))


def test_odd_tables(spark):
    rows = [(None, "a " * 20, 1), (1, "b " * 20, 2), (1, "c d", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    assert sorted(len(r.runs) for r in find_runs(docs).collect()) == [0, 1, 1]
    assert find_runs(docs.where("false")).count() == 0


def test_long_ordinary_text_has_no_runs(spark):
    text = " ".join(map(str, np.random.default_rng(1).integers(0, 5000, 200_000)))
    row = find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.runs == [] and row.collapsed == text
