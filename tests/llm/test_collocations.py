"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

from deskbook.llm.collocations import collocations, frequent_phrases


def _counts(rows):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(ws)
            counts.update((lang, " ".join(ws[i:i + n])) for n in range(1, 5) for i in range(len(ws) - n + 1))
    return counts, total


def _plain(rows, least, most):
    counts, total = _counts(rows)
    found = {}
    for (lang, phrase), a in counts.items():
        ws = phrase.split(" ")
        if len(ws) > 1 and a >= least:
            cuts = [(counts[lang, " ".join(ws[:k])], counts[lang, " ".join(ws[k:])]) for k in range(1, len(ws))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang, phrase] = (a, left, right, total[lang], score)
    longer = {}
    for (lang, phrase), own in found.items():
        ws = phrase.split(" ")
        for n in range(2, len(ws)):
            for i in range(len(ws) - n + 1):
                key = lang, " ".join(ws[i:i + n])
                longer[key] = max(longer.get(key, 0), own[0])
    out = []
    for lang in total:
        kept = sorted((-v[4], -v[0], p.encode(), p, v) for (x, p), v in found.items()
                      if x == lang and 100 * longer.get((x, p), 0) < 80 * v[0])
        out += [(lang, i + 1, p, *v) for i, (_, _, _, p, v) in enumerate(kept[:most])]
    return sorted(out)


def _rows():
    rng = random.Random(11)
    fixed = ["New York City Hall", "as well as", "São Paulo\tis", "in  front of the", "to be or"]
    vocabulary = [f"w{i}" for i in range(60)] + ["the"] * 20
    rows = [(None, "en"), ("", "en"), (" .,;", None), ("one", "xx")]
    for i in range(700):
        words = rng.choices(vocabulary, k=rng.randint(0, 40))
        for _ in range(3):
            words.insert(rng.randint(0, len(words)), rng.choice(fixed) + rng.choice(["", "", ".", ",\n"]))
        rows.append((" ".join(words), rng.choice(["en", "en", "und", None, "de"])))
    return rows + [("the same line again and again", "de")] * 50


def test_equals_plain_counting(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    for least, most in ((30, 2000), (8, 15)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, most=most).collect())
        assert got == _plain(rows, least, most)


def test_counts_do_not_depend_on_the_number_of_shards(spark):
    rows = _rows()
    counts, total = _counts(rows)
    want = {(*key, n) for key, n in counts.items() if n >= 20}
    docs = spark.createDataFrame(rows, "text string, lang string")
    for shards in (1, 3):
        frequent, totals = frequent_phrases(docs, least=20, shards=shards)
        assert {(r.lang, r.phrase, r.n) for r in frequent.collect()} == want
        assert dict(map(tuple, totals.collect())) == {x: n for x, n in total.items() if n}


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string, phrase int")).count() == 0
