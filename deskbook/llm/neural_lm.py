"""Language-model scores from a log-bilinear model trained by noise-contrastive estimation.

Every word belongs to an output class: the most frequent words are classes of
their own, the others fall into classes by their last letters. The model
predicts a token's class from the token before it. With context vectors R, a
matrix C, output vectors Q and biases b, the score of class w after class h is
``(R[h] C) . Q[w] + b[w]``. One matrix product gives all scores, and a softmax
over its rows the normalised probabilities. Within a class a word has its
smoothed share of the class's tokens, with room for words never seen.

Below the words that are classes, every word that occurs often enough has two
vectors of its own. One replaces its class's vector where the word is the token
before; the other moves its share within its class, depending on the class
before. How many words have them grows with the corpus.

The corpus is only counted: words, then pairs of neighbouring classes, and of
words and neighbouring classes, all over all training texts. The counts are the
expectation that noise-contrastive estimation otherwise approaches by sampling.
The class model is trained on one machine in seconds whatever the size of the
corpus; given that model, each word's vectors depend on its own counts alone,
so the cluster fits them side by side. Scoring looks frequent words up in a
table; the other words of a text meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import flat, mixed, slices, stored, words

#: Frequent words with a class of their own (the end of a text is one of them), and classes by ending.
HEAD, ENDINGS = 768, 256
CLASSES = HEAD + ENDINGS

#: Words whose counts every task holds in memory; rarer ones are joined.
TABLE = 1 << 18

#: A word has vectors of its own from this count on, and from this share of the square root of all tokens:
#: every task holds the vectors, some 200 bytes a word, so their number may only grow as that root.
LEAST_COUNT, LEAST_SHARE = 20, 0.01

WIDTH, NOISE, PASSES, RATE = 24, 10, 60, 0.02
PRIOR, STEPS = 4.0, 5  # how strongly a word's vectors are held to those of its class, and Newton steps to fit them
SMOOTHING = 0.1
END = np.int64(1)  # stands for the end of a text among word hashes


class ClassModel(NamedTuple):
    """Vectors of the classes as the token before and as the next, biases of the next, and what follows from them."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    log_next: np.ndarray  # log10 P(class | class before)


class NeuralModel(NamedTuple):
    """What scoring needs; see the module's text."""

    head: np.ndarray  # hashes of words with a class of their own, sorted
    frequent: np.ndarray  # hashes of words with a known count, sorted
    frequent_counts: np.ndarray
    classes: ClassModel
    own: np.ndarray  # hashes of the other words with vectors of their own, sorted
    own_before: np.ndarray  # their vectors as the token before, with the log of the scores' sum last
    own_after: np.ndarray  # their vectors as the next token, with a bias last
    log_moved: np.ndarray  # log10 of the sum of a class's moved shares, by class before and ending
    class_tokens: np.ndarray  # tokens and distinct words of each ending's class
    class_words: np.ndarray
    tokens: int
    distinct: int

    @property
    def log_next(self) -> np.ndarray:
        return self.classes.log_next


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, with an end after each text, and the text each belongs to."""
    data, at = flat(column)
    w = words(data, at)
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data)  # as in the words' hashes
    ending = np.zeros(len(w.hash), np.uint64)
    for k in range(1, 4):
        inside = w.end - w.start >= k
        ending[inside] = ending[inside] * np.uint64(257) + data[w.end[inside] - k]
    ends = w.first[1:]
    hashes = np.insert(w.hash.view(np.int64), ends, END)
    endings = np.insert((mixed(ending) % np.uint64(ENDINGS)).astype(np.int64), ends, 0)
    return hashes, endings, np.repeat(np.arange(len(ends)), np.diff(w.first) + 1)


def _place(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in a sorted table, and whether it is there."""
    at = np.searchsorted(table, hashes).clip(max=max(len(table) - 1, 0))
    return at, table[at] == hashes if len(table) else np.zeros(len(hashes), bool)


def _classes(head: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, there = _place(head, hashes)
    return np.where(there, at, HEAD + endings)


def _fit(pairs: np.ndarray) -> ClassModel:
    """Train on counts of class pairs."""
    rng = np.random.default_rng(3)
    before = pairs.sum(axis=1)
    noise = _noise(pairs)
    r, q = (rng.normal(0, 0.1, (CLASSES, WIDTH)) for _ in range(2))
    parameters = [r, np.eye(WIDTH), q, np.log(noise)]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    offset, step = np.log(NOISE * noise), 0
    used = np.flatnonzero(before)
    for turn in range(PASSES if len(used) else 0):
        rng.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // 128)):
            r, c, q, b = parameters
            hidden = r[rows] @ c
            true = 1 / (1 + np.exp(offset - hidden @ q.T - b))  # that a pair comes from the texts, not from noise
            # weighing contexts by the root of their count lets rare ones learn as well
            weight = 1 / np.sqrt(before[rows] * before[used].mean())[:, None]
            slope = weight * (NOISE * before[rows][:, None] * noise * true - pairs[rows] * (1 - true)) / len(rows)
            back = slope @ q
            whole = np.zeros_like(r)
            whole[rows] = back @ c.T
            step += 1
            for k, g in enumerate((whole, r[rows].T @ back, slope.T @ hidden, slope.sum(axis=0))):
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                parameters[k] -= RATE * (1 - turn / PASSES) * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    r, c, q, b = parameters
    scores = r @ c @ q.T + b
    scores -= scores.max(axis=1, keepdims=True)
    log_next = ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)
    return ClassModel(r @ c, q, b, log_next)


def _noise(pairs: np.ndarray) -> np.ndarray:
    return (pairs.sum(axis=0) + SMOOTHING) / (pairs.sum() + SMOOTHING * CLASSES)


def _moves(seen: np.ndarray, noise: np.ndarray, start: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each row, the vector v for which scores ``start + v . x`` best tell ``seen`` from ``noise`` counts."""
    squares = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    v = np.zeros((len(seen), x.shape[1]))
    for _ in range(STEPS):
        true = 1 / (1 + np.exp(-np.clip(start + v @ x.T, -30, 30)))
        slope = (seen * (1 - true) - noise * true) @ x - PRIOR * v
        bend = ((seen + noise) * true * (1 - true)).astype(np.float32) @ squares.astype(np.float32)
        step = np.linalg.solve(bend.reshape(len(v), *x.shape[1:] * 2) + PRIOR * np.eye(x.shape[1]), slope[:, :, None])[:, :, 0]
        v += step / np.maximum(1, np.linalg.norm(step, axis=1, keepdims=True) / 2)
    return v


def _own_vectors(seen: DataFrame, classes: ClassModel, pairs: np.ndarray, endings: np.ndarray,
                 shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``own_before`` and ``own_after`` of a model, from counts of words with neighbouring classes (``pair, n``)."""
    shared = seen.sparkSession.sparkContext.broadcast((classes, _noise(pairs), pairs[:, HEAD:], endings, shares))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, noise, into, ending, share = shared.value
        beside = np.hstack([model.before, np.ones((CLASSES, 1))])
        for part in (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256)):
            row, near = part.column("row").to_numpy(), part.column("near")
            near_class, n = (near.flatten().field(k).to_numpy() for k in (0, 1))
            counts = np.zeros((len(row), CLASSES))
            counts[np.repeat(np.arange(len(row)), np.diff(near.offsets.to_numpy())), near_class] = n
            word, is_before = row // 2, row % 2 == 1
            out = np.zeros((len(row), WIDTH + 1), np.float32)
            if is_before.any():
                c, of_class = counts[is_before], model.before[HEAD + ending[word[is_before]]]
                scores = of_class @ model.after.T + model.bias
                v = of_class + _moves(c, NOISE * c.sum(axis=1, keepdims=True) * noise, scores - np.log(NOISE * noise), model.after)
                scores = v @ model.after.T + model.bias
                top = scores.max(axis=1, keepdims=True)
                out[is_before] = np.hstack([v, top + np.log(np.exp(scores - top).sum(axis=1, keepdims=True))])
            if not is_before.all():
                w = word[~is_before]
                expected = into[:, ending[w]].T * share[w][:, None]
                out[~is_before] = _moves(counts[~is_before], NOISE * expected, np.full(expected.shape, -np.log(NOISE)), beside)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), WIDTH + 1).cast(
                    pa.list_(pa.float32()))], names=["row", "vector"])

    near = F.struct((F.col("pair") % CLASSES).cast("int").alias("class"), "n")
    found = (seen.groupBy(F.floor(F.col("pair") / CLASSES).cast("long").alias("row")).agg(F.collect_list(near).alias("near"))
             .mapInArrow(fit, "row long, vector array<float>").toArrow())
    vectors = np.zeros((2 * len(endings), WIDTH + 1), np.float32)
    if found.num_rows:
        vectors[found["row"].to_numpy()] = found["vector"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH + 1)
    return vectors[1::2], vectors[::2]


def _log_moved(classes: ClassModel, own_after: np.ndarray, endings: np.ndarray, shares: np.ndarray) -> np.ndarray:
    total = np.ones((CLASSES, ENDINGS))
    order = np.argsort(endings, kind="stable")
    for rows in np.array_split(order, max(1, len(order) // 4096)):
        for e in np.unique(endings[rows]):
            own = rows[endings[rows] == e]
            moved = np.exp(classes.before @ own_after[own, :WIDTH].T + own_after[own, WIDTH])
            total[:, e] += (moved - 1) @ shares[own]
    return np.log10(total)


def train(docs: DataFrame, text: str = "text") -> tuple[NeuralModel, DataFrame]:
    """Learn from all texts of ``docs``; returns the model and the count of every word (``word, c``).

    The driver receives the table of frequent words, the counts of class pairs
    and the words' own vectors: about 20 MB, and 200 bytes for each word that
    has vectors.
    """
    texts = docs.select(F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                hashes, endings, _ = _tokens(part.column("text"))
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings[at].astype(np.int16)), pa.array(n)],
                                                 names=["word", "ending", "c"])

    counts = stored(texts.mapInArrow(count, "word long, ending short, c long")
                    .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("c").alias("c")), "word-counts")
    class_tokens, class_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("c").alias("c"), F.count("*").alias("n")).collect():
        class_tokens[row["ending"]], class_words[row["ending"]] = row["c"], row["n"]
    tokens, distinct = int(class_tokens.sum()), int(class_words.sum())
    least = max(LEAST_COUNT, LEAST_SHARE * tokens ** 0.5)
    frequent = counts.orderBy(F.desc("c"), "word").limit(max(TABLE, counts.where(F.col("c") >= least).count())).toArrow()
    word, ending, c = (frequent[k].to_numpy() for k in ("word", "ending", "c"))
    top = np.arange(min(HEAD, len(word)))
    if END in word and END not in word[top]:
        top[-1] = np.flatnonzero(word == END)[0]
    head = np.sort(word[top])

    np.subtract.at(class_tokens, ending[top], c[top])
    np.subtract.at(class_words, ending[top], 1)
    order = np.argsort(word)
    word, ending, c = word[order], ending[order], c[order]
    chosen = (c >= least) & ~_place(head, word)[1]
    own, own_ending = word[chosen], ending[chosen].astype(np.int64)
    shares = (c[chosen] + SMOOTHING) / (class_tokens + SMOOTHING * (class_words + 1))[own_ending]
    shared = docs.sparkSession.sparkContext.broadcast((head, own))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of classes, numbered below zero, and of words and classes: the class before, then the class after."""
        head, own = shared.value
        dense, sparse, size = np.zeros(CLASSES * CLASSES, np.int64), [], 0

        def counted(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, _ = _tokens(part.column("text"))
                after = _after(head, hashes, endings)
                dense += np.bincount(after, minlength=len(dense))
                at, there = _place(own, hashes)
                here = np.flatnonzero(there)  # never the last token, which is an end
                sparse += [2 * at[here] * CLASSES + after[here] // CLASSES,
                           (2 * at[here] + 1) * CLASSES + after[here + 1] % CLASSES]
                size += 2 * len(here)
                if size > 4 << 20:
                    yield counted(*np.unique(np.concatenate(sparse), return_counts=True))
                    sparse, size = [], 0
        if size:
            yield counted(*np.unique(np.concatenate(sparse), return_counts=True))
        some = np.flatnonzero(dense)
        yield counted(some - len(dense), dense[some])

    seen = stored(texts.mapInArrow(pair, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "neighbours")
    dense = seen.where("pair < 0").toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[dense["pair"].to_numpy()] = dense["n"].to_numpy()  # numbers below zero count from the end
    pairs = pairs.reshape(CLASSES, CLASSES)
    classes = _fit(pairs)
    own_before, own_after = _own_vectors(seen.where("pair >= 0"), classes, pairs, own_ending, shares)
    model = NeuralModel(head, word, c, classes, own, own_before, own_after,
                        _log_moved(classes, own_after, own_ending, shares), class_tokens, class_words, tokens, distinct)
    return model, counts.select("word", "c")


def _after(head: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The pair of classes at every token; a text begins after an end."""
    classes = _classes(head, hashes, endings)
    return np.concatenate([_classes(head, np.array([END]), np.array([0])), classes[:-1]]) * CLASSES + classes


def _log_fit(m: NeuralModel, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Log10 probability of every token's class, and how far the token before moves the word's share of it."""
    after = _after(m.head, hashes, endings)
    before, classes = after // CLASSES, after % CLASSES
    fit = m.log_next.ravel()[after].astype(float)
    at, there = _place(m.own, hashes)
    here = np.flatnonzero(there)
    mine, following = m.own_before[at[here]], classes[here + 1]
    fit[here + 1] = (np.einsum("ij,ij->i", mine[:, :WIDTH], m.classes.after[following]) + m.classes.bias[following]
                     - mine[:, WIDTH]) / np.log(10)
    mine = m.own_after[at[here]]
    fit[here] += (np.einsum("ij,ij->i", mine[:, :WIDTH], m.classes.before[before[here]]) + mine[:, WIDTH]) / np.log(10)
    return fit - np.where(classes < HEAD, 0, m.log_moved[before, endings])


def score(docs: DataFrame, model: NeuralModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, by the model and by word frequency alone.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``. Null
    and empty texts consist of their end. Rows that repeat a key are parts of
    one document, whose values are sums; rows without a key form one document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    base_total = np.log10(model.tokens + SMOOTHING * (model.distinct + 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        # log10 of a rare word's share of its class, but for the word's own count
        within = np.log10(m.class_tokens + SMOOTHING * (m.class_words + 1))
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, row = _tokens(part.column("text"))
                at, known = _place(m.frequent, hashes)
                log_count = np.zeros(len(hashes))
                log_count[known] = np.log10(m.frequent_counts[at[known]] + SMOOTHING)
                own_class = _place(m.head, hashes)[1]
                fit = _log_fit(m, hashes, endings) - np.where(own_class, 0, within[endings])
                fit = fit + np.where(own_class, 0, log_count)
                n = part.num_rows
                keys = part.column("doc")
                total = np.bincount(row, minlength=n)
                # the words that are not in the table, each once per text
                rest = np.flatnonzero(~known)
                order = rest[np.lexsort((hashes[rest], row[rest]))]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(row[order]) != 0) | (np.diff(hashes[order]) != 0)])
                                     ) if len(order) else order
                times = np.diff(np.append(new, len(order)))
                first = order[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([keys, keys.take(pa.array(row[first]))]),
                     pa.array(np.concatenate([mixed(np.arange(n, dtype=np.uint64) + np.uint64(total.sum())).view(np.int64),
                                              hashes[first]])),
                     pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                     pa.array(np.concatenate([total, np.zeros(len(first), np.int64)])),
                     pa.array(np.concatenate([np.bincount(row, known, n).astype(np.int64), np.zeros(len(first), np.int64)])),
                     pa.array(np.concatenate([np.bincount(row, log_count, n), np.zeros(len(first))])),
                     pa.array(np.concatenate([np.bincount(row, fit, n), np.zeros(len(first))]))],
                    names=["doc", "word", "times", "n_tokens", "n_known", "base", "fit"])

    kind = docs.schema[key].dataType.simpleString()
    parts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        read, f"doc {kind}, word long, times long, n_tokens long, n_known long, base double, fit double")
    gained = F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)

    return (parts.join(counts, "word", "left").groupBy("doc").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + gained) - F.sum("n_tokens") * float(base_total)).alias("base_score"),
        F.sum(F.col("fit") + gained).alias("score")).withColumnRenamed("doc", key))
