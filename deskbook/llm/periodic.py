"""Periodic runs of words: stretches that repeat themselves, found through maximal pairs.

If a stretch has period q and is at least 2q long, then the text from its start
and the text from q words later share all but q of its words. Neither can be
extended to the left or right: they form a maximal pair, no farther apart than
what they have in common. Every such pair is a run and every run is such a
pair, so runs need no extension afterwards.

Maximal pairs come from the tree of common beginnings. All places of a text
are sorted by the words that follow them; neighbours in that order with long
common beginnings are joined from the longest down, and wherever two groups
meet, places with different words to their left are paired. A group whose
places all have the same word to their left has no pairs, which rules out
nearly all of a long repetition at once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import flat, mixed, over_slices, words

LEAST_WORDS = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _repeating(hashes: np.ndarray, doc: np.ndarray, docs: int, width: int) -> np.ndarray:
    """Which texts contain some sequence of ``width`` words twice; no other text has a run."""
    out = np.zeros(docs, bool)
    places = len(hashes) - width + 1
    if places < 2:
        return out
    windows = hashes[:places]
    for k in range(1, width):
        windows = mixed(windows * _STEP + hashes[k:k + places])
    inside = doc[:places] == doc[width - 1:]
    windows, owner = (windows * _STEP + doc[:places].astype(np.uint64))[inside], doc[:places][inside]
    order = np.argsort(windows)
    twice = windows[order][1:] == windows[order][:-1]
    out[owner[order][1:][twice]] = True
    return out


def _names(codes: np.ndarray) -> list[np.ndarray]:
    """Numbers for the sequences of 1, 2, 4, ... words at every place, in sorting order, until all differ."""
    found = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while found[-1].max() + 1 < len(codes):
        width = 1 << (len(found) - 1)
        both = found[-1].astype(np.int64) * (len(codes) + 1)
        both[:-width] += found[-1][width:] + 1
        found.append(np.unique(both, return_inverse=True)[1].astype(np.int32))
    return found


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the texts from places ``a`` and ``b`` have in common at their beginning."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(names) - 2, -1, -1):
        length += (names[k][a + length] == names[k][b + length]).astype(np.int64) << k
    return length


def _pairs(places: list[int], common: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of the maximal pairs among places that share a beginning.

    ``places`` are in sorting order, ``common`` tells what each has in common
    with the next, and ``left`` names the word before each. A group holds its
    places in text order, and the same by the word to their left.
    """
    before = dict(zip(places, left))
    open_groups: list[tuple[tuple[list[int], dict[int, list[int]]], int]] = []
    for i, place in enumerate(places):
        group = ([place], {left[i]: [place]})
        ahead = common[i] if i < len(common) else -1
        while open_groups and open_groups[-1][1] >= ahead:
            other, shared = open_groups.pop()
            few, many = (group, other) if len(group[0]) <= len(other[0]) else (other, group)
            if len(few[1]) > 1 or few[1].keys() != many[1].keys():
                for x in few[0]:
                    start, end = bisect_left(many[0], x - shared), bisect_right(many[0], x + shared)
                    if end - start <= len(many[1]):
                        near = (y for y in many[0][start:end] if before[y] != before[x])
                    else:
                        near = (y for word, own in many[1].items() if word != before[x]
                                for y in own[bisect_left(own, x - shared):bisect_right(own, x + shared)])
                    for y in near:
                        yield min(x, y), shared + abs(x - y), abs(x - y)
            for x in few[0]:
                insort(many[0], x)
                insort(many[1].setdefault(before[x], []), x)
            group = many
        open_groups.append((group, ahead))


def runs_of(hashes: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Rows of (text, start, length, period), sorted, for texts whose words begin at ``first``.

    Words are given by their hashes and numbered from 0 in each text. A run is
    at least ``least`` words and twice its smallest period long.
    """
    half = (least + 1) // 2
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    some = _repeating(hashes, doc, len(first) - 1, half)
    if not some.any():
        return np.zeros((0, 4), np.int64)
    chosen = np.flatnonzero(some)
    mine = some[doc]
    hashes, doc = hashes[mine], np.searchsorted(chosen, doc[mine])
    begins = np.searchsorted(doc, np.arange(len(chosen)))

    # one mark before each text and one at the end, all different, so that nothing is common across them
    marks = np.append(begins + np.arange(len(chosen)), len(doc) + len(chosen))
    codes = mixed(np.arange(len(doc) + len(marks), dtype=np.uint64) * _STEP + np.uint64(1))
    codes[np.arange(len(doc)) + doc + 1] = mixed(hashes * _STEP + doc.astype(np.uint64))
    names = _names(codes)
    order = np.empty(len(codes), np.int64)
    order[names[-1]] = np.arange(len(codes))
    common = _common(names, order[:-1], order[1:])

    joined = common >= half
    starts = np.flatnonzero(joined & ~np.concatenate([[False], joined[:-1]]))
    ends = np.flatnonzero(joined & ~np.concatenate([joined[1:], [False]])) + 2
    found = []
    for start, end in zip(starts, ends):
        places, shared = order[start:end], common[start:end - 1]
        left = names[0][places - 1]
        if (left == left[0]).all() or np.diff(np.sort(places)).min() > shared.max():
            continue
        found.extend(_pairs(places.tolist(), shared.tolist(), left.tolist()))
    if not found:
        return np.zeros((0, 4), np.int64)
    start, length, period = np.array(found, np.int64).T
    owner = np.searchsorted(marks, start, side="right") - 1
    rows = np.column_stack([owner, start - marks[owner] - 1, length, period])[length >= least]
    rows = rows[np.lexsort(rows.T[::-1])]
    # the same stretch is also found with multiples of its period
    rows = rows[np.concatenate([[True], (rows[1:, :3] != rows[:-1, :3]).any(axis=1)])] if len(rows) else rows
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    rows[:, 0] = chosen[rows[:, 0]]
    return rows


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Returns ``key``, ``runs``, a list of (start, length, period) in words by
    start and then period, and ``collapsed``, the remaining words joined by
    single spaces. A run has at least ``least`` words and two of its smallest
    periods, and no neighbouring word continues it. Words that differ in case
    differ. Null and blank texts have no runs and collapse to an empty text;
    rows that repeat a key are treated one by one.
    """
    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        data, at = flat(part.column(1))
        w = words(data, at, fold=False)
        runs = runs_of(w.hash, w.first, least)
        size = len(w.hash)
        change = np.zeros(size + 1, np.int64)
        begins = w.first[runs[:, 0]] + runs[:, 1]
        np.add.at(change, begins + runs[:, 3], 1)
        np.add.at(change, begins + runs[:, 2], -1)
        kept = np.cumsum(change[:size]) == 0
        raw, collapsed = data.tobytes(), []
        for start, end, a, b in zip(at[:-1], at[1:], w.first[:-1], w.first[1:]):
            own = raw[start:end].split()
            collapsed.append(b" ".join(own if kept[a:b].all() else compress(own, kept[a:b])))
        counts = np.bincount(runs[:, 0], minlength=part.num_rows)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(_RUN)))
        return pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          names=["doc", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        over_slices("text", search), f"doc {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    ).withColumnRenamed("doc", key)
