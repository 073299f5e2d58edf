"""SentencePiece encoding and decoding of whole tables with a BPE vocabulary.

The distinct words of a batch form a lattice: its edges are the runs of symbols
whose text is in the piece table. Runs meet the table by a 64-bit hash, edges
are grouped by word, and each word's edges are folded in the order in which the
vocabulary learned them until none joins two neighbouring symbols. Since a piece
never crosses from a letter into a space, words can be encoded one by one, and
each distinct word of a batch only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from deskbook.llm.shared import flat, mixed, schema_with, slices, with_columns

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(4).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Bytes of text encoded at once.
SLICE = 1 << 20
_NONE = np.int32(2**31 - 1)
_MARK = "▁"  # how a vocabulary writes a space


class Pieces(NamedTuple):
    """A vocabulary: hashes of pieces in order with their ids, ids of the 256 byte pieces, and every piece's bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    order: np.ndarray  # by id, when the piece was learned
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def load_pieces(model_file: str | None = None) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback; by default the one in ``TOKENIZER_DIR``."""
    import sentencepiece

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, known, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            texts.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(_MARK, " ").encode())
            known.append(i)
    order = np.argsort(np.argsort([-model.get_score(i) for i in range(len(texts))], kind="stable")).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes = np.array([_hash_one(texts[i]) for i in known], np.uint64)
    by_hash = np.argsort(hashes)
    return Pieces(hashes[by_hash], np.array(known, np.int32)[by_hash], order, byte_ids,
                  np.frombuffer(b"".join(texts), np.uint8), offsets)


def _hash_one(text: bytes) -> int:
    total = sum(int(_VALUES[b]) * pow(int(_BASE), k, 1 << 64) for k, b in enumerate(text)) % (1 << 64)
    return int(mixed(np.array([total], np.uint64))[0])


def _ids_of(pieces: Pieces, hashes: np.ndarray) -> np.ndarray:
    at = np.searchsorted(pieces.hashes, hashes).clip(max=len(pieces.hashes) - 1)
    return np.where(pieces.hashes[at] == hashes, pieces.ids[at], -1)


def _segment(pieces: Pieces, data: np.ndarray, word_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words (bytes end to end, starts in ``word_at``) and each word's first token."""
    lengths = np.diff(word_at)
    place = np.arange(len(data)) - np.repeat(word_at[:-1], lengths)
    most = int(lengths.max()) + 1
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(most, _BASE)]))
    undo = np.cumprod(np.concatenate([[np.uint64(1)], np.full(most, _INVERSE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * power[place])])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * undo[place[start]])

    def learned(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        ids = _ids_of(pieces, hashed(start, end))
        return np.where(ids >= 0, pieces.order[ids], _NONE)

    start = np.flatnonzero((data & 0xC0) != 0x80)  # a symbol is a character at first
    word = np.repeat(np.arange(len(lengths)), lengths)[start]
    done_start, done_word = [], []
    end = np.append(start[1:], len(data))
    rank = np.full(len(start), _NONE)  # of each symbol joined with the next one
    inside = np.flatnonzero(word[:-1] == word[1:])
    rank[inside] = learned(start[inside], end[inside + 1])
    while len(start):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.minimum.reduceat(rank, first)
        size = np.diff(np.append(first, len(word)))
        finished = np.repeat(best == _NONE, size)
        if finished.any():
            done_start.append(start[finished])
            done_word.append(word[finished])
            start, end, word, rank = (x[~finished] for x in (start, end, word, rank))
            best, size = best[best != _NONE], size[best != _NONE]
            if not len(start):
                break
        join = rank == np.repeat(best, size)
        # of joins that share a symbol, as in "aaa", the first, third and so on take place
        run = np.flatnonzero(join & ~np.concatenate([[False], join[:-1]]))
        joins = np.flatnonzero(join)
        joins = joins[(joins - run[np.searchsorted(run, joins, "right") - 1]) % 2 == 0]
        keep = np.ones(len(start), bool)
        keep[joins + 1] = False
        end[joins] = end[joins + 1]
        moved = np.zeros(len(start), bool)
        moved[joins] = True
        start, end, word, rank, moved = (x[keep] for x in (start, end, word, rank, moved))
        stale = np.flatnonzero(moved | np.append(moved[1:], False))
        rank[stale] = _NONE
        stale = stale[stale < len(word) - 1]
        stale = stale[word[stale] == word[stale + 1]]
        rank[stale] = learned(start[stale], end[stale + 1])

    start, word = np.concatenate(done_start), np.concatenate(done_word)
    order = np.argsort(start)
    start, word = start[order], word[order]
    end = np.append(start[1:], len(data))
    ids = _ids_of(pieces, hashed(start, end))
    # a character without a piece becomes its bytes
    width = np.where(ids >= 0, 1, end - start)
    tokens = np.repeat(ids, width)
    spelled = np.flatnonzero(tokens < 0)
    begins = np.concatenate([[0], np.cumsum(width)])
    tokens[spelled] = pieces.byte_ids[data[np.repeat(start, width)[spelled] + spelled - np.repeat(begins[:-1], width)[spelled]]]
    return tokens, begins[np.searchsorted(word, np.arange(len(lengths) + 1))]


def encode_column(pieces: Pieces, column: pa.Array) -> pa.Array:
    """Token ids of every text of an Arrow column; null stays null and an empty text has none."""
    marked = pc.replace_substring(pc.fill_null(column, ""), _MARK, " ")
    data, at = flat(pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise("", marked, " ")))
    if not len(data):
        return pa.array([None if x is None else [] for x in column.to_pylist()], pa.list_(pa.int32()))
    space = data == 0x20
    begins = space & ~np.concatenate([[False], space[:-1]])
    begins[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(begins)
    word_at = np.append(start, len(data))
    lengths = np.diff(word_at)
    place = np.arange(len(data)) - np.repeat(start, lengths)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(lengths.max()), _BASE)]))
    hashes = mixed(np.add.reduceat(_VALUES[data] * power[place], start))
    _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    own = lengths[example]
    own_at = np.concatenate([[0], np.cumsum(own)])
    tokens, first = _segment(pieces, data[np.repeat(start[example] - own_at[:-1], own) + np.arange(own_at[-1])], own_at)
    count = np.diff(first)[which]
    ends = np.concatenate([[0], np.cumsum(count)])
    out = tokens[np.repeat(first[:-1][which] - ends[:-1], count) + np.arange(ends[-1])]
    offsets = ends[np.searchsorted(start, at)].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.astype(np.int32)))
    return pc.if_else(pc.is_valid(column), lists, pa.scalar(None, lists.type)) if column.null_count else lists


def decode_column(pieces: Pieces, tokens: pa.Array) -> pa.Array:
    """The texts of lists of token ids; null stays null."""
    lists = pc.fill_null(tokens, []) if tokens.null_count else tokens
    ids, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    length = np.diff(pieces.offsets)[ids]
    ends = np.concatenate([[0], np.cumsum(length)])
    data = pieces.data[np.repeat(pieces.offsets[ids] - ends[:-1], length) + np.arange(ends[-1])].tobytes()
    at = ends[np.concatenate([[0], np.cumsum(sizes)])]
    missing = pc.is_null(tokens).to_pylist()
    return pa.array([None if gone else data[a + (a < b and data[a] == 0x20):b].decode("utf-8", "replace")
                     for a, b, gone in zip(at[:-1], at[1:], missing)], pa.string())


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Append ``tokens``, the ids of ``text``, in place of a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE):
                yield with_columns(part, **{tokens: encode_column(shared.value, part.column(text))})

    return docs.mapInArrow(run, schema_with(docs, [], **{tokens: T.ArrayType(T.IntegerType())}))


def decode(docs: DataFrame, pieces: Pieces, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Append ``text``, decoded from ``tokens``, in place of a column of that name.

    The text comes back as it was, but for the character U+2581, which the
    vocabulary uses for a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, tokens, SLICE // 4):
                yield with_columns(part, **{text: decode_column(shared.value, part.column(tokens))})

    return docs.mapInArrow(run, schema_with(docs, [], **{text: T.StringType()}))
