"""Secrets in texts, judged by who else has them.

A pattern cannot tell a live key from the one in everybody's tutorial. The
corpus can: an example is copied by many owners, a live credential appears with
one. Every candidate's value is hashed, the hashes are counted by distinct
owners and repositories over the whole corpus, and only values that are rare
and look random are called live.

Three kinds of candidates are counted and listed for every text. Others, and
bare repeats of a value that is live elsewhere, are judged by the same owners
and listed where they are live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import numbered, over_slices, stored

#: Kind, pattern, the group that holds the value, and its least length. Kinds are in order of precedence.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)

#: Further candidates, listed only if they are live: key blocks, and tokens known by how they begin.
MORE_KINDS = (
    ("block", re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:(?!-----)[\s\S])+-----END [A-Z0-9 ]+-----"), 0, 64),
    ("prefix", re.compile(r"(?<![A-Za-z0-9])(?:gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|[rs]k_live_|sk-|AIza|ASIA|npm_|"
                          r"pypi-|hf_|SG\.|dop_v1_|eyJ)[A-Za-z0-9_.-]+"), 0, 20),
)
REPEAT = "repeat"

#: What a value without a mark can look like: a run of the characters that values consist of.
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")

#: Places per live value of the filter that tells which runs may be live values, and its largest size (32 MB).
PLACES_PER_VALUE, MOST_PLACES = 32, 1 << 28

#: A value in the hands of more owners than this is a copied example, and so is one that its owners put
#: into more repositories than this, as a vendor does with sample settings.
MOST_OWNERS, MOST_REPOSITORIES = 2, 20

#: Bits per character below which a value is a placeholder rather than a key. A value of n characters has
#: log2(n) at most, so one of fewer than 16 needs the same share of what its length allows.
LEAST_ENTROPY = 3.0

REPLACEMENT = "[secret]"


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _looks_random(value: str) -> bool:
    return _entropy(value) >= LEAST_ENTROPY * min(1.0, math.log2(len(value)) / 4)


def _code(value: str) -> int:
    return int.from_bytes(hashlib.sha256(value.encode("utf-8", "replace")).digest()[:8], "big", signed=True)


def _matches(text: str, kinds: tuple) -> list[tuple[int, int, int, int, bool]]:
    """Start, place of the kind, end, hash of the value and whether it looks random, in order."""
    found = []
    for k, (_, pattern, group, least) in enumerate(kinds):
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= least:
                found.append((m.start(), k, m.end(), _code(value), _looks_random(value)))
    return sorted(found)


def _scan(text: str) -> list[tuple[int, int, int, int, bool]]:
    return _matches(text, KINDS)


def _outside(found: list[tuple], taken: list[tuple]) -> list[tuple]:
    """Those of ``found`` that do not begin inside a span of ``taken``; both are in order."""
    out, at, end = [], 0, 0
    for f in found:
        while at < len(taken) and taken[at][0] <= f[0]:
            end = max(end, taken[at][2])
            at += 1
        if f[0] >= end:
            out.append(f)
    return out


def _scan_more(text: str, base: list[tuple]) -> list[tuple[int, int, int, int, bool]]:
    return _outside(_matches(text, MORE_KINDS), base)


def _live_places(values: DataFrame) -> tuple[int, bytes]:
    """A filter over live ``values``: its number of places, as many as they ask for, and one bit for each."""
    values = stored(values, "live-values")
    places = min(MOST_PLACES, max(1 << 16, 1 << (PLACES_PER_VALUE * values.count()).bit_length()))
    words = (values.select(F.pmod("value", F.lit(places)).alias("place"))
             .groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits")).toArrow())
    bits = np.zeros(places // 64, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return places, bits.tobytes()


def _repeats(text: str, places: int, live: bytes) -> list[tuple[int, int, int, int, bool]]:
    """Runs that may be live values: as they stand, without final dots, or what follows an equals sign."""
    found = []
    for m in _RUN.finditer(text):
        whole = m[0]
        short = whole.rstrip(".")
        for value in dict.fromkeys((whole, short, short[short.rfind("=", 0, -2) + 1:])):
            place = _code(value) % places
            if live[place >> 3] >> (place & 7) & 1:
                start = m.start() + whole.index(value)
                found.append((start, len(MORE_KINDS), start + len(value), _code(value), True))
                break
    return found


#: A span's kind is its place among all kinds, of which the first three are always listed.
_NAMES = [name for name, *_ in KINDS + MORE_KINDS] + [REPEAT]
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("value", pa.int64()), ("random", pa.bool_())])


def _holders(values: DataFrame) -> DataFrame:
    """Owners and repositories of every value that is marked as a secret somewhere, and whether it looks random."""
    state = [F.max("marked").alias("marked"), F.max("random").alias("random")]
    return (values.groupBy("value", "owner", "repository").agg(*state)
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"), *state)
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), *state)
            .where("marked"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Every row's secrets and what the corpus says about them.

    Returns ``key``, the number of each kind (``n_assign, n_access, n_hex``),
    ``base_sha256`` of their spans, ``spans`` (``kind:start:end`` in code points,
    joined by commas: all of the three kinds, and others that are live, by start
    and then kind), ``n_live, n_example``, and ``live``, the spans of live secrets. Null
    texts are empty. A null owner or repository counts as one of its own name.
    Rows that repeat a key are judged one by one.
    """
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), F.col(text).alias("text"))

    def mark(part: pa.RecordBatch) -> pa.RecordBatch:
        values = [(o, r, f[3], f[4]) for o, r, t in zip(*(part.column(k).to_pylist() for k in ("owner", "repository", "text")))
                  for base in [_scan(t or "")] for f in base + _scan_more(t or "", base)]
        columns = zip(*values) if values else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.string(), pa.int64(), pa.bool_()))], names=["owner", "repository", "value", "random"])

    copied = (F.col("owners") > MOST_OWNERS) | (F.col("repositories") > MOST_REPOSITORIES)
    live = ~copied & F.col("random")
    marked = rows.mapInArrow(over_slices("text", mark), "owner string, repository string, value long, random boolean")
    shared = docs.sparkSession.sparkContext.broadcast(
        _live_places(_holders(marked.withColumn("marked", F.lit(True))).where(live).select("value")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, live_bits = shared.value
        some, fields = any(live_bits), [f.name for f in _SPAN]

        def one(part: pa.RecordBatch) -> pa.RecordBatch:
            counts, sums, values = [[], [], []], [], []
            for t in part.column("text").to_pylist():
                found = _scan(t or "")
                more = _scan_more(t or "", found)
                if some:
                    more += _outside(_repeats(t or "", places, live_bits), sorted(found + more))
                for k, column in enumerate(counts):
                    column.append(sum(f[1] == k for f in found))
                base = ",".join(f"{KINDS[k][0]}:{start}:{end}" for start, k, end, *_ in found)
                sums.append(hashlib.sha256(base.encode()).hexdigest())
                values.append([dict(zip(fields, f)) for f in found + [(s, len(KINDS) + k, *rest) for s, k, *rest in more]])
            return pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(sums, pa.string()), pa.array(values, pa.list_(_SPAN))],
                names=["doc", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256", "found"])

        yield from over_slices("text", one)(batches)

    kind = docs.schema[key].dataType.simpleString()
    scanned = stored(rows.mapInArrow(scan, (
        f"doc {kind}, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, "
        "found array<struct<start:int,kind:int,stop:int,value:long,random:boolean>>"))
        .withColumn("row_key", F.monotonically_increasing_id()), "secret-spans")
    values = scanned.where("size(found) > 0").select("row_key", "owner", "repository", F.explode("found").alias("f")).select(
        "row_key", "owner", "repository", "f.*")
    holders = stored(_holders(values.withColumn("marked", F.col("kind") != _NAMES.index(REPEAT))).drop("random", "marked"),
                     "secret-holders")
    judged = (values.drop("owner", "repository").join(holders, "value")
              .groupBy("row_key").agg(F.count_if(live).alias("n_live"),
                                      F.count_if(copied).alias("n_example"),
                                      F.sort_array(F.collect_list(F.when(live, F.struct("start", "stop")))).alias("live"),
                                      F.sort_array(F.collect_list(F.when(live | (F.col("kind") < len(KINDS)), F.struct(
                                          "start", "kind", "stop")))).alias("listed")))
    names = F.array(*map(F.lit, _NAMES))
    spans = F.array_join(F.transform("listed", lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["stop"])), ",")
    return (scanned.join(judged, "row_key", "left").select(
        F.col("doc").alias(key), "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce(spans, F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"), "live"))


def redact(docs: DataFrame, owner: Column, repository: Column, text: str = "text") -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced; no row is dropped and examples stay.

    Every row is judged by itself, whatever its keys and however often it is
    repeated. Null texts stay null.
    """
    rows = numbered(docs, "rows-with-secrets", owner=owner, repository=repository)
    asked = rows.select("row_id", "owner", "repository", F.col("row")[text].alias("text"))
    found = (find_secrets(asked, F.col("owner"), F.col("repository"), "row_id").where("n_live > 0")
             .select("row_id", "live"))
    whole = F.col("row")[text]
    # what lies between the spans, each span as one mark; overlapping spans share one
    body = F.aggregate(
        "live", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(F.greatest(s["at"], x["stop"]).alias("at"), F.concat(s["out"], F.when(
            x["start"] >= s["at"], F.concat(F.substring(whole, s["at"] + 1, x["start"] - s["at"]), F.lit(REPLACEMENT)))
            .otherwise("")).alias("out")),
        lambda s: F.concat(s["out"], F.substring(whole, s["at"] + 1, F.char_length(whole))))
    clean = F.when(F.col("live").isNotNull(), body).otherwise(whole).alias(text)
    return rows.join(found, "row_id", "left").select(*(clean if c == text else F.col("row")[c].alias(c) for c in docs.columns))
