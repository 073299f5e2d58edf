"""Archives and embedding operators on small made-up rows, odd ones included."""

import numpy as np
import pytest

from deskbook.llm import near_vectors, nearest, warc
from deskbook.session import new_run_dir


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "http://b.example", "<p>é</p>"), (4, "u", ""),
             (5, "u", "x" * 3_000_000)] + [(i, f"http://c.example/{i}", f"<html>page {i} " + "text " * 40) for i in range(6, 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, new_run_dir(spark, "pages"))).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        assert rows[page].payload_bytes == len((html or "").encode())
        assert (rows[page].record_type, rows[page].refers_to) == (("response", None) if page == first else ("revisit", first))
        if page == first:
            assert rows[page].html == (html or "")
    assert rows[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    empty = warc.write_archives(table.where("false"), new_run_dir(spark, "no-pages"))
    assert warc.read_archives(empty).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * 0.05
    x[200:260] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [float("inf")] * 16), (605, [])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_duplicate_vectors_equal_brute_force(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(10):
        group = np.where(near, group, len(x)).min(axis=1)
    rows = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert [rows[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in range(len(x))] == group.tolist()
    assert all(rows[i].kept and rows[i].n_links == 0 for i in range(600, 606))
    assert near_vectors.near_duplicate_vectors(table.where("false")).count() == 0


def test_nearest_vectors(vectors):
    x, table = vectors
    rows = nearest.nearest(table, table["vec_id"] % 20 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 600, 20):
        own = [r for r in rows if r.query_id == q]
        score = x @ x[q]
        want = [i for i in np.lexsort((np.arange(600), -np.round(score, 9))) if i != q][:20]
        assert len(own) == 20 and all(r.score == pytest.approx(score[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(want))
    assert hits >= 0.9 * 600
    few = nearest.nearest(table.where("vec_id < 5 OR vec_id >= 600"), table["vec_id"] == 0).collect()
    assert len(few) == 4 and nearest.nearest(table.where("false"), table["vec_id"] == 0).count() == 0


def test_pages_that_share_a_number_keep_their_own_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "one"), (2, "u", "two"), (3, "u", "one"), (3, "u", "two"), (3, "u", "own")],
                                  "page_id long, url string, html string")
    out = warc.read_archives(warc.write_archives(pages, (tmp_path / "archives").as_uri())).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.html or "") for r in out) == [
        (1, 0, "one"), (2, 0, "two"), (3, 0, "own"), (3, 1, ""), (3, 2, "")]
