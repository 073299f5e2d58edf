"""The whole pipeline over odd tables: null and repeated ids, columns with any names, and no rows."""

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, live boolean, copies int, mixed string, copy int, "
          "row string, row_id int, own int, times int")


def _text(i):
    return " ".join(f"word{i * 7 + k} and" for k in range(40))


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows):
        full = [(i, t, "en", s, len(t or ""), True, 5, "m", 7, "r", 1, 2, 3) for i, t, s in rows]
        spark.createDataFrame(full, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)
    return write


def test_odd_rows_pass_every_stage(spark, folder):
    # the password is made up
    rows = [(None, _text(0), "a"), (None, _text(0), "a"), (None, _text(1) + " password=x9K2mQ7vLp4TzR8w", "a"),
            (5, _text(2), "a"), (5, _text(3), "b"), (5, _text(2), None), (6, None, "b"), (7, "", "b"), (8, _text(4), "b"), (9, _text(5), None)]
    data = folder(rows)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data), "stage")
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")], name
        assert {(r.live, r.copies, r.mixed, r["copy"], r.row, r.row_id, r.own, r.times) for r in docs.collect()} == {
            (True, 5, "m", 7, "r", 1, 2, 3)}, name
        if name == "MinHash near-dedup":
            assert sorted(r.text[:6] for r in docs.collect()) == ["word0 ", "word14", "word21", "word28", "word35", "word7 "]
        if name == "secret scans":
            assert [r.text[-17:] for r in docs.collect() if "[secret]" in r.text] == ["word46 and [secret]"[-17:]]
    assert corpus_pipeline.run(spark, data).where("size(tokens) > 0").count() == docs.count() > 0


def test_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
