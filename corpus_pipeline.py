"""From raw documents to a tokenized training corpus.

The stages, in order: drop documents without a recognisable language, keep one
document of each near-duplicate group, replace live secrets, mix the sources to
their target weights, and encode the texts as pieces. Each stage reads what the
one before it wrote and returns the columns of ``documents``; the last returns
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm import language, mixing, near_text, pieces, secrets
from deskbook.llm.shared import numbered, stored, table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined; rows come back unchanged.

    Without any labelled document no language can be learned; then only texts without a letter are dropped.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language.identify(docs, model)
    # the operator replaces columns of its own names, so only the input's columns are taken back
    return labelled.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles.

    Every row counts as a document of its own, whatever its id. Rows without a text or word are no copies and stay.
    """
    rows = numbered(docs, "numbered-documents")
    groups = near_text.near_duplicates(rows.select("row_id", F.col("row.text").alias("text")), key="row_id")
    dropped = stored(groups.where("NOT kept").select("row_id"), "dropped-documents")
    return rows.join(dropped, "row_id", "left_anti").select("row.*")


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that look live; every row stays, and null texts stay null."""
    clean = secrets.redact(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words.

    Which ones depends on their ids, so reruns agree. Rows that share an id, or
    have none, come equally often. Documents without a word leave.
    """
    copies = mixing.mix(docs).groupBy(F.col("doc_id").alias("mixed")).agg(F.max("copies").alias("times")).where("times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own"))
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))
    return rows.join(copies, F.col("own").eqNullSafe(F.col("mixed"))).select("row", repeated).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the document's id, language and source; a null text has null tokens."""
    return pieces.encode(docs, pieces.load_pieces()).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("language ID", identify_language),
    ("MinHash near-dedup", drop_near_duplicates),
    ("secret scans", replace_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
