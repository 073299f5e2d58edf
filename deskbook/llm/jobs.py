"""Jobs over a folder of tables: each reads whole tables and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm import (collocations, language, mixing, near_text, near_vectors, nearest, neural_lm, periodic, pieces, quality,
                          secrets, templates, warc)
from deskbook.llm.shared import table
from deskbook.session import new_run_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = language.fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of at least 0.8 between sets of word pairs."""
    return near_text.near_duplicates(table(spark, data_dir, "documents"), width=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of 1.5 times the corpus, weighted by source."""
    return mixing.mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: its own text, its source (the host) and the source's language section (the path)."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels"))
    return quality.assess(docs, model, F.col("source"), F.col("lang"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives and list what the archives hold."""
    folder = new_run_dir(spark, "web-archives")
    archives = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    held_out = language.fold("doc_id", 10) == 0
    model, counts = neural_lm.train(docs.where(~held_out))
    scores = neural_lm.score(docs, model, counts)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; sources own documents, and a source's languages are its repositories."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"), F.col("source"),
                                 F.concat_ws("/", "source", "lang"))
    return found.drop("live")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of at least 0.95."""
    return near_vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    vocabulary = pieces.load_pieces()
    docs = pieces.encode(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return pieces.decode(docs, vocabulary, text="decoded").select(
        "doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def repetitions(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return templates.extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of two to four words in every language of the documents."""
    return collocations.collocations(table(spark, data_dir, "documents"))
