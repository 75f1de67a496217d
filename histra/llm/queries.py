"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder that holds
``documents.parquet``, ``labels.parquet`` and ``pages.parquet`` and returns
one row per row of its main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histra.llm import exact_dedup, filter_audit, improbable, kneser_ney, language, licences, merkle, mixing, pieces, quality, simhash, toxicity, vocabulary, warc
from histra.sources.tables import new_run_folder, table_path


def fold(parts: int = 5) -> F.Column:
    """Part of the data that a document belongs to, by its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.copy_groups(spark.read.parquet(table_path(tables, "documents")))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(spark.read.parquet(table_path(tables, "documents")))


def mixture_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sampling weight, probability and copies of every document, for a sample with as many tokens as the documents."""
    return mixing.draw(spark.read.parquet(table_path(tables, "documents")), budget=1.0).drop("row")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """How each web page is stored in WARC archives that are written and read back."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    return warc.stored_pages(pages, new_run_folder(spark, "warc"))


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Known licences that documents consist of or name in a line."""
    return licences.scan(spark.read.parquet(table_path(tables, "documents")))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, distances from the language and verdict of every document."""
    return quality.judge(spark.read.parquet(table_path(tables, "documents")))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; fold 0 is held out from learning."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    known = vocabulary.load(vocabulary.default_model())
    langs, chance = language.learn(docs.where(fold() != 0), known)
    found = language.identify(docs.select("doc_id", "text"), langs, chance, known)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again as a check."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return pieces.encoded_documents(docs, vocabulary.load(vocabulary.default_model()))


def model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document; fold 1 is held out from learning."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    scored = kneser_ney.score(docs, docs.where(fold() != 1))
    return scored.select("doc_id", (fold() == 1).alias("held_out"), *scored.columns[1:])


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; fold 0 is held out from learning."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels")).where(fold() != 0).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")


def edited_likeness(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, held against an edited copy and the next document."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return improbable.compare_with_edits(docs, improbable.entropy_rarity(docs))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five filters removes from every source in each order of use."""
    return filter_audit.audit(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "labels")))


def manifest_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Way of every document to the root of the table's manifest, with about
    a seventh of them read with a wrong length, which must not verify."""
    length = F.col("n_chars")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return merkle.prove(spark.read.parquet(table_path(tables, "documents")), F.when(altered, length + 1).otherwise(length))
