"""Preparation of a text corpus, stage by stage.

``STAGES`` names the stages in order. Each takes (spark, docs, tables) and
returns the documents that go on, with unchanged columns; the last returns
them as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histra.llm import exact_dedup, language, mixing, pieces, simhash, vocabulary
from histra.sources.tables import new_run_folder, table_path


#: Tokens of the mixture for each token of the documents it is drawn from.
MIXTURE_BUDGET = 1.0


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any letter, and fill in missing languages with the likeliest of those that occur."""
    return language.drop_undetermined(docs, vocabulary.load(vocabulary.default_model()))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics; documents of rare kinds can return."""
    return mixing.sample_to_targets(docs, MIXTURE_BUDGET)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every document and check that its ids decode to its text."""
    return pieces.encoded_documents(docs, vocabulary.load(vocabulary.default_model()))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mixture", target_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``. Each result is
    written as Parquet to the shared work folder and read again, so that a
    failure repeats one stage at most."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
