"""Topics learned from the texts themselves.

Words are hashed to counts, weighted by how few documents use them, and all
documents are split into clusters by bisecting k-means. Every text then
belongs to the cluster whose centre is nearest. Learning reads every document
many times, so it works on the stored counts of words, not on the texts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

TOPICS = 8
#: Places that words are hashed to.
PLACES = 1024


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with ``counts`` of the lower-cased words in place of text, and whether it is ``worded``; a null text has no word."""
    words = docs.withColumn("words", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{L}+"), ""))
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=PLACES).transform(words)
    return counts.withColumn("worded", F.size("words") > 0).drop("text", "words")


def learn_counted(docs: DataFrame, seed: int = 17, on_disk: bool = False) -> PipelineModel | None:
    """Topic model of all of ``docs`` (of :func:`counted`); None if no document has a word.

    ``on_disk`` keeps the weighted counts on disk between readings: slower, but
    executors then hold only a few numbers for each document."""
    worded = docs.where("worded").select("counts")
    if worded.isEmpty():
        return None
    # counts are a small part of the stored rows: fewer, fuller tasks for the many short passes
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, worded.rdd.getNumPartitions() // 8)
    worded = worded.coalesce(tasks)
    weights = Pipeline(stages=[IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="direction")]).fit(worded)
    directions = weights.transform(worded).select("direction")
    if on_disk:  # k-means keeps all vectors in memory unless its input is persisted already
        directions.persist(StorageLevel.DISK_ONLY)
    try:
        clusters = BisectingKMeans(featuresCol="direction", predictionCol="topic", k=TOPICS, seed=seed).fit(directions)
    finally:
        if on_disk:
            directions.unpersist()
    return PipelineModel([*weights.stages, clusters])


def assign_counted(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` (of :func:`counted`) with ``topic`` in place of the counts; null where a text has no word."""
    if model is None:
        return docs.drop("counts", "worded").withColumn("topic", F.lit(None).cast("string"))
    found = model.transform(docs)
    return found.withColumn("topic", F.when(F.col("worded"), F.col("topic").cast("string"))).drop("counts", "worded", "weighted", "direction")


def learn(docs: DataFrame, seed: int = 17) -> PipelineModel | None:
    """Topic model of all of ``docs`` (text, ...); None if no document has a word."""
    return learn_counted(counted(docs.select("text")), seed)


def assign(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` (text, ...) with ``topic`` in place of text; null where a text has no word."""
    return assign_counted(counted(docs), model)
