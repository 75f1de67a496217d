"""Structured Streaming jobs over sentence records landing as files.

Records arrive as Parquet files in a landing folder (any order of arrival,
records years late included). Each job keeps its progress in a checkpoint
folder, so a restart resumes at the first unprocessed file, and writes each
micro-batch through ``foreachBatch`` into a folder named after the batch id
with overwrite semantics: a batch replayed after a failure replaces its own
output instead of adding a second copy. Together this gives exactly-once
results.

Running totals are streaming aggregations keyed by person. They need no
watermark because the totals cover the whole history by definition; their
state holds one row per person, not per record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from histra.functions.nullsafe import flag_product, poison_count_if, poison_sum
from histra.operators import cohort, groom, history, levels, quality
from histra.sources import schemas


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw sentence records from a landing folder (declared schema)."""
    reader = spark.readStream.schema(schemas.SENTENCE_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(stream: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


# ------------------------------------------------------------ ingest check


def start_ingest_check(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Check arriving records; passing ones go to ``out/accepted``, failing
    ones with their reasons to ``out/quarantine``."""
    checked = quality.check_reasons(read_landing(spark, landing, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reasons") == "").drop("reasons").write.mode("overwrite").parquet(
                _batch_path(f"{out}/accepted", batch_id)
            )
            batch.where(F.col("reasons") != "").write.mode("overwrite").parquet(
                _batch_path(f"{out}/quarantine", batch_id)
            )
        finally:
            batch.unpersist()

    return _start(checked, sink, checkpoint, "append", available_now, "ingest_check")


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Failing records written so far."""
    schema = T.StructType(
        [*schemas.SENTENCE_ROWS.fields, T.StructField("reasons", T.StringType()), T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(schema).parquet(f"{out}/quarantine")


# ------------------------------------------------------------ person state


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the finished versions of a state table, oldest first."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("batch_id=")) for f in files)


def _fold_sink(spark: SparkSession, out: str, key: str = "person_id"):
    """Fold each batch of changed rows into a table with one row per key.

    A batch writes the next version of the whole table, so readers never see
    a half-written one and a batch that is replayed writes the same version
    again. Versions that this run has written are removed once two newer ones
    exist, so the folder does not grow with the number of batches.
    """
    folder, written = f"{out}/current", []

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in _versions(spark, folder) if v < batch_id]
        batch.persist()
        try:
            rows = batch
            if earlier:
                old, changed = spark.read.parquet(_batch_path(folder, earlier[-1])), batch.select(F.col(key).alias("_changed"))
                rows = old.join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_anti").unionByName(batch)
            rows.write.mode("overwrite").parquet(_batch_path(folder, batch_id))
        finally:
            batch.unpersist()
        written.append(batch_id)
        for version in [v for v in written if earlier and v < earlier[-1]]:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_batch_path(folder, version))
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            written.remove(version)

    return sink


def latest_state(spark: SparkSession, out: str) -> DataFrame:
    """The state table as of the last finished batch: one row per key."""
    folder = f"{out}/current"
    return spark.read.parquet(_batch_path(folder, _versions(spark, folder)[-1]))


def start_person_totals(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    flag_group: str = history.FLAG_GROUP,
    cutoff: _dt.date = history.CUTOFF,
) -> StreamingQuery:
    """Person-level conviction measures kept current as records arrive."""
    keyed = groom.sentence_keys(read_landing(spark, landing, max_files_per_trigger))
    flagged = levels.with_flags(keyed, flag_group, cutoff)
    totals = flagged.groupBy("person_id").agg(*levels.row_measures())
    return _start(totals, _fold_sink(spark, out), checkpoint, "update", available_now, "person_totals")


def person_totals(spark: SparkSession, out: str) -> DataFrame:
    return latest_state(spark, out).select("person_id", *levels.MEASURES)


def start_cohort_state(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    flag_group: str = history.FLAG_GROUP,
    cutoff: _dt.date = history.CUTOFF,
) -> StreamingQuery:
    """Per-person drug-before and drug-after sums kept current."""
    keyed = groom.sentence_keys(read_landing(spark, landing, max_files_per_trigger))
    d = history.drug_flag(F.col("offense_arrest_cd"), flag_group)
    a = history.after_flag(F.col("begin_date"), cutoff)
    rows = keyed.select(
        "person_id", flag_product(d, ~a).alias("_before"), flag_product(d, a).alias("_after")
    )
    sums = rows.groupBy("person_id").agg(
        poison_sum("_before").alias("B"), poison_count_if(F.col("_after") > 0).alias("A")
    )
    return _start(sums, _fold_sink(spark, out), checkpoint, "update", available_now, "cohort_state")


def cohort_counts(spark: SparkSession, out: str) -> DataFrame:
    """Persons per label from the current per-person sums."""
    state = latest_state(spark, out)
    labels = state.select(cohort.label_expr(F.col("B"), F.col("A")).alias("drug_conviction_history"))
    return (
        labels.where(F.col("drug_conviction_history").isNotNull())
        .groupBy("drug_conviction_history")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )

