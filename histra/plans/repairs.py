"""Jobs that repair or pass on the sentence export: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histra.operators import chains, groom, repair
from histra.sources import tables


def recover_person_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records without a person id and who they belong to by their linked
    commitments. All records, repaired, are written as ``sentence_rows``."""
    raw = tables.read_raw(spark, root, "sentence_rows")
    found = chains.recovered_persons(raw).withColumnRenamed("id_number", "_id")
    joined = raw.join(found, (F.col("id_number") == F.col("_id")) & F.col("idnumbercomb").isNull(), "left")
    repaired = joined.withColumn("idnumbercomb", F.coalesce("idnumbercomb", "person_id")).select(raw.columns)
    tables.write_table(repaired, out or tables.new_run_folder(spark, "recover_person_ids"), "sentence_rows")
    return joined.where("idnumbercomb IS NULL").select("source_row", "id_number", "person_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"))


def recover_cohort_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """People with a missing offense code and the label that its description
    leads to. All records with their group are written as ``sentence_groups``."""
    rows = repair.with_recovered_group(groom.sentence_keys(tables.read_raw(spark, root, "sentence_rows")))
    tables.write_table(repair.filled_groups(rows), out or tables.new_run_folder(spark, "recover_cohort_labels"), "sentence_groups")
    return repair.recovered_labels(rows)


def shareable_extract(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """The sentence export without names, ids, places, narratives and days,
    written as ``extract``. ``secret`` is not stored anywhere."""
    rows = repair.shareable(groom.sentence_keys(tables.read_raw(spark, root, "sentence_rows")), secret)
    folder = out or tables.new_run_folder(spark, "shareable_extract")
    tables.write_table(rows, folder, "extract")
    return tables.read_table(spark, folder, "extract")
