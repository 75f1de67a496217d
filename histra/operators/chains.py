"""Chains of commitment ids that previous-id references link, and the people
behind records without a person id.

A chain may hold a large share of all ids. Its summary is one row, and the
summaries of the largest chains, at most ``LARGE`` of them, are broadcast, so
no task gathers a large chain; the others are joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.operators.components import component_roots
from histra.sources.tables import shared_work_root

#: A chain with more than 1/LARGE of all ids is large.
LARGE = 1000


def chain_labels(raw: DataFrame) -> DataFrame:
    """(id_number, chain_id) for every commitment id and every linked previous
    one; chain_id is the smallest id of the chain."""
    shared_work_root(raw.sparkSession)
    linked = F.col("previous_id_number").isNotNull() & (F.col("previous_id_number") != 0)
    edges = raw.where(linked & F.col("id_number").isNotNull()).select(F.col("id_number").alias("a"), F.col("previous_id_number").alias("b"))
    ids = raw.select("id_number").unionAll(raw.where(linked).select("previous_id_number")).where("id_number IS NOT NULL").distinct()
    roots = component_roots(edges)
    return ids.join(roots, F.col("id_number") == F.col("node"), "left").select("id_number", F.coalesce("root", "id_number").alias("chain_id")).checkpoint()


def with_chain_summary(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` with chain_size, n_persons (distinct known persons on the
    chain's records) and only_person (the smallest of them)."""
    known = raw.where("idnumbercomb IS NOT NULL").select(F.col("id_number").alias("of"), "idnumbercomb").distinct()
    summary = (
        labels.join(known, F.col("id_number") == F.col("of"), "left")
        .groupBy("chain_id")
        .agg(
            F.count_distinct("id_number").alias("chain_size"),
            F.count_distinct("idnumbercomb").alias("n_persons"),
            F.min("idnumbercomb").alias("only_person"),
        )
        .checkpoint()
    )
    ids = summary.agg(F.sum("chain_size")).first()[0] or 0
    large = F.col("chain_size") > max(ids / LARGE, 1)
    few = F.broadcast(summary.where(large))
    return labels.join(few, "chain_id").unionByName(labels.join(few, "chain_id", "left_anti").join(summary.where(~large), "chain_id"))


def commitment_chains(raw: DataFrame) -> DataFrame:
    """One row per commitment id: chain_id, chain_size and n_persons."""
    return with_chain_summary(raw, chain_labels(raw)).select("id_number", "chain_id", "chain_size", "n_persons")


def recovered_persons(raw: DataFrame) -> DataFrame:
    """(id_number, person_id, n_candidates) for each commitment id with a record
    that lacks a person: the chain's person if it names exactly one."""
    lacking = raw.where("idnumbercomb IS NULL").select("id_number").distinct()
    found = with_chain_summary(raw, chain_labels(raw)).join(lacking, "id_number", "left_semi")
    person = F.when(F.col("n_persons") == 1, F.col("only_person"))
    return found.select("id_number", person.alias("person_id"), F.col("n_persons").alias("n_candidates")).checkpoint()
