"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per cell (source, language, topic). Raking then scales the
cells to one margin after the other until all three hold at once. A budget of
tokens turns a cell's factor into the copies that each of its documents gets
in expectation: whole copies first, then one draw for the rest. So a rare cell
that needs many copies takes nothing from the others. The cells are a Spark
table throughout, at most one row per combination of values that occurs.

The targets are the margins of one flattened table of cells, so they can
always be met together, whatever combinations occur. Targets that a caller
names may contradict each other: raking then ends with the closest mix that it
reached, and says how far it is off.

Null is a value of its own in every margin. A cell without tokens keeps the
factor 1. Draws depend on seed and doc_id only, so a lost task redraws the
same documents; rows of equal doc_id are drawn alike. An empty table gives an
empty result, and further columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.llm import topics
from histra.sources.tables import new_run_folder, shared_work_root

MARGINS = ("source", "lang", "topic")
#: Exponent that flattens observed shares into targets: 1 keeps them, 0 makes all cells equal.
FLATTEN = 0.9
TOLERANCE = 1e-3
MAX_CYCLES = 50


def flattened_targets(cells: DataFrame, exponent: float = FLATTEN) -> dict[str, DataFrame]:
    """For each margin (value, share): the margins of the table of cells whose
    token shares were raised to ``exponent``."""
    raised = cells.where("tokens > 0").select(*MARGINS, F.pow(F.col("tokens").cast("double"), F.lit(exponent)).alias("share"))
    total = raised.agg(F.sum("share")).first()[0] or 1.0
    return {m: raised.groupBy(m).agg((F.sum("share") / total).alias("share")) for m in MARGINS}


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` (the margins, tokens) with ``factor`` and ``gap``.

    tokens * factor has the shares that ``targets`` names for each margin. A
    value without a target gets factor 0. ``gap``, the same in every row, is
    the largest share of all tokens by which a margin is still off: at most
    ``TOLERANCE``, unless the targets contradict each other."""
    shared_work_root(cells.sparkSession)
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    for margin, shares in targets.items():
        wanted = shares.select(F.col(margin).alias("value"), (F.col("share") * total).alias(f"want_{margin}"))
        cells = cells.join(wanted, cells[margin].eqNullSafe(wanted["value"]), "left").drop("value").fillna(0.0, [f"want_{margin}"])
    cells = cells.withColumn("factor", F.lit(1.0)).checkpoint()
    sums = {m: F.sum(F.col("tokens") * F.col("factor")).over(Window.partitionBy(m)) for m in targets}
    gap = 0.0
    for _ in range(MAX_CYCLES):
        for margin in targets:
            cells = cells.withColumn("now", sums[margin]).withColumn(
                "factor", F.when(F.col("now") > 0, F.col("factor") * F.col(f"want_{margin}") / F.col("now")).otherwise(F.col("factor"))
            )
        cells = cells.drop("now").checkpoint()
        off = [F.max(F.abs(F.col(f"now_{m}") - F.col(f"want_{m}"))) for m in targets]
        gaps = cells.where("tokens > 0").withColumns({f"now_{m}": sums[m] for m in targets}).agg(*off).first()
        gap = max(g or 0.0 for g in gaps) / (total or 1.0)
        if gap <= TOLERANCE:
            break
    return cells.select(*targets, "tokens", F.when(F.col("tokens") > 0, F.col("factor")).otherwise(1.0).alias("factor"), F.lit(gap).alias("gap"))


def draw(docs: DataFrame, seed: int = 17, budget: float | None = None, on_disk: bool = False) -> DataFrame:
    """Decision for every row of ``docs``: (row, source, lang, topic, doc_id,
    n_tokens, weight, probability, copies, sampled), ``row`` holding its columns.

    The sample's mix meets the targets in expectation. It has ``budget``
    tokens for each token of ``docs``; without a budget it is as large as it
    can be with no document repeated, and the cell with the largest weight
    decides its size. ``weight`` is the factor of the document's cell,
    ``copies`` how often the document is in the sample, ``probability`` the
    chance that it is there at all. A document without
    tokens brings the budget no nearer, so it is never repeated. ``on_disk``
    learns topics with less memory and more time.
    """
    shared_work_root(docs.sparkSession)
    named = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("doc_id"),
        F.col("text").alias("text"),
        F.col("source").alias("source"),
        F.col("lang").alias("lang"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
    )
    # written, so that words are counted once; learning and the sums then read narrow columns only
    path = new_run_folder(docs.sparkSession, "mixing")
    topics.counted(named).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    described = topics.assign_counted(stored, topics.learn_counted(stored, on_disk=on_disk))
    cells = described.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    weights = rake(cells, flattened_targets(cells)).withColumnRenamed("factor", "weight").checkpoint()
    scale = budget  # the weights keep the number of tokens
    if scale is None:
        scale = 1 / (weights.where("tokens > 0").agg(F.max("weight")).first()[0] or 1.0)
    same = [described[m].eqNullSafe(weights[m]) for m in MARGINS]
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    expected = F.when(F.col("n_tokens") > 0, F.col("weight") * scale).otherwise(F.least(F.lit(1.0), F.col("weight") * scale))
    return (
        described.join(weights.select(*MARGINS, "weight"), same)
        .select("row", *(described[m] for m in MARGINS), "doc_id", "n_tokens", "weight")
        .withColumn("probability", F.least(F.lit(1.0), expected))
        .withColumn("copies", F.floor(expected) + (chance < expected - F.floor(expected)).cast("long"))
        .withColumn("sampled", F.col("copies") > 0)
    )


def sample_to_targets(docs: DataFrame, budget: float | None = None) -> DataFrame:
    """The drawn rows of ``docs``, each as often as it was drawn, columns unchanged.

    Workers of earlier steps may still hold memory, so topics are learned from disk."""
    return draw(docs, budget=budget, on_disk=True).where("sampled").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
