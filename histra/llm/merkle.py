"""Merkle manifest of a document table: one root that any change would alter.

Every row is a leaf. The leaves of a language form a tree in order of doc_id,
the roots of the languages form a tree above them, and each node is the hash
of two consecutive ones below (of one, at an odd end).

The levels are stored as node rows with a link to their parent. One row spans
``SPAN`` levels: its path holds the siblings met on the way to the parent. A
recursive query then climbs from every leaf to the root. At each row it
appends the siblings and folds the leaf, as the reader finds it now, into the
root that it would lead to. Three or four steps reach the root of billions of
documents, and above the leaves there is one node row for 256 documents, so a
climb moves little data.

Positions within a language come from a range-partitioned sort and the row
counts of its partitions, so no language is sorted in one task. Rows that
repeat are leaves of their own. A null language is a language, before all
others. An empty table gives an empty result. Columns other than those of
``FIELDS`` are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histra.sources.tables import new_run_folder, shared_work_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of the tree in a node row.
SPAN = 8
WIDTH = 1 << SPAN

HASH_OF = "unhex(sha2(concat({}), 256))"
PAIR = HASH_OF.format("lower(hex(get(l, 2 * i))), coalesce(lower(hex(get(l, 2 * i + 1))), '')")
# Levels of a block, lowest first: as many as its height, then stop.
LEVELS = f"""
aggregate(slice(sequence(1, {SPAN}), 1, height), array(transform(nodes, x -> x.hash)), (levels, k) -> array_append(levels,
  flatten(transform(array(element_at(levels, -1)), l -> transform(sequence(0, (size(l) - 1) div 2), i -> {PAIR})))))
"""
PATHS = f"""
transform(nodes, (x, p) -> named_struct('at', x.at, 'hash', x.hash, 'row', x.row, 'name', x.name,
  'path', transform(slice(sequence(0, {SPAN - 1}), 1, height), k -> get(levels[k], shiftright(p, k) ^ 1))))
"""
LEFT, RIGHT = HASH_OF.format("lower(hex(s.sibling)), lower(hex(h))"), HASH_OF.format("lower(hex(h)), coalesce(lower(hex(s.sibling)), '')")
FOLD = f"""
aggregate(transform({{path}}, (s, k) -> named_struct('sibling', s, 'right', shiftright({{at}}, k) & 1)), {{start}},
  (h, s) -> IF(s.right = 1, {LEFT}, {RIGHT}))
"""
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT row.doc_id, hash AS leaf, parent, array_compact(path) AS siblings,
    {FOLD.format(path="path", at="at", start="coalesce(row.found, hash)")} AS folded, CAST(NULL AS BINARY) AS subroot
  FROM {{leaves}}
  UNION ALL
  SELECT c.doc_id, c.leaf, n.parent, concat(c.siblings, array_compact(n.path)),
    {FOLD.format(path="n.path", at="n.at", start="c.folded")}, coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {{nodes}} n ON c.parent = n.name
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot,
  sha2(array_join(transform(siblings, s -> lower(hex(s))), ''), 256) AS proof_sha256, lower(hex(folded)) AS folded_root
FROM climb WHERE parent IS NULL
"""


def leaf_hash(n_chars: Column) -> Column:
    """Hash of a row with ``n_chars`` in place of its own: each field as byte
    count, ':' and value, or '-' for null."""
    values = [(n_chars if name == "n_chars" else F.col(name)).cast("string") for name in FIELDS]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the position in their ``tree`` by ``order``, and ``n``, the size of the tree."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # written once: a repeated task could otherwise draw other range bounds
    placed = (
        rows.repartitionByRange(parts, "tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
        .checkpoint()
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("tree", "part")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
        .select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    )
    return placed.join(starts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Node rows of all trees of ``nodes`` (tree, at, n, hash, row, name), one
    table for each ``SPAN`` levels: at, hash, row, name, path, parent, and
    tree and top where the row's parent is the root."""
    tables = []
    while True:
        height = F.when(F.col("n") > WIDTH, SPAN).when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
        blocks = (
            nodes.groupBy("tree", "n", F.shiftright("at", SPAN).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "hash", "row", "name"))).alias("nodes"))  # WIDTH at most
            .withColumn("height", height)
            .withColumn("levels", F.expr(LEVELS))
            .withColumn("top", F.expr("element_at(levels, -1)[0]"))
            .withColumn("up", F.concat_ws("/", "tree", F.lit(len(tables) + 1), "block"))
            .checkpoint()
        )
        last = F.col("n") <= WIDTH
        tables.append(
            blocks.select("tree", "top", last.alias("last"), F.when(~last, F.col("up")).alias("parent"), F.inline(F.expr(PATHS)))
        )
        if (blocks.agg(F.max("n")).first()[0] or 0) <= WIDTH:
            return tables
        nodes = blocks.where(~last).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"), F.col("top").alias("hash"),
            F.lit(None).cast("struct<doc_id:bigint,found:binary>").alias("row"), F.col("up").alias("name"),
        )


def tops(tables: list[DataFrame]) -> DataFrame:
    """(tree, hash): the root of every tree."""
    ends = [t.where("last").select("tree", F.col("top").alias("hash")) for t in tables]
    found = ends[0]
    for t in ends[1:]:
        found = found.unionAll(t)
    return found.distinct()


def prove(docs: DataFrame, n_chars_found: Column) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, subroot (of its language),
    root, proof_sha256 (hash of all siblings on the way up), folded_root (the
    root that follows from the row with ``n_chars_found``) and verified:
    whether that is the root."""
    spark = docs.sparkSession
    shared_work_root(spark)
    leaf, found = leaf_hash(F.col("n_chars")), leaf_hash(n_chars_found)
    changed = ~n_chars_found.eqNullSafe(F.col("n_chars"))
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),  # '-' sorts before '='
        "doc_id",
        leaf.alias("hash"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.when(changed, found).alias("found")).alias("row"),
        F.lit(None).cast("string").alias("name"),
    )
    by_language = grow(numbered(rows, ["doc_id", "hash"]))
    subroots = tops(by_language).withColumns({"name": F.concat("tree", F.lit("/")), "row": F.lit(None).cast("struct<doc_id:bigint,found:binary>")})
    across = grow(numbered(subroots.withColumn("tree", F.lit("")), ["name"]))
    root = tops(across).first()
    linked = [t.withColumn("parent", F.coalesce("parent", F.concat("tree", F.lit("/")))) for t in by_language]
    none = F.lit(None).cast("binary")
    nodes = [t.withColumn("subroot", none) for t in linked[1:]] + [across[0].withColumn("subroot", F.col("hash"))] + [t.withColumn("subroot", none) for t in across[1:]]
    upper = nodes[0].select("name", "at", "path", "parent", "subroot")
    for t in nodes[1:]:
        upper = upper.unionAll(t.select("name", "at", "path", "parent", "subroot"))
    folder = new_run_folder(spark, "merkle")
    upper.write.parquet(f"{folder}/nodes")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # all leaves climb
    try:
        spark.sql(CLIMB, leaves=linked[0], nodes=spark.read.parquet(f"{folder}/nodes")).write.parquet(f"{folder}/proofs")
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)
    top = F.lit(root["hash"].hex() if root else None).cast("string")
    return spark.read.parquet(f"{folder}/proofs").select(
        "doc_id", "leaf", "subroot", top.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == top).alias("verified")
    )
