"""How document filters interact: what each removes in every order of use.

Five filters can be applied in 120 orders. Whether a document falls at a step
depends only on the set of filters that it fails, so the documents are first
counted by part and failed set, at most 32 cells a part. Every cell is then
folded over the array of orders, which gives 600 weighted steps, and the cells
of a part are merged by adding the steps up element by element.

Null texts count as empty, null sources as the part ''. A filter that removes
nothing still has its rows, with zeros. Rows that repeat a doc_id count each;
a null doc_id comes after all others. An empty table gives an empty result.
Only the named columns of ``docs`` and ``labels`` are read.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A few words; B mostly repeated words; C many capitals; D marks of markup; E a copy of an earlier text.
FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# One cell's steps: 'left' is what earlier steps of the order have let through.
STEPS = f"""
flatten(transform(orders, o -> aggregate(
  sequence(1, {len(FILTERS)}),
  named_struct('left', n, 'steps', CAST(array() AS array<struct<filter_order string, step int, {', '.join(c + ' bigint' for c in COUNTS)}>>)),
  (s, k) -> named_struct(
    'left', IF(contains(fails, substr(o, k, 1)), 0L, s.left),
    'steps', array_append(s.steps, named_struct(
      'filter_order', o, 'step', k,
      'kept', IF(contains(fails, substr(o, k, 1)), 0L, s.left),
      'removed', IF(contains(fails, substr(o, k, 1)), s.left, 0L),
      'redundant', IF(contains(fails, substr(o, k, 1)), n - s.left, 0L),
      'unique_fails', IF(fails = substr(o, k, 1), n, 0L),
      'good_lost', IF(contains(fails, substr(o, k, 1)) AND s.left > 0, good, 0L),
      'toxic_lost', IF(contains(fails, substr(o, k, 1)) AND s.left > 0, toxic, 0L)))),
  s -> s.steps)))
"""
MERGED = f"""
aggregate(slice(cells, 2, size(cells)), cells[0], (a, b) -> zip_with(a, b, (x, y) -> named_struct(
  'filter_order', x.filter_order, 'step', x.step, {', '.join(f"'{c}', x.{c} + y.{c}" for c in COUNTS)})))
"""
REMOVED_IN_ALL_ORDERS = """
map_from_arrays(filters, transform(filters, f -> aggregate(
  filter(steps, s -> substr(s.filter_order, s.step, 1) = f), 0L, (t, s) -> t + s.removed)))
"""


def failed_filters(text: F.Column) -> F.Column:
    """Letters of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    failed = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(condition, name).otherwise("") for name, condition in failed.items()])


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents by source and failed filters.

    Copies are combined in the map tasks before texts meet, so a text with
    very many copies is a few rows. ``labels`` with a repeated doc_id count
    as good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kind = ["digest", "part", "fails", "good", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    of_text = (
        rows.join(marks, rows["doc_id"] == marks["of"], "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *kind)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*kind)
        .agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
        .withColumn("start", F.min("first.place").over(Window.partitionBy("digest")))
    )
    originals = F.when(F.col("first.place") == F.col("start"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct("fails", originals.alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - originals).alias("n"))
    )
    return (
        of_text.select("part", "good", "toxic", F.inline(split))
        .where("n > 0")
        .groupBy("part", "fails")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step with document counts: kept
    after the step, removed by it, redundant (its failures removed earlier),
    unique_fails (failing nothing else), good_lost and toxic_lost (labelled
    documents removed by it), and shapley: what the step's filter removes
    over all orders together."""
    steps = (
        cells(docs, labels)
        .withColumn("orders", F.array(*map(F.lit, ORDERS)))
        .select("part", F.expr(STEPS).alias("steps"))
        .groupBy("part")
        .agg(F.collect_list("steps").alias("cells"))  # 32 at most
        .select("part", F.expr(MERGED).alias("steps"), F.array(*map(F.lit, FILTERS)).alias("filters"))
        .withColumn("shapley", F.expr(REMOVED_IN_ALL_ORDERS))
    )
    return steps.select("part", "shapley", F.inline("steps")).select(
        "part", "filter_order", "step", *COUNTS, F.expr("shapley[substr(filter_order, step, 1)]").alias("shapley")
    )


# Reference SQL (DuckDB): a document falls at the first step whose filter it fails.
FILTER_AUDIT_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t FROM documents),
w AS (SELECT *, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS ws, min(doc_id) OVER (PARTITION BY t) AS first_id FROM d),
f AS (SELECT part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
  list_filter([
    CASE WHEN len(ws) < 200 THEN 'A' END,
    CASE WHEN 100 * len(list_distinct(ws)) < 50 * len(ws) THEN 'B' END,
    CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' END,
    CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
    CASE WHEN w.doc_id > first_id THEN 'E' END], lambda x: x IS NOT NULL) AS fails
  FROM w LEFT JOIN labels l USING (doc_id)),
c AS (SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM f GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS o FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
s AS (SELECT part, o, k, n, good, toxic, fails, substr(o, k, 1) AS x, list_contains(fails, substr(o, k, 1)) AS hit,
  coalesce(list_min(list_transform(fails, lambda y: instr(o, y))), 9) AS falls
  FROM c, orders, (SELECT unnest(range(1, 6)) AS k)),
r AS (SELECT part, o, k, x,
  sum(CASE WHEN falls > k THEN n ELSE 0 END) AS kept, sum(CASE WHEN falls = k THEN n ELSE 0 END) AS removed,
  sum(CASE WHEN hit AND falls < k THEN n ELSE 0 END) AS redundant, sum(CASE WHEN fails = [x] THEN n ELSE 0 END) AS unique_fails,
  sum(CASE WHEN falls = k THEN good ELSE 0 END) AS good_lost, sum(CASE WHEN falls = k THEN toxic ELSE 0 END) AS toxic_lost
  FROM s GROUP BY ALL)
SELECT part, o AS filter_order, CAST(k AS INT) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
  CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost,
  CAST(toxic_lost AS BIGINT) AS toxic_lost, CAST(sum(removed) OVER (PARTITION BY part, x) AS BIGINT) AS shapley
FROM r
"""
