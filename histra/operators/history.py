"""Ordered per-person history: numbering, running counts and gaps.

A person's records are ordered by sentence date, then offense code (both
ascending, nulls last, codes in code-point order), then by the source row
id, which makes the order total and therefore reproducible: Spark has no
stable sort, so ties must be broken by an explicit key.

The numbering is split into levels (runs of records inside a day, days
inside a person) so that neither a person nor a single day with a large
share of the rows becomes one task. Jobs that need only person totals (no
order) do not use a window: they use a partial aggregation joined back,
which adaptive execution can split when one person holds many rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offense group whose convictions are flagged, and the cut-off day: records
# dated strictly after it count as "after".
FLAG_GROUP = "C"
CUTOFF = _dt.date(1996, 1, 1)


def drug_flag(code: Column, flag_group: str = FLAG_GROUP) -> Column:
    """First character of the code equals the flagged group; null code -> null."""
    return F.substring(code, 1, 1) == F.lit(flag_group)


def after_flag(day: Column, cutoff: _dt.date = CUTOFF) -> Column:
    """Day strictly after the cut-off; null day -> null."""
    return day > F.lit(cutoff)


def history_order() -> list[Column]:
    """Total order of a person's records."""
    return [
        F.col("begin_date").asc_nulls_last(),
        F.col("offense_arrest_cd").asc_nulls_last(),
        F.col("source_row").asc(),
    ]


def person_window():
    return Window.partitionBy("person_id").orderBy(*history_order())


def person_counts(keyed: DataFrame) -> DataFrame:
    """Rows and poisoned offense total per person (null person is one person)."""
    from histra.functions.nullsafe import poison_sum

    return keyed.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("total_n_convictions"),
        poison_sum("offense_count").alias("total_n_offenses"),
    )


def attach_person_totals(keyed: DataFrame) -> DataFrame:
    """Person totals on every record, by a null-safe join of the partial
    aggregate (not a whole-partition window)."""
    totals = person_counts(keyed).withColumnRenamed("person_id", "_p")
    return keyed.join(totals, keyed["person_id"].eqNullSafe(totals["_p"]), "inner").drop("_p")


def _null_safe_key(c: str) -> list[Column]:
    """A nullable key as two non-null columns (value or stand-in, is-null
    flag), so equi-joins and partitioning on it keep nulls as one group."""
    return [
        F.coalesce(F.col(c), F.lit(_NULL_STANDIN[c])).alias(f"_{c}_v"),
        F.col(c).isNull().alias(f"_{c}_n"),
    ]


# Stand-ins used only together with an is-null flag, never alone.
_NULL_STANDIN = {"person_id": 0, "begin_date": _dt.date(1970, 1, 1), "offense_arrest_cd": ""}
_PERSON_KEYS = ["_person_id_v", "_person_id_n"]
_DAY_KEYS = _PERSON_KEYS + ["_begin_date_v", "_begin_date_n"]
_RUN_KEYS = _DAY_KEYS + ["_offense_arrest_cd_n", "_offense_arrest_cd_v", "_block"]

# Upper bound on the rows of one run: the innermost window holds at most
# this many records, however many share a person, day and offense code.
RUN_ROWS = 1 << 20


def conviction_timeline(
    keyed: DataFrame,
    flag_group: str = FLAG_GROUP,
    cutoff: _dt.date = CUTOFF,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Per-record history measures.

    conviction_order: 1..n in history order; total_n_convictions: n;
    drug_related: flagged group (null for a null code); drug_order: running
    count of records with a known drug flag, null where it is unknown;
    after_1996: strictly after the cut-off (null for a null day);
    days_since_previous: days from the previous record of the person.

    The history order (day, code, source row) is cut into three levels so
    that no task holds a whole person or a whole day:

    * a run is the records of one person, day and code whose source rows
      fall in one block of ``run_rows`` consecutive ids, so it holds at
      most ``run_rows`` records; records are numbered inside their run;
    * runs are summed and ordered inside their (person, day), giving what
      earlier runs of the day contribute;
    * days are summed and ordered inside their person -- at most one row
      per calendar day -- giving what earlier days contribute (rows, known
      drug flags, the previous day).

    The records are shuffled once, on the run key; only the narrow run and
    day summaries move between the levels.
    """
    drug = drug_flag(F.col("offense_arrest_cd"), flag_group)
    base = (
        keyed.withColumns(
            {"drug_related": drug, "after_1996": after_flag(F.col("begin_date"), cutoff)}
        )
        .select(
            "*",
            *_null_safe_key("person_id"),
            *_null_safe_key("begin_date"),
            *_null_safe_key("offense_arrest_cd"),
            F.coalesce(F.expr(f"source_row div {int(run_rows)}"), F.lit(-1)).alias("_block"),
        )
    )

    # map-side combined: only one narrow row per run and map task moves
    runs = base.groupBy(*_RUN_KEYS).agg(
        F.count(F.lit(1)).alias("_run_rows"), F.count("drug_related").alias("_run_drug")
    )
    in_day = Window.partitionBy(*_DAY_KEYS).orderBy(
        F.col("_offense_arrest_cd_n").asc(), F.col("_offense_arrest_cd_v").asc(), F.col("_block").asc()
    )
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *_RUN_KEYS,
        "_run_rows",
        "_run_drug",
        F.coalesce(F.sum("_run_rows").over(earlier), F.lit(0)).alias("_day_rows_before"),
        F.coalesce(F.sum("_run_drug").over(earlier), F.lit(0)).alias("_day_drug_before"),
    )

    days = runs.groupBy(*_DAY_KEYS).agg(
        F.sum("_run_rows").alias("_day_rows"), F.sum("_run_drug").alias("_day_drug")
    )
    person = Window.partitionBy(*_PERSON_KEYS)
    by_day = person.orderBy(F.col("_begin_date_n").asc(), F.col("_begin_date_v").asc())
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *_DAY_KEYS,
        F.coalesce(F.sum("_day_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_day_drug").over(before), F.lit(0)).alias("_drug_before"),
        F.sum("_day_rows").over(person).alias("total_n_convictions"),
        F.lag(F.when(~F.col("_begin_date_n"), F.col("_begin_date_v"))).over(by_day).alias("_prev_day"),
    )
    offsets = (
        runs.join(days, _DAY_KEYS, "inner")
        .select(
            *_RUN_KEYS,
            (F.col("_rows_before") + F.col("_day_rows_before")).alias("_rows_before"),
            (F.col("_drug_before") + F.col("_day_drug_before")).alias("_drug_before"),
            (F.col("_day_rows_before") == 0).alias("_first_run"),
            "total_n_convictions",
            "_prev_day",
        )
    )

    in_run = Window.partitionBy(*_RUN_KEYS).orderBy(F.col("source_row").asc())
    running = in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = base.repartition(*_RUN_KEYS).withColumns(
        {
            "_pos": F.row_number().over(in_run),
            "_drug_run": F.count("drug_related").over(running),
        }
    )
    joined = rows.join(offsets, _RUN_KEYS, "inner")
    first_of_day = F.col("_first_run") & (F.col("_pos") == 1)
    gap = F.when(first_of_day, F.datediff(F.col("begin_date"), F.col("_prev_day"))).otherwise(
        F.datediff(F.col("begin_date"), F.col("begin_date"))
    )
    return joined.withColumns(
        {
            "conviction_order": F.col("_rows_before") + F.col("_pos"),
            "drug_order": F.when(
                F.col("drug_related").isNotNull(), F.col("_drug_before") + F.col("_drug_run")
            ),
            "days_since_previous": gap,
        }
    ).drop(*_RUN_KEYS, "_pos", "_drug_run", "_rows_before", "_drug_before", "_first_run", "_prev_day")


def conviction_timeline_person_window(
    keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF
) -> DataFrame:
    """Per-record history measures with one window over each whole person.

    Same result as :func:`conviction_timeline`; kept as the plain statement
    of the rules (one exchange, but a person is one task).

    conviction_order: 1..n in history order; total_n_convictions: n;
    drug_related: flagged group (null for a null code); drug_order: running
    count of records with a known drug flag, null where it is unknown;
    after_1996: strictly after the cut-off (null for a null day);
    days_since_previous: days from the previous record of the person.
    """
    w = person_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("person_id")
    drug = drug_flag(F.col("offense_arrest_cd"), flag_group)
    base = keyed.withColumns(
        {"drug_related": drug, "after_1996": after_flag(F.col("begin_date"), cutoff)}
    )
    return base.withColumns(
        {
            "conviction_order": F.row_number().over(w),
            "total_n_convictions": F.count(F.lit(1)).over(whole),
            "drug_order": F.when(
                F.col("drug_related").isNotNull(), F.count("drug_related").over(running)
            ),
            "days_since_previous": F.datediff(
                F.col("begin_date"), F.lag("begin_date").over(w)
            ),
        }
    )


def day_gaps(keyed: DataFrame) -> DataFrame:
    """(person_id, begin_date, gap): each distinct known sentence day of a
    person with the days since the person's previous one (null for the
    first). The window runs over distinct (person, day) pairs, at most one
    row per calendar day of a person."""
    days = keyed.select("person_id", "begin_date").where(F.col("begin_date").isNotNull()).distinct()
    w = Window.partitionBy("person_id").orderBy("begin_date")
    return days.withColumn("gap", F.datediff("begin_date", F.lag("begin_date").over(w)))


TIMELINE_COLUMNS = [
    "source_row",
    "person_id",
    "begin_date",
    "offense_arrest_cd",
    "conviction_order",
    "total_n_convictions",
    "drug_related",
    "drug_order",
    "after_1996",
    "days_since_previous",
]


def timeline_columns(timeline: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The published timeline columns with their declared types."""
    cols = [
        F.col("source_row"),
        F.col("person_id"),
        F.col("begin_date"),
        F.col("offense_arrest_cd"),
    ]
    cols += [F.col(c) for c in (extra or [])]
    cols += [
        F.col("conviction_order").cast("int"),
        F.col("total_n_convictions").cast("bigint"),
        F.col("drug_related"),
        F.col("drug_order").cast("bigint"),
        F.col("after_1996"),
        F.col("days_since_previous").cast("int"),
    ]
    return timeline.select(*cols)


# Reference SQL (DuckDB) of the timeline and person totals; see
# histra.operators.groom.KEYED_SENTENCES for the shared preamble.
def _keyed_sql() -> str:
    from histra.operators.groom import KEYED_SENTENCES

    return KEYED_SENTENCES


CONVICTION_TIMELINE_SQL = _keyed_sql() + """
, f AS (
  SELECT *, substr(offense_arrest_cd, 1, 1) = 'C' AS drug, bdate > DATE '1996-01-01' AS aft FROM s
)
SELECT source_row, person_id, bdate AS begin_date, offense_arrest_cd,
  CAST(row_number() OVER w AS INTEGER) AS conviction_order,
  count(*) OVER (PARTITION BY person_id) AS total_n_convictions,
  drug AS drug_related,
  CASE WHEN drug IS NOT NULL THEN count(drug) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
    AS drug_order,
  aft AS after_1996,
  CAST(bdate - lag(bdate) OVER w AS INTEGER) AS days_since_previous
FROM f
WINDOW w AS (PARTITION BY person_id ORDER BY bdate ASC NULLS LAST, offense_arrest_cd ASC NULLS LAST, source_row)
"""

PERSON_TOTALS_SQL = """
SELECT source_row, idnumbercomb AS person_id,
  count(*) OVER p AS total_n_convictions,
  CASE WHEN count(offense_count) OVER p = count(*) OVER p THEN CAST(sum(offense_count) OVER p AS BIGINT) END
    AS total_n_offenses
FROM sentence_rows
WINDOW p AS (PARTITION BY idnumbercomb)
"""
