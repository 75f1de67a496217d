"""Measures over a stretch of days: the recent record at every sentence, and
returns after release.

Records are summed by person and day first, so what runs over a person's days
in order holds a row for each calendar day at most, whoever has how many
records. Repeated records change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.functions.dates import serial_to_date
from histra.operators import groom, quality
from histra.operators.history import drug_flag
from histra.operators.persons import FIRST_RETURNS, last_sentence_day

WINDOW_DAYS = 1095
HORIZONS = (365, 730, 1095)


def recent_history(raw: DataFrame, window: int = WINDOW_DAYS) -> DataFrame:
    """Per person and sentence day, over the ``window`` days up to it: n_days,
    n_drug_days, n_records (copies once) and n_groups.

    An offense group is there from a day of its own until ``window`` days after
    the last one. Counting such beginnings and ends gives n_groups without
    looking back over the days at every sentence.
    """
    keyed = groom.sentence_keys(quality.dedupe(raw)).where("person_id IS NOT NULL AND begin_date IS NOT NULL")
    group = F.substring("offense_arrest_cd", 1, 1)
    days = keyed.groupBy("person_id", F.unix_date("begin_date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.bool_or(drug_flag(F.col("offense_arrest_cd"))), F.lit(False)).cast("long").alias("drug"),
        F.collect_set(F.when(group != "", group)).alias("groups"),
    )
    own = Window.partitionBy("person_id", "group").orderBy("day")
    spans = days.select("person_id", "day", F.explode("groups").alias("group")).withColumns(
        {"opens": F.coalesce(F.col("day") - F.lag("day").over(own) >= window, F.lit(True)), "closes": F.coalesce(F.lead("day").over(own) - F.col("day") >= window, F.lit(True))}
    )
    edges = F.array(
        F.struct("day", F.col("opens").cast("long").alias("turn")),
        F.struct((F.col("day") + window).alias("day"), (-F.col("closes").cast("long")).alias("turn")),
    )
    turns = spans.select("person_id", F.inline(edges)).where("turn <> 0").groupBy("person_id", "day").agg(F.sum("turn").alias("turn"))
    none = F.lit(0).cast("long")
    line = days.select("person_id", "day", F.lit(1).cast("long").alias("is_day"), "drug", "records", none.alias("turn")).unionByName(
        turns.select("person_id", "day", none.alias("is_day"), none.alias("drug"), none.alias("records"), "turn")
    )
    in_order = Window.partitionBy("person_id").orderBy("day")
    back, ever = in_order.rangeBetween(1 - window, 0), in_order.rangeBetween(Window.unboundedPreceding, 0)
    counts = {"n_days": F.sum("is_day").over(back), "n_drug_days": F.sum("drug").over(back), "n_records": F.sum("records").over(back), "n_groups": F.sum("turn").over(ever)}
    return line.withColumns(counts).where("is_day = 1").select("person_id", F.date_from_unix_date("day").alias("sentence_day"), *counts)


def releases(keyed: DataFrame) -> DataFrame:
    """(person_id, day, drug, next): days on which a person left custody, and
    their next sentence day with its drug flag.

    A sentence ends on the latest discharge date of its records. The person is
    out if no sentence begun by then has a later end."""
    ends = serial_to_date(F.col("actual_dschrg_dt"))
    sentences = (
        keyed.where("person_id IS NOT NULL AND begin_date IS NOT NULL")
        .groupBy("person_id", F.col("begin_date").alias("day"))
        .agg(F.coalesce(F.bool_or(drug_flag(F.col("offense_arrest_cd"))), F.lit(False)).alias("drug"), F.max(F.when(ends >= F.col("begin_date"), ends)).alias("end"))
    )
    out = sentences.where("end IS NOT NULL").groupBy("person_id", F.col("end").alias("day")).agg(F.bool_or("drug").alias("drug"))
    line = sentences.select("person_id", "day", "drug", "end", F.lit(False).alias("release")).unionByName(
        out.select("person_id", "day", "drug", F.lit(None).cast("date").alias("end"), F.lit(True).alias("release"))
    )
    in_order = Window.partitionBy("person_id").orderBy(F.unix_date("day"))
    sentence = F.when(~F.col("release"), F.struct("day", "drug"))
    line = line.withColumns(
        {
            "longest": F.max("end").over(in_order.rangeBetween(Window.unboundedPreceding, 0)),
            "next": F.min(sentence).over(in_order.rangeBetween(1, Window.unboundedFollowing)),
        }
    )
    return line.where("release AND longest = day").select("person_id", "day", "drug", "next")


def release_returns(keyed: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Releases by year and kind, and how many of them led to a return within
    each horizon; a release counts where it could be followed that long."""
    end = F.lit(last_sentence_day(keyed)).cast("date")
    back = F.col("next").isNotNull() & (F.datediff("next.day", "day") <= F.col("horizon"))
    counts = (
        releases(keyed)
        .withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
        .where(F.datediff(end, "day") >= F.col("horizon"))
        .groupBy(F.year("day").alias("release_year"), "drug", "horizon")
        .agg(F.count(F.lit(1)).alias("n_releases"), F.count_if(back).alias("n_returned"), F.count_if(back & F.col("next.drug")).alias("n_returned_drug"))
    )
    return counts.withColumn("return_rate", F.col("n_returned") / F.col("n_releases"))


# Reference SQL (DuckDB), with the default windows and horizons.
RECENT_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * EXCLUDE (source_row) FROM sentence_rows),
s AS (
  SELECT idnumbercomb AS person_id, DATE '1970-01-01' + CAST(floor(epoch_us(begin_date) / 86400000000.0) AS INTEGER) AS day, offense_arrest_cd AS code
  FROM u WHERE idnumbercomb IS NOT NULL AND begin_date IS NOT NULL AND epoch_us(begin_date) <> -5364662400000000),
d AS (SELECT DISTINCT person_id, day FROM s)
SELECT d.person_id, d.day AS sentence_day, count(DISTINCT s.day) AS n_days, count(DISTINCT s.day) FILTER (WHERE starts_with(code, 'C')) AS n_drug_days,
  count(*) AS n_records, count(DISTINCT substr(code, 1, 1)) FILTER (WHERE code <> '') AS n_groups
FROM d JOIN s ON s.person_id = d.person_id AND s.day BETWEEN d.day - 1094 AND d.day
GROUP BY d.person_id, d.day
"""

RELEASE_RETURNS_SQL = FIRST_RETURNS + """
, q AS (
  SELECT person_id, bdate AS day, coalesce(bool_or(starts_with(offense_arrest_cd, 'C')), false) AS drug,
    max(DATE '1899-12-30' + actual_dschrg_dt) FILTER (WHERE DATE '1899-12-30' + actual_dschrg_dt >= bdate) AS until
  FROM s WHERE person_id IS NOT NULL AND bdate IS NOT NULL GROUP BY person_id, bdate)
, r AS (
  SELECT person_id, until AS free, bool_or(drug) AS drug FROM q WHERE until IS NOT NULL GROUP BY person_id, until
  HAVING NOT EXISTS (SELECT 1 FROM q o WHERE o.person_id = q.person_id AND o.day <= q.until AND o.until > q.until))
, n AS (
  SELECT r.person_id, r.free, r.drug, min(o.day) AS next_day, arg_min(o.drug, o.day) AS next_drug
  FROM r LEFT JOIN q o ON o.person_id = r.person_id AND o.day > r.free GROUP BY ALL)
SELECT CAST(year(free) AS INT) AS release_year, drug, CAST(h AS INT) AS horizon, count(*) AS n_releases,
  count(*) FILTER (WHERE next_day - free <= h) AS n_returned, count(*) FILTER (WHERE next_day - free <= h AND next_drug) AS n_returned_drug,
  count(*) FILTER (WHERE next_day - free <= h) / count(*) AS return_rate
FROM n, (SELECT unnest([365, 730, 1095]) AS h) WHERE (SELECT max(bdate) FROM s) - free >= h
GROUP BY ALL
"""
