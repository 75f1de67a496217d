"""Data quality: missing values, cardinality, ingest checks and duplicates.

Profiles are single aggregations with one expression per column, so a wide
table is read once; per-column results are then unpivoted into rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histra.functions import text
from histra.functions.nullsafe import approx_distinct
from histra.operators.groom import SENTINEL, person_day

# The key variables of a sentence record and the names of their markers.
KEY_VARIABLES = ["idnumbercomb", "begin_date", "offense_arrest_cd", "offense_count"]


def key_missing_flags(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> dict[str, Column]:
    """Missing markers of the key variables (the sentinel day is missing)."""
    return {
        "idnumbercomb": F.col("idnumbercomb").isNull(),
        "begin_date": person_day(F.col("begin_date"), sentinel).isNull(),
        "offense_arrest_cd": F.col("offense_arrest_cd").isNull(),
        "offense_count": F.col("offense_count").isNull(),
    }


def _null_counts(df: DataFrame) -> DataFrame:
    """One row: null cells per column plus rows with any null."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(any_null).alias("_rows_missing"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Percent of missing cells, of columns with any, of rows with any; null
    where an empty table leaves nothing to divide by."""
    cols = df.columns
    counts = _null_counts(df)
    cells = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    with_any = sum(((F.col(c) > 0).cast("int") for c in cols[1:]), (F.col(cols[0]) > 0).cast("int"))
    n = len(cols)
    return counts.select(
        F.try_divide(F.lit(100.0) * cells, F.col("_rows") * F.lit(n)).alias("pct_cells"),
        (F.lit(100.0) * with_any / F.lit(n)).alias("pct_variables"),
        F.try_divide(F.lit(100.0) * F.col("_rows_missing"), F.col("_rows")).alias("pct_rows"),
    )


def missing_by_variable(df: DataFrame) -> DataFrame:
    """Null cells per column, count and percent, most missing first."""
    counts = _null_counts(df)
    long = counts.unpivot(["_rows"], df.columns, "variable", "n_missing")
    pct = F.try_divide(F.lit(100.0) * F.col("n_missing"), F.col("_rows")).alias("pct_missing")
    return (
        long.select("variable", F.col("n_missing").cast("bigint").alias("n_missing"), pct)
        .withColumn("label", text.percent_label(F.col("pct_missing")))
        .orderBy(F.col("n_missing").desc(), F.col("variable").asc())
    )


def shadow(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """'NA' / '!NA' marker beside each key variable of every record."""
    flags = key_missing_flags(raw, sentinel)
    return raw.select(
        "source_row",
        *[F.when(flags[v], "NA").otherwise("!NA").alias(f"{v}_NA") for v in KEY_VARIABLES],
    )


PATTERN_NAMES = ["person_missing", "date_missing", "code_missing", "count_missing"]


def missing_patterns(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Per record: the four key-variable missing flags."""
    flags = key_missing_flags(raw, sentinel)
    return raw.select(
        "source_row", *[flags[v].alias(n) for v, n in zip(KEY_VARIABLES, PATTERN_NAMES)]
    )


def comissing(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Records per pattern of missing key variables."""
    n_vars = sum((F.col(n).cast("int") for n in PATTERN_NAMES[1:]), F.col(PATTERN_NAMES[0]).cast("int"))
    return (
        missing_patterns(raw, sentinel)
        .groupBy(*PATTERN_NAMES)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_missing_vars", n_vars.cast("int"))
    )


def _hamming_order(patterns: list[tuple[bool, ...]]) -> list[int]:
    """Leaf order of an average-linkage clustering under Hamming distance.

    Patterns are few (bounded by 2**variables), so this runs on the driver
    over the distinct patterns only.
    """
    clusters = [[i] for i in range(len(patterns))]

    def dist(a: list[int], b: list[int]) -> float:
        tot = 0
        for i in a:
            for j in b:
                tot += sum(x != y for x, y in zip(patterns[i], patterns[j]))
        return tot / (len(a) * len(b))

    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                d = dist(clusters[i], clusters[j])
                if best is None or d < best[0]:
                    best = (d, i, j)
        _, i, j = best
        merged = clusters[i] + clusters[j]
        clusters = [c for k, c in enumerate(clusters) if k not in (i, j)] + [merged]
    return clusters[0] if clusters else []


def comissing_clustered(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Missingness raster: every record with its pattern, the pattern's
    position in a clustering of patterns, and the raster row key.

    Distinct patterns (a bounded set) are clustered by Hamming distance on
    the driver; records keep their place by joining the small pattern order
    table (broadcast). Sorting by (pattern_order, source_row) gives the
    raster rows; the sort itself is left to the consumer.
    """
    pats = missing_patterns(raw, sentinel)
    distinct = [tuple(r) for r in pats.select(*PATTERN_NAMES).distinct().collect()]
    distinct.sort()
    order = _hamming_order(distinct)
    spark = raw.sparkSession
    rows = [(*distinct[i], pos + 1) for pos, i in enumerate(order)]
    order_df = spark.createDataFrame(
        rows, ", ".join(f"{n} boolean" for n in PATTERN_NAMES) + ", pattern_order int"
    )
    n_vars = sum((F.col(n).cast("int") for n in PATTERN_NAMES[1:]), F.col(PATTERN_NAMES[0]).cast("int"))
    return pats.join(F.broadcast(order_df), PATTERN_NAMES, "inner").select(
        "source_row", *PATTERN_NAMES, n_vars.cast("int").alias("n_missing_vars"), "pattern_order"
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, a null counting as one value."""
    return value_profile(df).select("variable", F.col("n_distinct").cast("bigint"))


def _as_text(df: DataFrame, c: str) -> Column:
    """Injective short text form of a cell: timestamps as epoch microseconds
    (a local-time rendering could merge two instants), text of 64 bytes or
    more as its digest of 64 hex digits, so that no long text is shuffled."""
    kind = df.schema[c].dataType
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(F.col(c)).cast("string")
    if isinstance(kind, T.StringType):
        return F.when(F.octet_length(c) >= 64, F.sha2(c, 256)).otherwise(F.col(c))
    return F.col(c).cast("string")


def long_values(df: DataFrame) -> DataFrame:
    """(variable, value) per cell: every column's values as text in one
    column, so one grouped aggregate covers all columns."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("variable"), _as_text(df, c).alias("value")) for c in df.columns])
    )
    return df.select(cells.alias("_c")).select("_c.variable", "_c.value")


def value_profile(df: DataFrame) -> DataFrame:
    """Per column: distinct values (null counted as one value when present)
    and null cells, from one two-phase aggregation over the long form."""
    per_value = long_values(df).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("n_missing"),
    )


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Approximate distinct non-null values per column: one pass over the
    table with a sketch per column, small counts exact."""
    counts = df.agg(*[approx_distinct(F.col(c)).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "variable", "approx_distinct")


def data_dictionary(df: DataFrame, codebook: DataFrame) -> DataFrame:
    """Type, codebook description, distinct and missing counts per column."""
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "variable string, data_type string, _pos int",
    )
    clean = codebook.select(
        text.export_name_col(F.col("field_name")).alias("variable"), "field_name", "description"
    )
    first_desc = clean.groupBy("variable").agg(
        F.min_by("description", "field_name").alias("description")
    )
    per_col = value_profile(df).select(
        "variable", F.col("n_distinct").cast("bigint"), F.col("n_missing").cast("bigint")
    )
    return (
        types.join(F.broadcast(first_desc), "variable", "left")
        .join(per_col, "variable", "inner")
        .orderBy("_pos")
        .select("variable", "data_type", "description", "n_distinct", "n_missing")
    )


class ValidationFailed(ValueError):
    """Ids failed a presence, range or uniqueness check."""


def id_checks(df: DataFrame, column: str) -> DataFrame:
    """One row: rows, null ids, ids <= 0, duplicates, and whether all pass."""
    x = F.col(column)
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(x.isNull()).alias("n_null"),
        F.count_if(x <= 0).alias("n_nonpositive"),
        F.count_distinct(x).alias("_distinct"),
    )
    return counts.select(
        "n_rows",
        "n_null",
        "n_nonpositive",
        (F.col("n_rows") - F.col("_distinct") - F.col("n_null")).alias("n_duplicate"),
    ).withColumn(
        "passed",
        (F.col("n_null") == 0) & (F.col("n_nonpositive") == 0) & (F.col("n_duplicate") == 0),
    )


def validate_ids(df: DataFrame, column: str) -> DataFrame:
    """:func:`id_checks`, raising with the counts when a check fails."""
    result = id_checks(df, column).checkpoint(eager=True)
    row = result.first()
    if not row["passed"]:
        raise ValidationFailed(
            f"{column}: rows={row['n_rows']} null={row['n_null']} "
            f"nonpositive={row['n_nonpositive']} duplicate={row['n_duplicate']}"
        )
    return result


# Check names, in the order they are reported.
CHECKS = ["person_missing", "date_missing", "date_after_record", "code_invalid", "count_invalid"]
CODE_PATTERN = r"^[A-Z][0-9]{2}\z"  # unlike $, \z does not match before a final line break


def check_reasons(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Every record with its comma-joined failed checks ('' when none)."""
    day = person_day(F.col("begin_date"), sentinel)
    fails = {
        "person_missing": F.col("idnumbercomb").isNull(),
        "date_missing": day.isNull(),
        "date_after_record": F.col("begin_date") > F.col("recorded_at"),
        "code_invalid": F.col("offense_arrest_cd").isNull()
        | ~F.col("offense_arrest_cd").rlike(CODE_PATTERN),
        "count_invalid": F.col("offense_count").isNull() | (F.col("offense_count") < 1),
    }
    reasons = F.concat_ws(",", *[F.when(fails[n], F.lit(n)) for n in CHECKS])
    return raw.withColumn("reasons", reasons)


def failing_records(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Records failing at least one check, with the reasons."""
    return check_reasons(raw, sentinel).where(F.col("reasons") != "")


def reason_counts(failing: DataFrame) -> DataFrame:
    """Failing records per check."""
    return (
        failing.select(F.explode(F.split("reasons", ",")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def dedupe(raw: DataFrame, id_column: str = "source_row") -> DataFrame:
    """One row per group of records equal in every column but the id.

    The smallest id of the group is kept with all other columns and the
    number of copies. Grouping compares text exactly and nulls as equal.
    """
    content = [c for c in raw.columns if c != id_column]
    return raw.groupBy(*content).agg(
        F.min(id_column).alias(id_column), F.count(F.lit(1)).alias("n_copies")
    ).select(id_column, *content, "n_copies")


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns and stored bytes of a file-based table.

    Bytes come from the files' own metadata column, so no listing runs on
    the Spark driver.
    """
    n_cols = len(df.columns)
    per_file = df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_file.agg(
        F.sum("_rows").alias("n_rows"), F.sum("file_size").alias("bytes")
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


# Reference SQL (DuckDB) of the profiles and checks.
_SENTINEL_US = "-5364662400000000"

SHADOW_SQL = f"""
SELECT source_row,
  CASE WHEN idnumbercomb IS NULL THEN 'NA' ELSE '!NA' END AS idnumbercomb_NA,
  CASE WHEN begin_date IS NULL OR epoch_us(begin_date) = {_SENTINEL_US} THEN 'NA' ELSE '!NA' END AS begin_date_NA,
  CASE WHEN offense_arrest_cd IS NULL THEN 'NA' ELSE '!NA' END AS offense_arrest_cd_NA,
  CASE WHEN offense_count IS NULL THEN 'NA' ELSE '!NA' END AS offense_count_NA
FROM sentence_rows
"""

COMISSING_SQL = f"""
WITH p AS (
  SELECT idnumbercomb IS NULL AS person_missing,
    (begin_date IS NULL OR epoch_us(begin_date) = {_SENTINEL_US}) AS date_missing,
    offense_arrest_cd IS NULL AS code_missing, offense_count IS NULL AS count_missing
  FROM sentence_rows
)
SELECT person_missing, date_missing, code_missing, count_missing, count(*) AS n_rows,
  CAST(CAST(person_missing AS INTEGER) + CAST(date_missing AS INTEGER) + CAST(code_missing AS INTEGER)
       + CAST(count_missing AS INTEGER) AS INTEGER) AS n_missing_vars
FROM p GROUP BY ALL
"""

VALIDATE_IDS_SQL = """
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE subject_id IS NULL) AS n_null,
  count(*) FILTER (WHERE subject_id <= 0) AS n_nonpositive,
  count(*) - count(DISTINCT subject_id) - count(*) FILTER (WHERE subject_id IS NULL) AS n_duplicate,
  (count(*) FILTER (WHERE subject_id IS NULL) = 0 AND count(*) FILTER (WHERE subject_id <= 0) = 0
   AND count(*) - count(DISTINCT subject_id) - count(*) FILTER (WHERE subject_id IS NULL) = 0) AS passed
FROM study_subjects
"""

INGEST_CHECK_SENTENCES_SQL = f"""
WITH r AS (
  SELECT source_row, concat_ws(',',
    CASE WHEN idnumbercomb IS NULL THEN 'person_missing' END,
    CASE WHEN begin_date IS NULL OR epoch_us(begin_date) = {_SENTINEL_US} THEN 'date_missing' END,
    CASE WHEN begin_date > recorded_at THEN 'date_after_record' END,
    CASE WHEN offense_arrest_cd IS NULL OR NOT regexp_full_match(offense_arrest_cd, '[A-Z][0-9]{{2}}')
         THEN 'code_invalid' END,
    CASE WHEN offense_count IS NULL OR offense_count < 1 THEN 'count_invalid' END) AS reasons
  FROM sentence_rows
)
SELECT source_row, reasons FROM r WHERE reasons <> ''
"""


def column_cardinality_sql(columns: list[str]) -> str:
    """Distinct values per column, null counting as one value."""
    parts = [
        f"SELECT '{c}' AS variable, count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END)"
        f" AS n_distinct FROM sentence_rows"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


def _sentence_columns() -> list[str]:
    from histra.sources.schemas import SENTENCE_ROWS

    return [f.name for f in SENTENCE_ROWS.fields]


COLUMN_CARDINALITY_SQL = column_cardinality_sql(_sentence_columns())


def _missing_cell_sql(name: str, kind: str) -> str:
    """Missing after the sentinel rule: null, or the conversion-error day
    (midnight UTC for timestamps, the day for dates, its text for text)."""
    c = f'"{name}"'
    if kind == "timestamp":
        return f"({c} IS NULL OR epoch_us({c}) = -5364662400000000)"
    if kind == "date":
        return f"({c} IS NULL OR {c} = DATE '1800-01-01')"
    if kind == "string":
        return f"({c} IS NULL OR {c} = '1800-01-01')"
    return f"({c} IS NULL)"


def _sentence_cells() -> list[tuple[str, str]]:
    from histra.sources.schemas import SENTENCE_ROWS

    return [(f.name, _missing_cell_sql(f.name, f.dataType.typeName())) for f in SENTENCE_ROWS.fields]


MISSING_BY_VARIABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS variable, count(*) FILTER (WHERE {cond}) AS n_missing,"
    f" CAST(100 AS DOUBLE) * count(*) FILTER (WHERE {cond}) / count(*) AS pct_missing,"
    f" printf('%.1f%%', CAST(100 AS DOUBLE) * count(*) FILTER (WHERE {cond}) / count(*)) AS label"
    f" FROM sentence_rows"
    for name, cond in _sentence_cells()
)

MISSING_SUMMARY_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"CAST({cond} AS INTEGER) AS m{i}" for i, (_, cond) in enumerate(_sentence_cells()))
    + " FROM sentence_rows)\nSELECT "
    + f"CAST(100 AS DOUBLE) * ({' + '.join(f'sum(m{i})' for i in range(len(_sentence_cells())))})"
    + f" / (count(*) * {len(_sentence_cells())}) AS pct_cells, "
    + f"CAST(100 AS DOUBLE) * ({' + '.join(f'max(m{i})' for i in range(len(_sentence_cells())))})"
    + f" / {len(_sentence_cells())} AS pct_variables, "
    + "CAST(100 AS DOUBLE) * count(*) FILTER (WHERE "
    + " + ".join(f"m{i}" for i in range(len(_sentence_cells())))
    + " > 0) / count(*) AS pct_rows FROM m"
)

DEDUPE_SENTENCE_ROWS_SQL = (
    "SELECT min(source_row) AS source_row, count(*) AS n_copies FROM sentence_rows GROUP BY "
    + ", ".join(f'"{c}"' for c in _sentence_columns() if c != "source_row")
)
