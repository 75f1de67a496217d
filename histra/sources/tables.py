"""Reading and writing tables.

Raw extracts are read with their declared schemas (``schemas.RAW_TABLES``);
before that, the stored schema is checked from the file footers so that a
missing or retyped column fails the job up front instead of silently
turning into a column of nulls.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histra.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_stored_schema(
    spark: SparkSession, path: str, declared: T.StructType, required: tuple[str, ...] | None = None
) -> None:
    """Compare the schema stored in the files with the declared one.

    Only footers are read. ``required`` limits the check to those columns;
    by default every declared column must be present with its type.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wanted = [f for f in declared.fields if required is None or f.name in required]
    problems = []
    for f in wanted:
        if f.name not in stored:
            problems.append(f"{f.name}: absent")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_raw(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read raw table ``name`` with its declared schema (no inference)."""
    declared = schemas.RAW_TABLES[name]
    path = table_path(root, name)
    if check:
        check_stored_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table this package wrote itself (its schema travels with it)."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` under ``root``, replacing any earlier
    copy, so that a rerun after a stop overwrites rather than appends."""
    path = table_path(root, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_tables(frames: dict[str, DataFrame], root: str) -> list[tuple[str, int, int]]:
    """Write tables that don't depend on each other side by side. Returns
    (table, rows, columns) of each, counted while writing."""

    def write(named: tuple[str, DataFrame]) -> tuple[str, int, int]:
        name, df = named
        seen = Observation(f"rows of {name}")
        write_table(df.observe(seen, F.count(F.lit(1)).alias("n")), root, name)
        return name, seen.get["n"], len(df.columns)

    with ThreadPoolExecutor(len(frames)) as pool:
        return list(pool.map(write, frames.items()))


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def write_csv_with_na(df: DataFrame, path: str) -> str:
    r"""One CSV file with a header; nulls written as NA; values holding
    line breaks, commas or quotes are quoted with '"' doubled inside. The text
    NA itself is written as \NA, and \NA as \\NA, so that none reads as null."""
    guarded = _text_columns(df, lambda c: F.when(c.rlike(r"^\\*NA$"), F.concat(F.lit("\\"), c)).otherwise(c))
    (
        guarded.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_with_na(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a file written by :func:`write_csv_with_na`."""
    guarded = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return _text_columns(guarded, lambda c: F.when(c.rlike(r"^\\+NA$"), F.substr(c, F.lit(2))).otherwise(c))


def shared_work_root(spark: SparkSession) -> str:
    """Folder for intermediate tables and checkpoints.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (read from the session, never overridden). Only when the setting is
    absent in a local session, as in tests, a fresh folder is created for
    this process; a cluster session without it is refused, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="histra-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work root for one run of ``job``."""
    return f"{shared_work_root(spark)}/histra/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed with ``os``."""
    return path[len("file:") :] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's FileSystem, valid for any scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """Text written by :func:`write_note`; None if there is no such file."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


__all__ = [
    "SchemaMismatch",
    "check_stored_schema",
    "local_path",
    "new_run_folder",
    "path_exists",
    "read_csv_with_na",
    "read_note",
    "read_raw",
    "read_table",
    "shared_work_root",
    "table_path",
    "write_csv_with_na",
    "write_note",
    "write_table",
    "write_tables",
]
