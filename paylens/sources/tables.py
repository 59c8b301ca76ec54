"""Scans and sinks: typed table reads, CSV ingest and versioned stage tables.

A *data folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Every read uses the declared schema of
``schemas.TABLES`` so column pruning and filter pushdown reach the scan.

Stage outputs are written by :class:`StageStore` into a fresh run folder
``<root>/<name>/run=<run_id>``.  A rerun writes a new run folder instead of
deleting the old one, and readers take the newest complete run, so a rerun
replaces every output logically, nothing is appended twice, and the library
never deletes a path it did not create in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from paylens.sources import schemas

OUTPUT_DIR_CONF = "paylens.output.dir"

# Words that a CSV export uses for a missing answer; read as NULL.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    optional: bool = False,
) -> DataFrame | None:
    """Scan one input table with its declared schema.

    ``columns`` projects at the scan.  With ``optional=True`` a missing table
    gives ``None`` instead of raising.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if optional and "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    return df


def file_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The columns that the files of a table really have."""
    return spark.read.parquet(table_path(data_dir, name)).columns


def input_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Path, size and time of every file of the named tables, to tell whether an input has changed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        listed = path.getFileSystem(conf).listFiles(path, True)
        while listed.hasNext():
            file = listed.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(files))


def with_file_order(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Attach an ordering column that follows the position of each row in its files.

    The value is a struct of the file name and the row index inside the file,
    both taken from the Parquet scan's hidden ``_metadata`` column.  It does not
    depend on how files are split into tasks, so it is the same after a task
    is retried on another executor, and ordering by it is ordering by file
    position (files in name order, as part files are numbered).
    """
    return df.withColumn(
        name, F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Headered CSV with quoted fields, typed by column name.

    Every column is read as text. A cell that is exactly one of ``missing_tokens``
    becomes NULL; all other text stays as it is, white space and line breaks
    included. Other types are converted with ``try_cast``, so a stray value
    turns into NULL instead of failing the job. Columns of ``schema`` absent
    from the file come back as typed NULLs. ``multi_line`` allows line breaks in
    quoted cells; it is opt-in because each file is then read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    out: list[Column] = []
    for field in schema.fields:
        if field.name not in raw.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        present = F.when(~text.isin(*missing_tokens), text)
        if not isinstance(field.dataType, T.StringType):
            present = F.trim(present).try_cast(field.dataType)
        out.append(present.alias(field.name))
    return raw.select(*out)


def output_root(spark: SparkSession) -> str:
    """Shared folder for stage outputs, models and stream checkpoints.

    Taken from the ``paylens.output.dir`` setting, else a ``paylens`` folder in
    the cluster's ``spark.checkpoint.dir``, else in the SQL warehouse folder.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if ckpt:
            root = f"{ckpt.rstrip('/')}/paylens"
    if not root:
        root = f"{conf.get('spark.sql.warehouse.dir').rstrip('/')}/paylens"
        local = root.startswith("file:") or "://" not in root
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_run_id() -> str:
    """An id that sorts by time, to the nanosecond."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}.{rest:09d}-{uuid.uuid4().hex[:8]}"


class StageStore:
    """Versioned stage tables under one root folder.

    ``write`` puts a table into ``<root>/<name>/run=<run_id>`` and returns the
    folder; ``read`` reads it back.  All outputs of one run share ``run_id``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run_id}"

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if fmt == "parquet":
            writer.parquet(path)
        elif fmt == "csv":
            writer.option("header", True).csv(path)
        elif fmt == "json":
            writer.json(path)
        else:
            raise ValueError(f"unknown format {fmt!r}")
        return path

    def read(self, name: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "parquet":
            return reader.parquet(self.path(name))
        if fmt == "csv":
            return reader.option("header", True).csv(self.path(name))
        return reader.json(self.path(name))

    def write_read(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stage table and return the stored copy (its lineage starts at the files)."""
        self.write(name, df)
        return self.read(name)

    def mark_complete(self, path: str) -> None:
        """Write the ``_SUCCESS`` marker into a run folder whose parts were written separately."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()

    def runs(self, name: str) -> list[str]:
        """Complete run folders of ``name`` written by any earlier run, newest first."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = base.getFileSystem(conf)
        if not fs.exists(base):
            return []
        runs = sorted(
            s.getPath().getName()
            for s in fs.listStatus(base)
            if s.isDirectory()
            and s.getPath().getName().startswith("run=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
        )
        return [f"{self.root}/{name}/{run}" for run in reversed(runs)]

    def latest_run(self, name: str) -> str | None:
        """Newest complete run folder of ``name``, or ``None``."""
        return next(iter(self.runs(name)), None)
