"""Storing results and choosing scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: The CSV dialect of every file read or written: a header, quotes doubled within quotes, and records
#: that may span lines. Outer spaces are part of a value.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: Stands for NULL in stored CSV results, so that a row whose only column is NULL is no blank line.
CSV_NULL = r"\N"


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Store a result in ``fmt`` at ``path``.

    ``mode`` follows Spark's save modes; overwriting is opt-in. CSV output
    carries a header so it reads back by column name, and ``CSV_NULL`` for NULL.
    """
    options = {**CSV_DIALECT, "nullValue": CSV_NULL} if fmt == "csv" else {}
    df.write.format(fmt).mode(mode).options(**options).save(path)


def read_result(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a result stored by :func:`write_result`."""
    options = {**CSV_DIALECT, "nullValue": CSV_NULL} if fmt == "csv" else {}
    return spark.read.format(fmt).options(**options).load(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. On a cluster with
    neither set this raises, because a machine-local temporary folder would
    not survive the loss of an executor. A single-process ``local`` session,
    where every task shares the driver's disk, gets a fresh temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="crashlens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none when it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder. Callers pass only folders that they made in the same run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/crashlens/{job_name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared scratch space and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    stored table, and later steps do not compute ``df`` again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
