"""What the corpus operators share: input columns and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.sinks import delete_path, run_dir

#: White space between words: the space and the five ASCII control characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def documents_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a documents table; a null text counts as empty.

    Columns beyond these two are left behind, so their names cannot clash with
    those that an operator adds.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared scratch space and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    stored table, and later steps do not compute ``df`` again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A fresh folder in the shared scratch space, for tables that are deleted before the job ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, run_dir(spark, name)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`stored`, in this folder."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def delete(self, *names: str) -> None:
        """Delete tables that nothing reads any more."""
        for name in names:
            delete_path(self.spark, f"{self.folder}/{name}")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, picked by a hash of doc_id.

    The picked ids are few enough to broadcast, so no text is shuffled.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return documents_of(docs).join(F.broadcast(picked), "doc_id").select("text", "label")
