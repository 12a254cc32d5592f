"""Ready-made corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

A job reads ``documents.parquet`` (and ``labels``, ``pages`` or ``benchmark``
where it needs them), applies one operator to every row and whole text, and
returns a digest of the outcome by document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    line_dedup,
    mixing,
    near_join,
    packing,
    quality,
    sharding,
    span_dedup,
    toxicity,
    warc,
)
from crashlens.llm.common import stored
from crashlens.sources.sinks import run_dir

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """A document's cross-validation fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes, those that earlier documents already have, and the digest of the rest."""
    return span_dedup.remove_repeated_spans(_table(spark, tables_dir, "documents"), keep_text=False).drop("text")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with those items and the largest share found of one."""
    leaks = decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.min("reworded").alias("reworded"),
    )


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the component of near duplicates that it is in."""
    return near_join.join_near_duplicates(_table(spark, tables_dir, "documents"))


def find_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document, the document that stays for its text, and the size of its group."""
    return exact_dedup.find_equal_texts(_table(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted and dropped per document, with the digest of the text that is left."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return quality.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page archived in seekable bundles and read back: its payload's size and digest, and what it revisits."""
    index = stored(warc.write_archives(_table(spark, tables_dir, "pages"), run_dir(spark, "archives")), "archive-index")
    return warc.read_archives(spark, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard once a 17th is added."""
    tree = sharding.even_tree(16)
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), tree, sharding.with_new_region(tree, 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, its source's words and target, and the words that the mixture takes of it."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return mixed.select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and is by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenise(_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json", words_apart=True)
    digest = F.crc32("ids").alias("ids_crc32")
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", digest))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return collocations.find_collocations(_table(spark, tables_dir, "documents"))
