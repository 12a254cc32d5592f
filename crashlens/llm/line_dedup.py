"""Removing lines that repeat across documents.

Texts are exploded into lines, each line's key is hashed to 128 bits, and the
distinct documents of each hash are counted. Lines over the threshold go from
every document but the first that holds them. Only hashes and positions are
shuffled for this; a text moves once, to meet the list of its dropped lines.
Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import SPACES, documents_of, lower_ascii, stored


def drop_repeated_lines(docs: DataFrame, *, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, except in the smallest doc_id.

    A line's key is the line without white space at both ends and with A to Z
    in lower case. Keys under ``min_chars`` characters never count. Returns
    ``doc_id``, ``text`` (the kept lines, joined by line feeds), ``n_lines``
    and ``n_dropped``.

    A null or empty text is one empty line. A row whose doc_id is null counts
    as a document before all others. Repeated rows of a doc_id with one text
    give one row each, and are one document.
    """
    rows = documents_of(docs).withColumn("version", F.xxhash64("text"))
    lines = rows.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    key = F.btrim(lower_ascii(F.col("line")), F.lit(SPACES))
    keyed = (
        lines.withColumn("key", key)
        .select(
            F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"),
            "version",
            "line_no",
            (F.char_length("key") >= min_chars).alias("long"),
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(min_chars), "key").alias("h2"),
        )
    )
    # Stored, so that the join below shuffles both of its sides and can split a very frequent line.
    repeated = stored(
        keyed.where("long")
        .groupBy("h1", "h2", "doc")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("one").alias("documents"), F.min("doc").alias("first_doc"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "first_doc"),
        "repeated-lines",
    )
    dropped = (
        keyed.where("long")
        .join(repeated, ["h1", "h2"])
        .where(F.col("doc") > F.col("first_doc"))
        .groupBy("doc", "version")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    # The kept line numbers come from one hash-based set difference, so a text of many lines stays linear.
    kept = (
        rows.withColumn("doc", F.coalesce("doc_id", F.lit(-(2**63))))
        .join(dropped, ["doc", "version"], "left")
        .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    )
    flags = F.transform(
        F.sort_array(
            F.concat(
                F.transform("dropped", lambda i: F.struct(i.alias("i"), F.lit(True).alias("drop"))),
                F.transform(
                    F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n", -1)) - 1), F.col("dropped")),
                    lambda i: F.struct(i.alias("i"), F.lit(False).alias("drop")),
                ),
            )
        ),
        lambda x: x["drop"],
    )
    # array_join leaves out nulls, and so the dropped lines.
    text = F.array_join(
        F.zip_with(F.split("text", "\n", -1), flags, lambda line, drop: F.when(~drop, line)), "\n"
    )
    return kept.select(
        "doc_id",
        F.when(F.size("dropped") == 0, F.col("text")).otherwise(text).alias("text"),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
