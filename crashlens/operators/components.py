"""Connected components of a large undirected graph, as iterated DataFrame joins.

Every node starts labelled with its own id. In each round every node hears the
smallest label of its neighbours, takes it if it is smaller than its own, and
passes it on to the node that its own label names. Each label then jumps to
the label of the node it names. Small labels therefore cross a chain in a
number of rounds that grows with the logarithm of its length. Rounds stop when
no label changes; there is no limit on their number.

A node with a huge number of neighbours, and a label shared by a huge number
of nodes, are collapsed by partial aggregates. The jump joins two tables read
from the shared folder, so each side has a shuffle of its own and adaptive
execution can split a hot label. Stored rounds also cut the lineage, and each
is deleted once the next one stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.sinks import delete_path, run_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (long); ``edges`` has ``src`` and
    ``dst`` (long), read as undirected. Returns ``node`` and ``component``.
    """
    spark = nodes.sparkSession
    folder = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def total(labels: DataFrame):
        return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    links = stored(
        edges.select(F.col("src").alias("node"), F.col("dst").alias("other"))
        .unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("other")))
        .where(F.col("node") != F.col("other"))
        .distinct(),
        "links",
    )
    labels = stored(nodes.select("node").distinct().withColumn("label", F.col("node")), "round-0")
    before, round_number = total(labels), 0
    while True:
        round_number += 1
        heard = (
            links.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("heard"))
        )
        smallest = F.least("label", "heard")  # least() skips NULL
        told = (
            labels.join(heard, "node", "left")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), smallest.alias("label")),
                        F.struct(F.col("label").alias("node"), smallest.alias("label")),
                    )
                ).alias("told")
            )
            .groupBy(F.col("told.node").alias("node"))
            .agg(F.min("told.label").alias("label"))
        )
        told = stored(told, f"told-{round_number}")
        targets = told.select(F.col("node").alias("label"), F.col("label").alias("jumped"))
        jumped = told.join(targets, "label", "left").select("node", F.least("label", "jumped").alias("label"))
        labels = stored(jumped, f"round-{round_number}")
        delete_path(spark, f"{folder}/told-{round_number}")
        delete_path(spark, f"{folder}/round-{round_number - 1}")
        # Labels only ever shrink, so an unchanged sum means that none changed.
        after = total(labels)
        if after == before:
            delete_path(spark, f"{folder}/links")
            return labels.select("node", F.col("label").alias("component"))
        before = after
