"""Texts that differ in exactly one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Places left out of a text at once when texts are dealt out.
STRETCH = 4


def one_character_apart(texts: DataFrame, column: str) -> DataFrame:
    """Every pair of texts of one length that differ at exactly one place.

    Returns ``text_a`` (first in code-point order), ``text_b`` and ``position``
    (from 1). Repeated texts count once; NULL and empty texts have no partner.

    Two such texts are equal once the character at that place is taken out, and
    also once the whole stretch of ``STRETCH`` places around it is. Each text is
    therefore sent once for every stretch, under a hash of what is left. Those
    that meet others there are listed for every place of the stretch, and texts
    equal without that one character form a group. A group is no larger than the
    alphabet, however many texts begin or end alike.
    """

    def without(start: Column, length: int) -> Column:
        """The text without ``length`` characters from ``start``."""
        return F.concat(F.substr("text", F.lit(1), start - 1), F.substr("text", start + length))

    start, position = F.col("start"), F.col("position")
    stretches = (
        texts.select(F.col(column).alias("text"))
        .where("text <> ''")
        .distinct()
        .select("text", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(STRETCH))).alias("start"))
        .select(F.xxhash64("start", without(start, STRETCH)).alias("around"), "start", "text")
    )
    met = stretches.withColumn("met", F.count("*").over(Window.partitionBy("around"))).where("met > 1")
    last = F.least(start + STRETCH - 1, F.length("text"))
    places = met.select("around", "text", F.explode(F.sequence(start, last)).alias("position")).withColumn("rest", without(position, 1))
    # Partitions by what is around the stretch hold these groups whole, so nothing is sent again.
    group = Window.partitionBy("around", "position", "rest").orderBy("text")
    later = F.collect_list("text").over(group.rowsBetween(1, Window.unboundedFollowing))
    return places.select(F.col("text").alias("text_a"), later.alias("later"), "position").select(
        "text_a", F.explode("later").alias("text_b"), "position"
    )
