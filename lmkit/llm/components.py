"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmkit.sources.warehouse import cut_lineage


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id reachable over ``links``
    (``a``, ``b``: long), for every linked node but the smallest itself.

    Each round hangs all neighbours of a node under its smallest one. Links
    stay distributed and every round is written to the checkpoint folder; the
    driver sees one checksum per round. Null ids are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links, before = cut_lineage(links.distinct()), None
    while True:
        summed = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")).alias("sum"))
        now = summed.first()
        if now == before:
            return links
        before = now
        ways = links.union(links.select("component", "node")).toDF("node", "near")
        smallest = ways.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = ways.where("near > node").join(smallest, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        smallest = large.groupBy("node").agg(F.min("near").alias("least"))
        small = (
            large.join(smallest, "node")
            .where("near != least")
            .select(F.col("near").alias("node"), F.col("least").alias("component"))
            .union(smallest.select("node", "least"))
        )
        links = cut_lineage(small.distinct())
