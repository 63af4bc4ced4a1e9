"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    A component is named after its least node. Every round gives a node the
    least name among its neighbours and then that name's own name, so chains
    shorten quickly. Rounds are written to the shared folder.
    """
    links = links.where("a <> b")
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                    .select("node", F.least("node", "least").alias("component"), F.lit(True).alias("moved")), "names")
    while not names.where("moved").isEmpty():
        near = (both.join(names.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = written(names.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")), "names")
        names = written(
            lower.join(lower.select(F.col("node").alias("component"), F.col("component").alias("next")), "component")
            .select("node", F.least("component", "next").alias("component"),
                    (F.least("component", "next") < F.col("before")).alias("moved")), "names")
    return names.select("node", "component")
