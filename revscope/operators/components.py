"""Connected components of a link table, by repeated minimum labels in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` holds columns ``a`` and ``b`` of one type, numbers or strings. Returns ``id`` and ``component``
    for every id in a link. Each round hooks the neighbours of every id to the smallest id next to it,
    which shortens all paths at once, and is saved to the checkpoint folder.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("root"))
        # Every neighbour of an id, and the id itself, now points to the smallest of them.
        hooked = both.join(least, "id").select(F.col("low").alias("id"), F.col("root").alias("low"))
        new = hooked.unionByName(least.select("id", F.col("root").alias("low"))).where("id != low").distinct()
        new = materialize(new.select(F.greatest("id", "low").alias("id"), F.least("id", "low").alias("low")).distinct())
        # Finished when every id has one link, to a root that has none.
        several = new.groupBy("id").count().where("count > 1").select("id")
        tangled = several.unionByName(new.select(F.col("low").alias("id")).join(new.select("id"), "id", "left_semi"))
        if tangled.isEmpty():
            roots = new.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            return new.select("id", F.col("low").alias("component")).unionByName(roots)
        links = new
