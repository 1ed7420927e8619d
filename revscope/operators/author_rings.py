"""Groups of authors who keep reviewing the same products.

Authors who reviewed exactly the same products are handled as one set with a number of
copies, so a large campaign costs one row instead of all pairs. Sets are compared only
where they share a product that is rare enough for both: if two sets overlap enough, then
at their rarest common product enough products are still to come in each. That spares
products that very many authors reviewed. The comparison itself is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.components import connected_components
from revscope.session import materialize

# Products that two linked authors have in common, at least.
MIN_COMMON = 3
# The same as a share of the products of either.
MIN_PERCENT = 30
# Members that each member is linked to, at least.
MIN_LINKS = 2


def linked_sets(sets: DataFrame, min_common: int = MIN_COMMON, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs ``one`` < ``other`` of sets (``author``, ``products``) that overlap enough."""
    rows = sets.select("author", F.size("products").alias("size"), F.explode("products").alias("product"))
    counts = rows.groupBy("product").agg(F.count("*").alias("n"))
    ordered = rows.join(counts, "product").groupBy("author", "size").agg(F.array_sort(F.collect_list(F.struct("n", "product"))).alias("ordered"))
    places = ordered.select("author", "size", F.posexplode("ordered").alias("place", "item"))
    # Products from this place on; a set's last ones cannot be the first of enough common products.
    places = places.select("author", "size", (F.col("size") - F.col("place")).alias("left"), F.col("item.product").alias("product"))
    places = places.where((F.col("left") >= min_common) & (F.col("left") * 100 >= F.col("size") * min_percent))
    one, other = (places.select("product", *[F.col(c).alias(f"{c}_{side}") for c in ("author", "size", "left")]) for side in ("one", "other"))
    most = F.least("left_one", "left_other")
    enough = most * (100 + min_percent) >= (F.col("size_one") + F.col("size_other")) * min_percent
    met = one.join(other, "product").where(F.col("author_one") < F.col("author_other")).where(enough)
    met = met.select(F.col("author_one").alias("one"), F.col("author_other").alias("other")).distinct()
    met = met.join(sets.select(F.col("author").alias("one"), F.col("products").alias("a")), "one")
    met = met.join(sets.select(F.col("author").alias("other"), F.col("products").alias("b")), "other")
    common = F.size(F.array_intersect("a", "b"))
    either = F.size("a") + F.size("b") - common
    return met.where((common >= min_common) & (common * 100 >= either * min_percent)).select("one", "other")


def _core(sets: DataFrame, links: DataFrame, min_links: int) -> DataFrame:
    """The sets left, with ``n_links``, after removing those with too few links until none is left to remove."""
    while True:
        near = links.join(sets.select(F.col("author").alias("other"), "copies"), "other").groupBy(F.col("one").alias("author")).agg(F.sum("copies").alias("near"))
        counted = sets.select("author", "copies").join(near, "author", "left")
        counted = materialize(counted.select("author", "copies", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")))
        sets = counted.where(F.col("n_links") >= min_links)
        if counted.where(F.col("n_links") < min_links).isEmpty():
            return sets
        links = materialize(links.join(sets.select(F.col("author").alias("one")), "one", "left_semi"))


def author_rings(reviews: DataFrame, min_common: int = MIN_COMMON, min_percent: int = MIN_PERCENT, min_links: int = MIN_LINKS) -> DataFrame:
    """Authors who belong to a ring, with the ring's smallest author, its size, and their own links and products.

    Two authors are linked if they reviewed at least ``min_common`` products in common and these are at
    least ``min_percent`` percent of the products of either. Members are the largest set of authors who
    are each linked to ``min_links`` others of it; links between members join them to rings. Rows without
    author or product are left out; repeated rows change nothing.
    """
    bought = reviews.select("customer_id", "product_parent").dropna()
    authors = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_parent")).alias("products"))
    authors = materialize(authors.where(F.size("products") >= min_common).withColumn("digest", F.sha2(F.to_json("products"), 256)))
    sets = authors.groupBy("digest").agg(F.min("customer_id").alias("author"), F.count("*").alias("copies"), F.first("products").alias("products"))
    sets = materialize(sets)
    pairs = materialize(linked_sets(sets, min_common, min_percent))
    core = _core(sets, pairs.unionByName(pairs.select(F.col("other").alias("one"), F.col("one").alias("other"))), min_links)

    members = core.select("author")
    kept = pairs.join(members.withColumnRenamed("author", "one"), "one", "left_semi").join(members.withColumnRenamed("author", "other"), "other", "left_semi")
    rings = connected_components(kept.select(F.col("one").alias("a"), F.col("other").alias("b")))
    # Authors with the same products may form a ring of their own.
    core = materialize(core.join(rings.withColumnRenamed("id", "author"), "author", "left").withColumn("ring", F.coalesce("component", "author")))
    sizes = core.groupBy("ring").agg(F.sum("copies").alias("ring_size"))
    found = core.join(sizes, "ring").join(sets.select("author", "digest"), "author").select("digest", "ring", "ring_size", "n_links")
    return authors.join(found, "digest").select("customer_id", "ring", "ring_size", "n_links", F.size("products").cast("long").alias("n_products"))
