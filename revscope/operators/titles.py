"""Products whose titles probably name the same thing, by an exact similarity join of word sets.

Titles with the same words count as one from the start. The words of each set are put
in order of rarity; two sets that share at least 80 percent of their words must share one
of their few rarest (the prefix), so only sets that meet there are compared. The same
share bounds how far their sizes differ. Frequent words are hardly ever in a prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.components import connected_components
from revscope.session import materialize

# Words in both titles as a share of the words in either.
MIN_PERCENT = 80


def title_words(title: Column) -> Column:
    """The distinct runs of letters and digits of a title in lower case, in order."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _rare_first(sets: DataFrame) -> DataFrame:
    """Each set with its words in order of rarity, ties by the word."""
    words = sets.select("set_id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    ordered = words.join(counts, "word").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered"))
    return ordered.select("set_id", F.transform("ordered", lambda x: x["word"]).alias("words"))


def _alike_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of different word sets that are similar enough, as ``one``, ``other`` and ``similarity``."""
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), size - F.ceil(size * min_percent / 100).cast("int") + 1)
    keys = sets.select("set_id", "words", size.alias("size"), F.explode(prefix).alias("word"))
    one = keys.select("word", F.col("set_id").alias("one"), F.col("words").alias("words_one"), F.col("size").alias("size_one"))
    other = keys.select("word", F.col("set_id").alias("other"), F.col("words").alias("words_other"), F.col("size").alias("size_other"))
    # The smaller set comes first, so each pair is compared from one side.
    smaller = (F.col("size_one") < F.col("size_other")) | ((F.col("size_one") == F.col("size_other")) & (F.col("one") < F.col("other")))
    near = F.col("size_one") * 100 >= F.col("size_other") * min_percent
    common = F.size(F.array_intersect("words_one", "words_other"))
    either = F.col("size_one") + F.col("size_other") - common
    pairs = one.join(other, "word").where(smaller & near).where(common * 100 >= either * min_percent)
    return pairs.select("one", "other", (common / either).alias("similarity")).distinct()


def similar_titles(reviews: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of product parents with similar titles.

    Two parents are alike if a title of one and a title of the other share at least ``min_percent`` percent of
    their words; chains of alike parents form a group. Returns a row per parent that is alike to another:
    product_parent, group_parent (the smallest of the group), group_size and best_similarity. Case,
    punctuation, word order and repeated rows don't matter. Rows without parent or title, and titles
    without words, are left out.
    """
    titles = reviews.select("product_parent", "product_title").dropna().distinct()
    titles = titles.select("product_parent", title_words(F.col("product_title")).alias("words")).where(F.size("words") > 0)
    titles = titles.select("product_parent", "words", F.sha2(F.array_join("words", " "), 256).alias("set_id")).distinct()
    titles = materialize(titles)
    sets = titles.groupBy("set_id").agg(
        F.first("words").alias("words"), F.min("product_parent").alias("low"), F.max("product_parent").alias("high")
    )
    pairs = materialize(_alike_sets(_rare_first(sets.select("set_id", "words")), min_percent))

    # All parents of a set are alike, so its smallest stands for them in links between sets.
    owner = sets.select("set_id", "low", "high")
    both = pairs.unionByName(pairs.select(F.col("other").alias("one"), F.col("one").alias("other"), "similarity"))
    met = both.join(owner.select(F.col("set_id").alias("one"), F.col("low").alias("a")), "one")
    met = met.join(owner.select(F.col("set_id").alias("other"), F.col("low").alias("b"), F.col("high").alias("b_high")), "other")
    within = titles.join(owner.where("low != high"), "set_id").select(F.col("product_parent").alias("a"), F.col("low").alias("b"))
    groups = materialize(connected_components(met.select("a", "b").unionByName(within)))

    # A set of one parent is as similar as the nearest set that another parent has too.
    nearest = met.where("b != a or b_high != a").groupBy(F.col("one").alias("set_id")).agg(F.max("similarity").alias("similarity"))
    best = owner.join(nearest, "set_id", "left").select("set_id", F.when(F.col("low") != F.col("high"), 1.0).otherwise(F.col("similarity")).alias("similarity"))
    best = titles.join(best, "set_id").groupBy("product_parent").agg(F.max("similarity").alias("best_similarity"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    found = groups.join(sizes, "component").select(F.col("id").alias("product_parent"), F.col("component").alias("group_parent"), "group_size")
    return found.join(best, "product_parent")
