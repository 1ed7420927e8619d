"""Author rings and word search: small cases, direct computation, and agreement with reference SQL."""

from __future__ import annotations

import random

import pytest

from revscope.operators import search
from revscope.operators.author_rings import author_rings
from revscope.plans import keyword_queries, keyword_sql, ranking_queries, ranking_sql
from tests.helpers import assert_matches_sql

SCHEMA = "customer_id string, product_parent string"


def direct_rings(rows):
    """The rings by comparing every two authors."""
    bought = {}
    for author, product in rows:
        if author is not None and product is not None:
            bought.setdefault(author, set()).add(product)
    linked = {a: {b for b in bought if b != a and len(bought[a] & bought[b]) >= 3 and 10 * len(bought[a] & bought[b]) >= 3 * len(bought[a] | bought[b])} for a in bought}
    members = set(bought)
    while lonely := {a for a in members if len(linked[a] & members) < 2}:
        members -= lonely
    out = set()
    for author in members:
        ring, new = {author}, {author}
        while new := {b for a in new for b in linked[a] & members} - ring:
            ring |= new
        out.add((author, min(ring), len(ring), len(linked[author] & members), len(bought[author])))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_equal_direct_comparison(spark, seed):
    rng = random.Random(seed)
    rows = [(None, "p1"), ("a1", None), ("", "p1"), ("", "p2"), ("", "")]
    for author in range(120):
        # Authors of a group choose from few products; one product is reviewed by most authors.
        group = rng.randrange(25)
        rows += [(f"a{author}", f"p{group * 5 + rng.randrange(9)}") for _ in range(rng.randint(1, 9))] + [(f"a{author}", "hot")] * rng.randint(0, 2)
    # A group with exactly the same products, and a chain that has to be peeled from its ends.
    rows += [(f"same{i}", f"s{j}") for i in range(5) for j in range(4)] + [(f"chain{i}", f"c{i * 3 + j}") for i in range(6) for j in range(6)]
    want = direct_rings(rows)
    assert len({ring for _, ring, *_ in want}) >= 3 and not any(a.startswith("chain") for a, *_ in want)
    got = [tuple(r) for r in author_rings(spark.createDataFrame(rows * 2, SCHEMA)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_rings_in_an_empty_table(spark):
    assert author_rings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_matches_reference_sql(spark, sf001_dir):
    assert_matches_sql(keyword_queries.review_search(spark, sf001_dir), sf001_dir, keyword_sql.REVIEW_SEARCH_SQL)


def test_search_reads_only_the_index(spark, scratch):
    docs = spark.createDataFrame([(1, ["lens", "lens"]), (2, ["lens", "case"]), (3, []), (4, ["case", "lens"])], "id long, terms array<string>")
    search.save_index(docs, ["id"], f"{scratch}/index")
    asked = spark.createDataFrame([("a", ["lens", "lens"]), ("b", ["unknown"]), ("c", [])], "search string, terms array<string>")
    got = search.search_index(spark, f"{scratch}/index", asked, ["id"]).orderBy("search", "position")
    assert [(r.search, r.position, r.id) for r in got.collect()] == [("a", 1, 1), ("a", 2, 2), ("a", 3, 4)]
    assert "In(term" in got._jdf.queryExecution().toString() or "EqualTo(term" in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_title_merged_ranking_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches_sql(ranking_queries.title_merged_ranking(spark, path), path, ranking_sql.TITLE_MERGED_RANKING_SQL)
