"""Bursts, ratings at writing time and periods of steady rating on small cases with known answers."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from revscope.operators import bursts, rating_history

DAY = dt.date(2014, 3, 28)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_bursts_join_close_days_and_count_reviews_once(spark):
    rows = [("a", "p", "r1", day(0), "l1", 5), ("a", "p", "r2", day(3), "l2", 4), ("a", "p", "r3", day(6), None, None)]
    rows += [("a", "p", "r1", day(4), "l1", 1), ("a", "p", "r4", day(10), "l1", 2), ("a", "p", "r4", day(11), "l1", 2), ("a", "p", "r4", day(12), "l1", 2)]
    rows += [("b", "p", f"s{i}", day(i), "l1", 5) for i in (0, 1)] + [("b", "p", None, day(2), "l1", 5), (None, "p", "s3", day(2), "l1", 5), ("b", "p", "s3", None, "l1", 5)]
    reviews = spark.createDataFrame(rows * 2, "customer_id string, product_parent string, review_id string, review_date date, product_id string, star_rating int")
    assert [tuple(r) for r in bursts.author_bursts(reviews).collect()] == [("a", "p", day(0), day(6), 3, 2, 1, 5)]
    assert bursts.author_bursts(reviews.limit(0)).count() == 0


def cost(history, cuts):
    """Squared deviations from each period's mean, plus 20 per period."""
    edges = [0, *cuts, len(history)]
    periods = [sum(history[a:b], []) for a, b in zip(edges[:-1], edges[1:])]
    return sum(sum((x - np.mean(p)) ** 2 for x in p) + 20 for p in periods)


@pytest.mark.parametrize("seed", range(6))
def test_periods_cost_no_more_than_any_other_division(seed):
    random = np.random.default_rng(seed)
    level = np.repeat(random.choice([1, 3, 5], 3), 3)
    history = [np.clip(random.normal(m, 1, random.integers(1, 12)).round(), 1, 5).tolist() for m in level]
    n, total, squares = (np.array([f(d) for d in history]) for f in (len, sum, lambda d: sum(x * x for x in d)))
    found = rating_history.steady_periods(n, total, squares)
    best = min(cost(history, cuts) for k in range(9) for cuts in combinations(range(1, 9), k))
    assert cost(history, np.flatnonzero(np.diff(found)) + 1) == pytest.approx(best, rel=1e-9)


def test_periods_of_a_shifted_and_a_steady_product(spark):
    rows = [("p", day(i), 5 if i < 20 else 1) for i in range(40)] * 2 + [("q", day(i), 4) for i in range(3)] + [("p", None, 1), (None, day(0), 1), ("p", day(0), None)]
    reviews = spark.createDataFrame(rows, "product_parent string, review_date date, star_rating int")
    got = rating_history.rating_periods(reviews).orderBy("product_parent", "first_date").collect()
    assert [tuple(r) for r in got] == [
        ("p", day(0), day(19), 40, 5.0, None), ("p", day(20), day(39), 40, 1.0, -4.0), ("q", day(0), day(2), 3, 4.0, None)
    ]
    assert rating_history.rating_periods(reviews.limit(0)).count() == 0
