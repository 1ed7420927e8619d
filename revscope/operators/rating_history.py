"""How a product's ratings develop: the rating shown before each review, and periods of steady rating.

Both start from one row per product and day, which Spark combines within each task. A
product's history is then at most as long as the calendar, however many reviews it has,
so even one that holds a large share of all rows is a small group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.session import share_package

# What a further period has to save in squared deviations from the mean.
PERIOD_COST = 20.0


def daily_ratings(reviews: DataFrame) -> DataFrame:
    """Per product parent and day: number, sum and sum of squares of the ratings. Rows lacking one of these are left out."""
    rated = reviews.dropna(subset=["product_parent", "review_date", "star_rating"])
    stars = F.col("star_rating").cast("bigint")
    return rated.groupBy("product_parent", "review_date").agg(F.count("*").alias("n"), F.sum(stars).alias("total"), F.sum(stars * stars).alias("squares"))


def ratings_before(reviews: DataFrame) -> DataFrame:
    """Each review with number and mean of its product's ratings from earlier days.

    Every row stays, repeated ones included, if it has a parent, a date and a rating. Reviews of one day
    don't count for each other. ``mean_before`` is null on a product's first day.
    """
    earlier = Window.partitionBy("product_parent").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    shown = daily_ratings(reviews).select(
        "product_parent", "review_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.sum("total").over(earlier).alias("total_before")
    )
    rows = reviews.dropna(subset=["star_rating"]).select("review_id", "product_parent", "review_date", "star_rating")
    mean = (F.col("total_before") / F.col("n_before")).alias("mean_before")
    return rows.join(shown, ["product_parent", "review_date"]).select("review_id", "product_parent", "review_date", "star_rating", "n_before", mean)


def steady_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, period_cost: float = PERIOD_COST) -> np.ndarray:
    """The period (from 0) that each day is in when a history is cut at the lowest cost.

    The cost is the sum of squared deviations of all ratings from their period's mean, plus
    ``period_cost`` per period. The best cut up to each day extends the best cut up to some earlier one.
    """
    days = len(n)
    if squares.sum() - total.sum() ** 2 / n.sum() <= period_cost:
        return np.zeros(days, np.int32)
    count, rating = np.concatenate([[0], np.cumsum(n)]).astype(float), np.concatenate([[0], np.cumsum(total)]).astype(float)
    # Squares add up to the same however a history is cut, so they are left out. Centring keeps the rest small.
    rating -= count * (rating[-1] / count[-1])
    best, start = np.zeros(days + 1), np.zeros(days + 1, np.int64)
    for day in range(1, days + 1):
        cost = best[:day] - (rating[day] - rating[:day]) ** 2 / (count[day] - count[:day])
        start[day] = cost.argmin()
        best[day] = cost[start[day]] + period_cost
    first = np.zeros(days, np.int32)
    day = days
    while day:
        day = start[day]
        first[day] = 1
    return np.cumsum(first, dtype=np.int32) - 1


def rating_periods(reviews: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Each product's history as periods of steady rating.

    Returns product_parent, first_date, last_date, n_ratings, mean_rating and change, the difference to the
    mean of the product's period before (null in the first). A product without a shift has one row.
    """
    share_package(reviews.sparkSession)

    @F.pandas_udf("array<int>")
    def periods(n: pd.Series, total: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([steady_periods(*history, period_cost) for history in zip(n, total, squares)], dtype=object)

    days = F.array_sort(F.collect_list(F.struct("review_date", "n", "total", "squares")))
    histories = daily_ratings(reviews).groupBy("product_parent").agg(days.alias("days"))
    part = lambda name: F.transform("days", lambda day: day[name]).alias(name)
    histories = histories.select("product_parent", part("review_date"), part("n"), part("total"), part("squares"))
    cut = histories.withColumn("period", periods("n", "total", "squares"))
    rows = cut.select("product_parent", F.inline(F.arrays_zip("review_date", "n", "total", "period")))
    found = rows.groupBy("product_parent", "period").agg(
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total")
    )
    mean = F.col("total") / F.col("n_ratings")
    change = mean - F.lag(mean).over(Window.partitionBy("product_parent").orderBy("period"))
    return found.select("product_parent", "first_date", "last_date", "n_ratings", mean.alias("mean_rating"), change.alias("change"))
