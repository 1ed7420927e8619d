"""Groups of reviews whose ratings stand out from all others, over every combination of some columns.

One grouping with grouping sets sums up all combinations in one pass. The rest of a
group is the total less the group, so no review is read twice. The more groups are tested,
the further one has to stand out, which keeps chance findings rare.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.session import materialize

MIN_ROWS, MIN_DIFFERENCE = 30, 0.1
# The chance of any false finding among all groups.
ERROR_RATE = 0.01


def rating_outliers(
    rows: DataFrame, columns: Sequence[str], rating: str = "star_rating", min_rows: int = MIN_ROWS, min_difference: float = MIN_DIFFERENCE
) -> DataFrame:
    """Groups by one or more of ``columns`` whose mean rating differs from that of all other rows.

    Returns ``columns`` (null where a group takes in all values), n_reviews, mean_rating, difference and z. A
    group is tested if it and its rest have at least ``min_rows`` rows; it is returned if the difference is
    at least ``min_difference`` and significant after correcting for the number of tests. Rows with a
    null in one of the columns are left out.
    """
    rows = rows.select(*columns, F.col(rating).cast("bigint").alias("_rating")).dropna()
    sums = [F.count("*").alias("_n"), F.sum("_rating").alias("_total"), F.sum(F.col("_rating") * F.col("_rating")).alias("_squares")]
    # The grand total is the row in which every column is left out.
    unused = reduce(lambda a, b: a + b, [F.grouping(c).cast("int") for c in columns])
    cube = materialize(rows.cube(*columns).agg(*sums, unused.alias("_unused")))
    grand = cube.where(F.col("_unused") == len(columns)).select(*[F.col(c).alias(f"all{c}") for c in ("_n", "_total", "_squares")])
    groups = cube.where(F.col("_unused") < len(columns)).join(F.broadcast(grand.limit(1)), F.lit(True))

    def mean_and_variance(n, total, squares):
        return F.try_divide(total, n), F.try_divide(squares - F.try_divide(total * total, n), n - 1)

    n, total, squares = (F.col(c) for c in ("_n", "_total", "_squares"))
    rest = [F.col(f"all{c}") - F.col(c) for c in ("_n", "_total", "_squares")]
    mean, variance = mean_and_variance(n, total, squares)
    rest_mean, rest_variance = mean_and_variance(*rest)
    error = F.sqrt(F.try_divide(F.greatest(variance, F.lit(0.0)), n) + F.try_divide(F.greatest(rest_variance, F.lit(0.0)), rest[0]))
    tested = groups.where((n >= min_rows) & (rest[0] >= min_rows)).select(
        *columns, n.alias("n_reviews"), mean.alias("mean_rating"), (mean - rest_mean).alias("difference"), error.alias("error")
    )
    limit = NormalDist().inv_cdf(1 - ERROR_RATE / 2 / max(1, tested.count()))
    scored = tested.where("error > 0").withColumn("z", F.try_divide("difference", "error")).drop("error")
    return scored.where((F.abs("difference") >= min_difference) & (F.abs("z") >= limit))
