"""Scalar scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of the prior in the Bayesian average, in pseudo-reviews.
DEFAULT_PRIOR_STRENGTH = 200

# Lowest raw average a product may have in the floored rankings (inclusive).
DEFAULT_MIN_AVERAGE = 4.5


def bayesian_average(avg_rating: Column, n_ratings: Column, prior: Column, strength: Column | int) -> Column:
    """``(avg * n + c * prior) / (n + c)``: the mean shrunk towards the prior by ``c`` pseudo-ratings.

    The terms are evaluated in exactly this order so that results are
    reproducible to the last bit across engines.
    """
    c = strength if isinstance(strength, Column) else F.lit(strength)
    return (avg_rating * n_ratings + c * prior) / (n_ratings + c)
