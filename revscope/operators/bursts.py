"""Bursts of reviews: one author posting many reviews of one product within days.

Reviews are first reduced to the days on which an author reviewed a product, which
Spark combines within each task, so an author with a large share of all rows has no
more than one row per product and day. Spark's session windows then join days that lie
close together, and only days of large enough bursts are looked up among the reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days from one review to the next within a burst, and different reviews that make one.
MAX_GAP_DAYS, MIN_REVIEWS = 3, 3


def author_bursts(reviews: DataFrame, max_gap_days: int = MAX_GAP_DAYS, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Each burst of an author's reviews of one product parent, through whichever listing.

    Days with a review at most ``max_gap_days`` apart belong to one burst; it counts with at least
    ``min_reviews`` different review ids. Repeated rows and further deliveries of a review add nothing.
    Rows without author, parent, review id or date are left out.
    """
    pair = ["customer_id", "product_parent"]
    rows = reviews.select(*pair, "review_id", "review_date", "product_id", "star_rating").dropna(subset=[*pair, "review_id", "review_date"])
    days = rows.groupBy(*pair, "review_date").agg(F.count("*").alias("n_rows"))
    # Half a day more than the gap takes in its last day, also where clocks change.
    session = F.session_window(F.col("review_date").cast("timestamp"), f"{24 * max_gap_days + 12} hours")
    bursts = days.groupBy(*pair, session).agg(
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"), F.sum("n_rows").alias("n_rows")
    )
    bursts = bursts.where(F.col("n_rows") >= min_reviews).select(*pair, "first_date", "last_date")
    inside = rows.join(bursts, pair).where(F.col("review_date").between(F.col("first_date"), F.col("last_date")))
    return (
        inside.groupBy(*pair, "first_date", "last_date")
        .agg(
            F.countDistinct("review_id").alias("n_reviews"),
            F.countDistinct("product_id").alias("n_listings"),
            F.min("star_rating").alias("min_rating"),
            F.max("star_rating").alias("max_rating"),
        )
        .where(F.col("n_reviews") >= min_reviews)
    )
