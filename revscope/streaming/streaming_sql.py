"""Reference SQL for the streaming jobs whose final result has no batch counterpart, for DuckDB."""

# Daily figures from on-time rows: received before midnight UTC starting review_date + 3 days.
DAILY_CATEGORY_RATINGS_SQL = """
    SELECT product_category, review_date, count(*)::BIGINT AS n_reviews, sum(star_rating)::BIGINT AS rating_sum,
           sum(star_rating) / count(*) AS mean_rating
    FROM reviews
    WHERE product_category IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL
      AND timezone('UTC', ingested_at) < CAST(review_date + 3 AS TIMESTAMP)
    GROUP BY product_category, review_date
"""

CORRECTED_REVIEWS_SQL = """
    SELECT DISTINCT a.review_id, a.ingested_at AS rated_at, a.star_rating AS old_rating,
           b.ingested_at AS corrected_at, b.star_rating AS new_rating
    FROM reviews a JOIN reviews b ON a.review_id = b.review_id AND a.star_rating != b.star_rating
        AND b.ingested_at > a.ingested_at AND b.ingested_at <= a.ingested_at + INTERVAL 168 HOUR
"""
