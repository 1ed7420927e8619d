"""Reference SQL for the loading, cleaning and reporting jobs, written for DuckDB.

Constants are named after the job whose result they state and run over views
named after the input tables.
"""

from revscope.plans.keyword_sql import LINE_DOCS

_FILE_CATEGORY = """
    CASE WHEN regexp_matches(file_name, '_us_(.*)_v1_')
         THEN regexp_extract(file_name, '_us_(.*)_v1_', 1) END
"""

_INCOMPLETE = """(customer_id IS NULL OR review_id IS NULL OR product_id IS NULL OR product_parent IS NULL
    OR product_title IS NULL OR product_category IS NULL OR star_rating IS NULL OR review_date IS NULL)"""

PARSE_REVIEW_LINES_SQL = f"""
    SELECT file_name, line_no, review_id, star_rating, review_body FROM ({LINE_DOCS})
"""

REVIEW_FILE_LABELS_SQL = f"""
    SELECT file_name, contains(file_name, 'amazon') AS has_marker,
           {_FILE_CATEGORY} AS file_category, coalesce({_FILE_CATEGORY}, 'ALL') AS corpus_label
    FROM (SELECT file_name FROM reviews UNION SELECT file_name FROM review_lines)
"""

COMPLETE_REVIEWS_SQL = f"SELECT * FROM reviews WHERE NOT {_INCOMPLETE}"

RANKING_READY_REVIEWS_SQL = """
    SELECT file_name, product_parent, product_title, star_rating FROM reviews
    WHERE product_parent IS NOT NULL AND product_title IS NOT NULL AND star_rating IS NOT NULL
"""

REVIEW_VALIDATION_SUMMARY_SQL = f"""
    SELECT file_name, count(*)::BIGINT AS n_rows,
           count(*) FILTER (WHERE {_INCOMPLETE})::BIGINT AS n_incomplete,
           count(*) FILTER (WHERE product_parent IS NULL OR product_title IS NULL OR star_rating IS NULL)::BIGINT
               AS n_unrankable,
           count(*) FILTER (WHERE star_rating NOT BETWEEN 1 AND 5)::BIGINT AS n_rating_out_of_range,
           count(*) FILTER (WHERE helpful_votes > total_votes)::BIGINT AS n_votes_inconsistent,
           (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews d WHERE d.file_name = r.file_name)))::BIGINT
               AS n_exact_repeats
    FROM reviews r GROUP BY file_name
"""

REPEATED_REVIEW_IDS_SQL = """
    WITH versions AS (SELECT *, count(*) AS copies FROM reviews WHERE review_id IS NOT NULL GROUP BY ALL)
    SELECT review_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
           count(DISTINCT file_name)::BIGINT AS n_files, count(DISTINCT star_rating)::BIGINT AS n_ratings
    FROM versions GROUP BY review_id HAVING sum(copies) >= 2
"""

DEDUPLICATED_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

# Newest delivery per review id; rows tied on received time and file fall back to the other columns, as the job does.
LATEST_REVIEW_VERSIONS_SQL = """
    SELECT review_id, marketplace, customer_id, product_id, product_parent, product_title, product_category,
           star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body,
           review_date, file_name, ingested_at
    FROM reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC, file_name DESC,
                 marketplace DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 product_parent DESC NULLS LAST, product_title DESC NULLS LAST, product_category DESC NULLS LAST,
                 star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST, total_votes DESC NULLS LAST,
                 vine DESC NULLS LAST, verified_purchase DESC NULLS LAST, review_headline DESC NULLS LAST,
                 review_body DESC NULLS LAST, review_date DESC NULLS LAST) = 1
"""

CATEGORY_RATING_PROFILE_SQL = """
    SELECT product_category, count(*)::BIGINT AS n_reviews, avg(star_rating) AS mean_rating,
           count(*) FILTER (WHERE star_rating = 1)::BIGINT AS n_1, count(*) FILTER (WHERE star_rating = 2)::BIGINT AS n_2,
           count(*) FILTER (WHERE star_rating = 3)::BIGINT AS n_3, count(*) FILTER (WHERE star_rating = 4)::BIGINT AS n_4,
           count(*) FILTER (WHERE star_rating = 5)::BIGINT AS n_5,
           count(*) FILTER (WHERE star_rating NOT BETWEEN 1 AND 5)::BIGINT AS n_other,
           count(DISTINCT (product_parent, product_title))
               FILTER (WHERE product_parent IS NOT NULL AND product_title IS NOT NULL)::BIGINT AS n_products
    FROM reviews WHERE product_category IS NOT NULL AND star_rating IS NOT NULL
    GROUP BY product_category
"""

PARENT_TITLE_VARIANTS_SQL = """
    SELECT product_parent, count(DISTINCT product_title)::BIGINT AS n_titles,
           list_sort(list(DISTINCT product_title)) AS titles, count(*)::BIGINT AS n_reviews,
           count(DISTINCT product_category)::BIGINT AS n_categories
    FROM reviews WHERE product_parent IS NOT NULL AND product_title IS NOT NULL
    GROUP BY product_parent HAVING count(DISTINCT product_title) >= 2
"""

CATEGORY_LABEL_MISMATCH_SQL = f"""
    SELECT file_name, file_category, count(*)::BIGINT AS n_rows,
           count(*) FILTER (WHERE product_category IS NULL
                            OR replace(product_category, ' ', '_') <> file_category)::BIGINT AS n_mismatch,
           count(*) FILTER (WHERE product_category IS NULL)::BIGINT AS n_null_category
    FROM (SELECT *, {_FILE_CATEGORY} AS file_category FROM reviews)
    WHERE file_category IS NOT NULL
    GROUP BY file_name, file_category
"""

RATING_TREND_BY_MONTH_SQL = """
    SELECT product_category, date_trunc('month', review_date)::DATE AS month, count(*)::BIGINT AS n_reviews,
           avg(star_rating) AS mean_rating, count(*) FILTER (WHERE star_rating = 5)::BIGINT AS n_five_star
    FROM reviews
    WHERE product_category IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL
    GROUP BY ALL
"""

LATE_REVIEW_REPORT_SQL = """
    WITH lags AS (
        SELECT file_name, (CAST(timezone('UTC', ingested_at) AS DATE) - review_date) AS lag_days FROM reviews
    )
    SELECT file_name, count(*)::BIGINT AS n_rows, count(lag_days)::BIGINT AS n_dated,
           count(*) FILTER (WHERE lag_days > 30)::BIGINT AS n_late, max(lag_days)::INTEGER AS max_lag_days,
           count(*) FILTER (WHERE lag_days < 0)::BIGINT AS n_before_written
    FROM lags GROUP BY file_name
"""

PRODUCT_LISTING_ROLLUP_SQL = """
    SELECT product_parent, count(*)::BIGINT AS n_reviews, count(DISTINCT product_id)::BIGINT AS n_listings,
           count(DISTINCT product_title)::BIGINT AS n_titles, count(DISTINCT product_category)::BIGINT AS n_categories,
           avg(star_rating) AS mean_rating
    FROM reviews WHERE product_parent IS NOT NULL GROUP BY product_parent
"""

REVIEWER_BURST_REPORT_SQL = """
    WITH kept AS (
        SELECT * FROM reviews
        WHERE customer_id IS NOT NULL AND product_parent IS NOT NULL AND review_id IS NOT NULL AND review_date IS NOT NULL
    ), days AS (SELECT DISTINCT customer_id, product_parent, review_date FROM kept),
    starts AS (
        SELECT *, coalesce(review_date - lag(review_date) OVER (PARTITION BY customer_id, product_parent ORDER BY review_date) > 3, true) AS is_first
        FROM days
    ), bursts AS (
        SELECT *, sum(is_first::INTEGER) OVER (PARTITION BY customer_id, product_parent ORDER BY review_date) AS burst FROM starts
    )
    SELECT customer_id, product_parent, min(review_date) AS first_date, max(review_date) AS last_date,
           count(DISTINCT review_id)::BIGINT AS n_reviews, count(DISTINCT product_id)::BIGINT AS n_listings,
           min(star_rating) AS min_rating, max(star_rating) AS max_rating
    FROM kept JOIN bursts USING (customer_id, product_parent, review_date)
    GROUP BY customer_id, product_parent, burst HAVING count(DISTINCT review_id) >= 3
"""

RATING_AT_WRITING_TIME_SQL = """
    SELECT review_id, product_parent, review_date, star_rating, count(*) OVER earlier AS n_before, avg(star_rating) OVER earlier AS mean_before
    FROM reviews WHERE product_parent IS NOT NULL AND review_date IS NOT NULL AND star_rating IS NOT NULL
    WINDOW earlier AS (PARTITION BY product_parent ORDER BY review_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

SIMILAR_PRODUCT_TITLES_SQL = r"""
    WITH RECURSIVE titles AS (
        SELECT DISTINCT product_parent, list_sort(list_distinct(regexp_extract_all(lower(product_title), '[\p{L}\p{Nd}]+'))) AS words
        FROM reviews WHERE product_parent IS NOT NULL AND product_title IS NOT NULL
    ), pairs AS (
        SELECT a.product_parent AS a, b.product_parent AS b,
               max(len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words))) AS similarity
        FROM titles a JOIN titles b ON a.product_parent <> b.product_parent AND list_has_any(a.words, b.words)
        GROUP BY ALL HAVING similarity >= 0.8
    ), reached AS (
        SELECT DISTINCT a AS parent, a AS other FROM pairs UNION SELECT parent, b FROM reached JOIN pairs ON other = a
    )
    SELECT parent AS product_parent, min(other) AS group_parent, count(*) AS group_size,
           (SELECT max(similarity) FROM pairs WHERE a = parent) AS best_similarity
    FROM reached GROUP BY parent
"""

# Every group whose ratings differ from the rest, significant or not; the grand total of the cube is the row that uses no column.
RATING_CUBE_DIFFERENCES_SQL = """
    WITH cubed AS (
        SELECT product_category, year(review_date)::INTEGER AS review_year, verified_purchase, count(*) AS n, avg(star_rating) AS m,
               var_samp(star_rating) AS v, sum(star_rating) AS s, sum(star_rating * star_rating) AS q,
               grouping(product_category, year(review_date), verified_purchase) AS unused
        FROM reviews WHERE product_category IS NOT NULL AND review_date IS NOT NULL AND verified_purchase IS NOT NULL AND star_rating IS NOT NULL
        GROUP BY CUBE (product_category, year(review_date), verified_purchase)
    ), grand AS (SELECT n AS gn, s AS gs, q AS gq FROM cubed WHERE unused = 7),
    tested AS (
        SELECT *, count(*) OVER () AS n_tested, gn - n AS rn, (gs - s) / (gn - n) AS rm, (gq - q - (gs - s) * (gs - s) / (gn - n)) / (gn - n - 1) AS rv
        FROM cubed, grand WHERE unused < 7 AND n >= 30 AND gn - n >= 30
    )
    SELECT product_category, review_year, verified_purchase, n AS n_reviews, m AS mean_rating, m - rm AS difference, (m - rm) / sqrt(v / n + rv / rn) AS z, n_tested
    FROM tested WHERE v / n + rv / rn > 0 AND abs(m - rm) >= 0.1
"""
