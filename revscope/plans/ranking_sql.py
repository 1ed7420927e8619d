"""Reference SQL for the ranking jobs, written for DuckDB over the input tables.

Each constant states in plain SQL what the job of the same name returns, over
views named after the tables (``reviews``, ``review_lines``). The tests run
both and compare the rows.
"""

# Complete reviews: the eight ranking columns all present.
_COMPLETE = """
    SELECT * FROM reviews
    WHERE customer_id IS NOT NULL AND review_id IS NOT NULL AND product_id IS NOT NULL
      AND product_parent IS NOT NULL AND product_title IS NOT NULL AND product_category IS NOT NULL
      AND star_rating IS NOT NULL AND review_date IS NOT NULL
"""

_SCORED_GLOBAL = f"""
    WITH kept AS ({_COMPLETE}),
    prior AS (SELECT avg(star_rating) AS m FROM kept),
    stats AS (
        SELECT product_parent, product_category, product_title,
               count(*)::BIGINT AS n_ratings, sum(star_rating)::BIGINT AS rating_sum,
               sum(star_rating)::DOUBLE / count(*) AS avg_rating
        FROM kept GROUP BY ALL
    )
    SELECT s.*, (s.avg_rating * s.n_ratings + 200 * p.m) / (s.n_ratings + 200) AS bayes_rating
    FROM stats s, prior p
"""

TOP_PRODUCTS_GLOBAL_PRIOR_SQL = f"""
    WITH scored AS ({_SCORED_GLOBAL}),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY product_category
                                     ORDER BY bayes_rating DESC, product_parent, product_title) AS rn
        FROM scored
    )
    SELECT product_category, product_parent, product_title, bayes_rating, avg_rating, n_ratings
    FROM ranked WHERE rn = 1
"""

TITLE_MERGED_RANKING_SQL = f"""
    WITH titles AS (
        SELECT product_category, product_parent, product_title, count(*) AS n, sum(star_rating) AS stars
        FROM ({_COMPLETE}) GROUP BY ALL
    ),
    products AS (
        SELECT product_category, product_parent, first(product_title ORDER BY n DESC, product_title) AS product_title,
               sum(stars)::DOUBLE / sum(n) AS avg_rating, sum(n)::BIGINT AS n_ratings, count(*)::BIGINT AS n_titles
        FROM titles GROUP BY ALL
    ),
    scored AS (
        SELECT *, (avg_rating * n_ratings + 200 * (SELECT sum(stars)::DOUBLE / sum(n) FROM titles)) / (n_ratings + 200) AS bayes_rating
        FROM products
    )
    SELECT product_category, product_parent, product_title, bayes_rating, avg_rating, n_ratings, n_titles,
           row_number() OVER (PARTITION BY product_category ORDER BY bayes_rating DESC, product_parent)::INTEGER AS position
    FROM scored
"""

TOP_PRODUCTS_MIN_AVERAGE_SQL = f"""
    WITH scored AS ({_SCORED_GLOBAL}),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY product_category
                                     ORDER BY bayes_rating DESC, product_parent, product_title) AS rn
        FROM scored WHERE avg_rating >= 4.5
    )
    SELECT product_category, product_parent, product_title, bayes_rating, avg_rating, n_ratings
    FROM ranked WHERE rn = 1
"""

TOP_PRODUCTS_TIES_GLOBAL_PRIOR_SQL = f"""
    WITH scored AS ({_SCORED_GLOBAL})
    SELECT product_category, product_parent, product_title, bayes_rating, avg_rating, n_ratings
    FROM scored
    QUALIFY bayes_rating = max(bayes_rating) OVER (PARTITION BY product_category)
"""

CATEGORY_LEADERBOARD_SQL = f"""
    WITH scored AS ({_SCORED_GLOBAL})
    SELECT product_category, product_parent, product_title, n_ratings, avg_rating, bayes_rating,
           row_number() OVER (PARTITION BY product_category
                              ORDER BY bayes_rating DESC, product_parent, product_title)::INTEGER AS position
    FROM scored
"""

PRODUCTS_MIN_AVERAGE_SQL = f"""
    WITH scored AS ({_SCORED_GLOBAL})
    SELECT product_category, product_parent, product_title, n_ratings, avg_rating, bayes_rating
    FROM scored WHERE avg_rating >= 4.5
"""

PRODUCT_RATING_STATS_SQL = """
    SELECT product_parent, product_category, product_title,
           count(*)::BIGINT AS n_ratings, sum(star_rating)::BIGINT AS rating_sum,
           sum(star_rating)::DOUBLE / count(*) AS avg_rating
    FROM reviews
    WHERE product_parent IS NOT NULL AND product_category IS NOT NULL
      AND product_title IS NOT NULL AND star_rating IS NOT NULL
    GROUP BY ALL
"""

GLOBAL_MEAN_RATING_SQL = f"""
    SELECT count(*)::BIGINT AS n_ratings, avg(star_rating) AS mean_rating FROM ({_COMPLETE})
"""

# The category in a file name: between the first "_us_" and the last "_v1_", else null.
_FILE_CATEGORY = """
    CASE WHEN regexp_matches(file_name, '_us_(.*)_v1_')
         THEN regexp_extract(file_name, '_us_(.*)_v1_', 1) END
"""

FILE_MEAN_RATING_SQL = f"""
    SELECT file_name, {_FILE_CATEGORY} AS product_category,
           count(*)::BIGINT AS n_ratings, avg(star_rating) AS mean_rating
    FROM reviews
    WHERE product_parent IS NOT NULL AND product_title IS NOT NULL AND star_rating IS NOT NULL
    GROUP BY file_name
"""

_PER_FILE_SCORED = """
    WITH kept AS (
        SELECT * FROM reviews
        WHERE product_parent IS NOT NULL AND product_title IS NOT NULL AND star_rating IS NOT NULL
    ),
    prior AS (SELECT file_name, avg(star_rating) AS m FROM kept GROUP BY file_name),
    stats AS (
        SELECT file_name, product_parent, product_title,
               count(*)::BIGINT AS n_ratings, sum(star_rating)::DOUBLE / count(*) AS avg_rating
        FROM kept GROUP BY ALL
    )
    SELECT s.*, (s.avg_rating * s.n_ratings + 200 * p.m) / (s.n_ratings + 200) AS bayes_rating
    FROM stats s JOIN prior p USING (file_name)
    WHERE s.avg_rating >= 4.5
"""

BEST_SCORE_PER_FILE_SQL = f"""
    WITH scored AS ({_PER_FILE_SCORED}),
    best AS (SELECT file_name, max(bayes_rating) AS max_bayes_rating FROM scored GROUP BY file_name)
    SELECT b.file_name, b.max_bayes_rating, count(*)::BIGINT AS n_at_max
    FROM scored s JOIN best b ON s.file_name = b.file_name AND s.bayes_rating = b.max_bayes_rating
    GROUP BY b.file_name, b.max_bayes_rating
"""

TOP_PRODUCTS_FILE_PRIOR_SQL = f"""
    WITH scored AS ({_PER_FILE_SCORED})
    SELECT {_FILE_CATEGORY} AS product_category, product_parent, product_title,
           bayes_rating, avg_rating, n_ratings
    FROM scored
    WHERE contains(file_name, 'amazon') AND regexp_matches(file_name, '_us_(.*)_v1_')
    QUALIFY bayes_rating = max(bayes_rating) OVER (PARTITION BY file_name)
"""

WINNERS_BY_PRIOR_STRENGTH_SQL = f"""
    WITH kept AS ({_COMPLETE}),
    prior AS (SELECT avg(star_rating) AS m FROM kept),
    stats AS (
        SELECT product_parent, product_category, product_title,
               count(*)::BIGINT AS n_ratings, sum(star_rating)::DOUBLE / count(*) AS avg_rating
        FROM kept GROUP BY ALL
    ),
    strengths AS (SELECT unnest([0, 10, 50, 200, 1000]) AS c),
    scored AS (
        SELECT c.c::INTEGER AS prior_strength, s.*,
               (s.avg_rating * s.n_ratings + c.c * p.m) / (s.n_ratings + c.c) AS bayes_rating
        FROM stats s, prior p, strengths c
    )
    SELECT prior_strength, product_category, product_parent, product_title, bayes_rating, avg_rating, n_ratings
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY prior_strength, product_category
                               ORDER BY bayes_rating DESC, product_parent, product_title) = 1
"""

VARIANT_DISAGREEMENTS_SQL = f"""
    WITH a AS ({TOP_PRODUCTS_GLOBAL_PRIOR_SQL}),
    b AS ({TOP_PRODUCTS_MIN_AVERAGE_SQL}),
    c AS (
        SELECT replace(product_category, '_', ' ') AS product_category,
               list_sort(list(DISTINCT product_parent)) AS c_parents
        FROM ({TOP_PRODUCTS_FILE_PRIOR_SQL}) GROUP BY 1
    )
    SELECT a.product_category, a.product_parent AS a_parent, a.product_title AS a_title,
           b.product_parent AS b_parent, b.product_title AS b_title,
           coalesce(c.c_parents, []::VARCHAR[]) AS c_parents,
           coalesce(a.product_parent = b.product_parent AND a.product_title = b.product_title, false) AS a_equals_b,
           list_contains(coalesce(c.c_parents, []::VARCHAR[]), a.product_parent) AS a_in_c
    FROM a LEFT JOIN b USING (product_category) LEFT JOIN c USING (product_category)
"""

CATEGORY_SPLIT_WINNERS_SQL = f"""
    WITH files AS (
        SELECT DISTINCT file_name, {_FILE_CATEGORY} AS label FROM reviews
        WHERE contains(file_name, 'amazon') AND regexp_matches(file_name, '_us_(.*)_v1_')
    ),
    winners AS (
        SELECT f.label, s.file_name, s.product_parent, s.product_title, s.bayes_rating
        FROM ({_PER_FILE_SCORED}) s JOIN files f USING (file_name)
        QUALIFY s.bayes_rating = max(s.bayes_rating) OVER (PARTITION BY s.file_name)
    )
    SELECT f.label AS product_category, count(DISTINCT f.file_name)::BIGINT AS n_files,
           (SELECT count(DISTINCT w.file_name) FROM winners w WHERE w.label = f.label)::BIGINT AS n_files_with_winner,
           (SELECT count(DISTINCT (w.product_parent, w.product_title)) FROM winners w WHERE w.label = f.label)::BIGINT
               AS n_distinct_winners,
           (SELECT max(w.bayes_rating) FROM winners w WHERE w.label = f.label) AS max_bayes_rating
    FROM files f GROUP BY f.label
"""
