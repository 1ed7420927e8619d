"""Reference SQL for the keyword jobs, written for DuckDB over the input tables.

The same tokenizing rules as :mod:`revscope.functions.text` are written here
with DuckDB's regular expressions, and every later stage (terms, vocabulary,
encoding, TF-IDF, votes, weights) in plain SQL. Constants are named after the
job whose result they state; tests run both and compare the rows.
"""

from __future__ import annotations

from revscope.functions.text import SPLIT_PATTERN, TRIM_PATTERN


def _quote(pattern: str) -> str:
    return pattern.replace("'", "''")


# Documents of the review lines: header lines and lines under three fields dropped.
LINE_DOCS = r"""
    SELECT file_name, line_no, parts[3] AS review_id,
           CASE WHEN regexp_full_match(coalesce(parts[8], ''), '[0-9]+') THEN TRY_CAST(parts[8] AS INTEGER) END
               AS star_rating,
           parts[len(parts) - 1] AS review_body,
           CASE WHEN regexp_matches(file_name, '_us_(.*)_v1_')
                THEN regexp_extract(file_name, '_us_(.*)_v1_', 1) ELSE 'ALL' END AS corpus_label
    FROM (
        SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
               string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
        FROM review_lines
    )
    WHERE NOT starts_with(text, 'marketplace') AND len(parts) >= 3
"""

# Documents of the typed review table: every row, numbered.
TYPED_DOCS = """
    SELECT row_number() OVER () AS doc_id, * FROM reviews
"""


def tokens_of(body: str) -> str:
    """SQL expression for the word tokens of ``body``."""
    folded = f"replace(replace(lower(coalesce({body}, '')), 'ß', 'ss'), 'ς', 'σ')"
    return f"""list_filter(
        list_transform(regexp_split_to_array({folded}, '{_quote(SPLIT_PATTERN)}'),
                       lambda t: regexp_replace(t, '{_quote(TRIM_PATTERN)}', '', 'g')),
        lambda t: regexp_full_match(t, '\\p{{L}}+'))"""


def keyword_ctes(
    docs: str,
    key: list[str],
    corpus: list[str] | None = None,
    min_count: int = 500,
    min_docs: int = 50,
    per_doc: int = 10,
    top: int = 500,
) -> str:
    """A ``WITH`` chain of every keyword stage over the documents ``docs``.

    ``key`` identifies a document (it includes the ``corpus`` columns, which
    name independent corpora).
    """
    corpus = corpus or []
    k = ", ".join(key)
    c = ", ".join(corpus)
    c_by = f"PARTITION BY {c}" if corpus else ""
    c_sel = f"{c}, " if corpus else ""
    c_join = " AND ".join([f"a.{x} = b.{x}" for x in corpus]) or "TRUE"
    return f"""
    WITH docs AS ({docs}),
    tokens AS (SELECT {k}, {tokens_of('review_body')} AS tokens FROM docs),
    token_rows AS (
        SELECT {k}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tokens
    ),
    kept AS (
        SELECT {k}, pos, term FROM (
            SELECT t.*, coalesce(l.lemma, t.token) AS term
            FROM token_rows t LEFT JOIN lemma_lexicon l ON l.form = t.token
        )
        WHERE term NOT IN (SELECT word FROM stop_words) AND length(term) >= 3
    ),
    kept_pos AS (
        SELECT *, (row_number() OVER (PARTITION BY {k} ORDER BY pos) - 1)::INTEGER AS tpos FROM kept
    ),
    terms AS (
        SELECT {", ".join('d.' + x for x in key)},
               coalesce(list(p.term ORDER BY p.pos) FILTER (WHERE p.term IS NOT NULL), []::VARCHAR[]) AS terms
        FROM docs d LEFT JOIN kept_pos p USING ({k})
        GROUP BY ALL
    ),
    occurrences AS (
        SELECT {k}, term, count(*)::BIGINT AS n, min(tpos)::INTEGER AS first_pos FROM kept_pos GROUP BY ALL
    ),
    stats AS (
        SELECT {c_sel}term, sum(n)::BIGINT AS term_count, count(*)::BIGINT AS doc_count
        FROM occurrences GROUP BY ALL
    ),
    vocabulary AS (
        SELECT {c_sel}term, (row_number() OVER ({c_by} ORDER BY term) - 1)::BIGINT AS term_id, term_count, doc_count
        FROM stats WHERE term_count >= {min_count} AND doc_count >= {min_docs}
    ),
    id_rows AS (
        SELECT {", ".join('p.' + x for x in key)}, p.pos, v.term_id
        FROM kept_pos p JOIN vocabulary v ON p.term = v.term {''.join(f' AND p.{x} = v.{x}' for x in corpus)}
    ),
    encoded AS (
        SELECT {", ".join('d.' + x for x in key)},
               coalesce(list(i.term_id ORDER BY i.pos) FILTER (WHERE i.term_id IS NOT NULL), []::BIGINT[]) AS term_ids
        FROM docs d LEFT JOIN id_rows i USING ({k})
        GROUP BY ALL
    ),
    n_docs AS (SELECT {c_sel}count(*)::BIGINT AS n_docs FROM docs {'GROUP BY ' + c if corpus else ''}),
    id_counts AS (
        SELECT {k}, term_id, count(*)::BIGINT AS n, min(pos) AS first_pos FROM id_rows GROUP BY ALL
    ),
    id_occurrences AS (
        SELECT *, (sum(n) OVER (PARTITION BY {k}))::BIGINT AS doc_length FROM id_counts
    ),
    idf AS (
        SELECT a.*, b.n_docs, ln(b.n_docs / a.df) AS idf
        FROM (SELECT {c_sel}term_id, count(*)::BIGINT AS df FROM id_occurrences GROUP BY ALL) a
        JOIN n_docs b ON {c_join}
    ),
    scores AS (
        SELECT o.*, o.n / o.doc_length AS tf, (o.n / o.doc_length) * i.idf AS score
        FROM id_occurrences o JOIN idf i ON o.term_id = i.term_id {''.join(f' AND o.{x} = i.{x}' for x in corpus)}
    ),
    top_terms AS (
        SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY round(score, 9) DESC, first_pos) AS position
        FROM scores QUALIFY position <= {per_doc}
    ),
    votes AS (
        SELECT {", ".join('t.' + x for x in corpus) + ', ' if corpus else ''}t.term_id, v.term, count(*)::BIGINT AS votes
        FROM top_terms t JOIN vocabulary v ON t.term_id = v.term_id {''.join(f' AND t.{x} = v.{x}' for x in corpus)}
        GROUP BY ALL
    ),
    top_keywords AS (
        SELECT {c_sel}term, votes,
               row_number() OVER ({c_by} ORDER BY votes DESC, term)::INTEGER AS position
        FROM votes QUALIFY position <= {top}
    ),
    weights AS (
        SELECT {c_sel}term, votes, votes / max(votes) OVER ({c_by}) AS weight FROM top_keywords
    )
    """


_LINES = keyword_ctes(LINE_DOCS, ["file_name", "line_no"])

REVIEW_TOKENS_SQL = _LINES + "SELECT file_name, line_no, tokens FROM tokens"
REVIEW_TERMS_SQL = _LINES + "SELECT file_name, line_no, terms FROM terms"
REVIEW_TERM_COUNTS_SQL = _LINES + "SELECT file_name, line_no, term, n, first_pos FROM occurrences"
TERM_CORPUS_STATS_SQL = _LINES + "SELECT term, term_count, doc_count FROM stats"
BUILD_VOCABULARY_SQL = _LINES + "SELECT term, term_id, term_count, doc_count FROM vocabulary"
ENCODE_CORPUS_SQL = (
    _LINES
    + """SELECT e.file_name, e.line_no, d.review_id, e.term_ids, array_to_string(e.term_ids, ' ') AS encoded_text
    FROM encoded e JOIN docs d USING (file_name, line_no)"""
)
INVERSE_DOCUMENT_FREQUENCY_SQL = (
    _LINES + "SELECT i.term_id, v.term, i.df, i.n_docs, i.idf FROM idf i JOIN vocabulary v USING (term_id)"
)
DOCUMENT_TF_IDF_SQL = _LINES + "SELECT file_name, line_no, term_id, n, doc_length, tf, score FROM scores"
TOP_TERMS_PER_REVIEW_SQL = _LINES + "SELECT file_name, line_no, term_id, position::INTEGER AS position FROM top_terms"
KEYWORD_VOTES_SQL = _LINES + "SELECT term_id, term, votes FROM votes"
TOP_KEYWORDS_SQL = _LINES + "SELECT term, votes, position FROM top_keywords"
WORD_CLOUD_WEIGHTS_SQL = _LINES + "SELECT term, votes, weight FROM weights"

CORPUS_SIZE_BY_RATING_SQL = f"""
    SELECT corpus_label, star_rating, count(*)::BIGINT AS n_docs FROM ({LINE_DOCS}) GROUP BY ALL
"""

DOCUMENTS_WITHOUT_TERMS_SQL = (
    _LINES
    + """SELECT d.corpus_label, count(*)::BIGINT AS n_docs,
           count(*) FILTER (WHERE len(e.term_ids) = 0)::BIGINT AS n_empty,
           count(*) FILTER (WHERE len(e.term_ids) = 0) / count(*) AS share_empty
    FROM encoded e JOIN docs d USING (file_name, line_no) GROUP BY d.corpus_label"""
)

VOCABULARY_THRESHOLD_SEARCH_SQL = (
    _LINES
    + """, caps AS (SELECT least(term_count, 10 * doc_count) AS cap FROM stats),
    search AS (
        SELECT CASE WHEN (SELECT count(*) FROM caps) <= 2000 THEN 1
                    ELSE (SELECT cap FROM caps ORDER BY cap DESC LIMIT 1 OFFSET 2000) + 1 END AS m
    )
    SELECT m::BIGINT AS min_count, ceil(m / 10)::BIGINT AS min_docs,
           (SELECT count(*) FROM stats WHERE term_count >= m AND doc_count >= ceil(m / 10))::BIGINT AS vocabulary_size,
           (SELECT count(*) FROM stats)::BIGINT AS terms_total
    FROM search"""
)

_BY_LABEL_RATING_DOCS = f"""
    SELECT d.*, f.rating_filter FROM ({LINE_DOCS}) d,
    LATERAL (SELECT unnest(CASE WHEN d.star_rating BETWEEN 1 AND 5 THEN [-1, d.star_rating] ELSE [-1] END)
             AS rating_filter) f
"""

KEYWORDS_BY_CATEGORY_RATING_SQL = (
    keyword_ctes(
        _BY_LABEL_RATING_DOCS,
        ["corpus_label", "rating_filter", "file_name", "line_no"],
        ["corpus_label", "rating_filter"],
    )
    + "SELECT corpus_label, rating_filter::INTEGER AS rating_filter, term, votes, weight FROM weights"
)

REVIEW_KEYWORDS_SQL = WORD_CLOUD_WEIGHTS_SQL
KEYWORDS_FROM_SAVED_STAGES_SQL = KEYWORD_VOTES_SQL

REVIEW_KEYWORDS_TYPED_SQL = keyword_ctes(TYPED_DOCS, ["doc_id"]) + "SELECT term, votes, weight FROM weights"

KEYWORDS_BY_STAR_RATING_SQL = (
    keyword_ctes(
        "SELECT * FROM (" + TYPED_DOCS + ") WHERE star_rating BETWEEN 1 AND 5",
        ["star_rating", "doc_id"],
        ["star_rating"],
        top=50,
    )
    + "SELECT star_rating, term, votes, position FROM top_keywords"
)


def _winner_keywords_sql() -> str:
    from revscope.plans.ranking_sql import TOP_PRODUCTS_GLOBAL_PRIOR_SQL

    winner_docs = f"""
        SELECT row_number() OVER () AS doc_id, r.* FROM reviews r
        JOIN ({TOP_PRODUCTS_GLOBAL_PRIOR_SQL}) w
          ON r.product_parent = w.product_parent AND r.product_category = w.product_category
         AND r.product_title = w.product_title
        WHERE r.customer_id IS NOT NULL AND r.review_id IS NOT NULL AND r.product_id IS NOT NULL
          AND r.star_rating IS NOT NULL AND r.review_date IS NOT NULL
    """
    return (
        keyword_ctes(winner_docs, ["product_category", "doc_id"], ["product_category"], 20, 5, 10, 20)
        + f"""SELECT t.product_category, w.product_parent, w.product_title, t.term, t.votes, t.position
        FROM top_keywords t JOIN ({TOP_PRODUCTS_GLOBAL_PRIOR_SQL}) w USING (product_category)"""
    )


WINNER_REVIEW_KEYWORDS_SQL = _winner_keywords_sql()

# Every run with each of its splits into x and y, the four counts of a split, and what each adds to the log-likelihood ratio.
KEYWORD_PHRASES_SQL = _LINES + """, runs AS (
        SELECT file_name, line_no, n_terms, unnest(CASE WHEN len(terms) >= n_terms
            THEN list_transform(range(1, len(terms) - n_terms + 2), lambda i: terms[i:i + n_terms - 1]) ELSE [] END) AS run
        FROM terms, (VALUES (2), (3)) AS lengths(n_terms)
    ), splits AS (
        SELECT *, run[:cut] AS x, run[cut + 1:] AS y FROM runs, (VALUES (1), (2)) AS cuts(cut) WHERE cut < n_terms
    ), counts AS (
        SELECT n_terms, cut, run, x, y, count(*)::DOUBLE AS a, count(DISTINCT (file_name, line_no)) AS n_docs FROM splits GROUP BY ALL
    ), sums AS (
        SELECT *, sum(a) OVER (PARTITION BY n_terms, cut, x) AS nx, sum(a) OVER (PARTITION BY n_terms, cut, y) AS ny,
               sum(a) OVER (PARTITION BY n_terms, cut) AS n
        FROM counts
    ), cells AS (
        SELECT *, unnest([[a, nx * ny / n], [nx - a, nx * (n - ny) / n], [ny - a, (n - nx) * ny / n], [n - nx - ny + a, (n - nx) * (n - ny) / n]]) AS cell
        FROM sums WHERE n_docs >= 50 AND list_has_all((SELECT list(term) FROM vocabulary), run)
    ), ratios AS (
        SELECT run, n_terms, a, n_docs, CASE WHEN a * n > nx * ny THEN 2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] / cell[2]) ELSE 0 END) ELSE 0 END AS score
        FROM cells GROUP BY run, n_terms, cut, a, n_docs, n, nx, ny
    ), phrases AS (
        SELECT array_to_string(run, ' ') AS phrase, n_terms, a::BIGINT AS n_occurrences, n_docs, min(score) AS score
        FROM ratios GROUP BY ALL HAVING min(score) >= 10.83
    )
    SELECT *, n_docs / max(n_docs) OVER () AS weight FROM phrases
"""

# The words of each search are written out.
REVIEW_SEARCH_SQL = f"""
    {keyword_ctes(LINE_DOCS, ["file_name", "line_no"])},
    words(search, word) AS (
        VALUES ('battery died', 'battery'), ('battery died', 'died'), ('dog leash broke', 'dog'), ('dog leash broke', 'leash'),
               ('dog leash broke', 'broke'), ('gift for daughter', 'gift'), ('gift for daughter', 'for'),
               ('gift for daughter', 'daughter'), ('Cracked lens!', 'cracked'), ('Cracked lens!', 'lens')
    ),
    searches AS (
        SELECT DISTINCT search, coalesce(lemma, word) AS term FROM words LEFT JOIN lemma_lexicon ON form = word
        WHERE coalesce(lemma, word) NOT IN (SELECT word FROM stop_words)
    ),
    lengths AS (SELECT file_name, line_no, len(terms) AS length FROM terms),
    scored AS (
        SELECT search, file_name, line_no,
               sum(ln(1 + (a.n_docs - s.doc_count + 0.5) / (s.doc_count + 0.5))
                   * 2.2 * o.n / (o.n + 1.2 * (0.25 + 0.75 * length / a.mean_length))) AS score
        FROM searches JOIN occurrences o USING (term) JOIN stats s USING (term) JOIN lengths USING (file_name, line_no),
             (SELECT count(*) AS n_docs, avg(length) AS mean_length FROM lengths) a
        GROUP BY ALL
    ),
    ranked AS (
        SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, file_name, line_no)::INTEGER AS position,
               file_name, line_no, score
        FROM scored
    )
    SELECT * FROM ranked WHERE position <= 10
"""
