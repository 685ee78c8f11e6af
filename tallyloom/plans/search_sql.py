"""The search jobs in DuckDB SQL."""


def _counts(table: str, keys: str) -> str:
    return rf"""(
        SELECT {keys}, term, count(*) AS tf
        FROM (SELECT {keys}, unnest(regexp_extract_all(lower(text), '[\pL\pN_]+')) AS term FROM {table})
        WHERE regexp_full_match(term, '[a-z]+') GROUP BY ALL)"""


_INDEX_CTE = f"""counts AS {_counts("documents", "doc_id")},
terms AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id,
           ln((SELECT count(*) FROM documents) / count(*)) AS idf
    FROM counts GROUP BY term)"""

SEARCH_INDEX_BUILD = f"""WITH {_INDEX_CTE}
SELECT doc_id, term, term_id, tf, tf * idf AS weight FROM counts JOIN terms USING (term)"""

SEARCH_DOCUMENTS = f"""WITH {_INDEX_CTE},
d AS (SELECT doc_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
      FROM counts JOIN terms USING (term) WHERE idf > 0),
q AS (SELECT item_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
      FROM {_counts("benchmark", "item_id")} JOIN terms USING (term) WHERE idf > 0),
scores AS (SELECT item_id, doc_id, sum(d.weight * q.weight) AS score FROM d JOIN q USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""

_RANKINGS_CTE = f"""counts AS (FROM {_counts("documents", "doc_id, lang")} WHERE lang IS NOT NULL),
vectors AS (
    SELECT doc_id, lang, term, unnest(['cosine', 'euclidean', 'l1', 'l2', 'tfidf']) AS scheme,
           unnest([tf, tf, tf / sum(tf) OVER document, tf / sqrt(sum(tf * tf) OVER document),
                   tf * ln((SELECT count(DISTINCT doc_id) FROM counts) / count(*) OVER (PARTITION BY term))]) AS x
    FROM counts WINDOW document AS (PARTITION BY doc_id)),
squares AS (SELECT doc_id, lang, scheme, sum(x * x) AS square FROM vectors GROUP BY ALL),
queries AS (SELECT min(doc_id) AS doc_id FROM counts GROUP BY lang),
products AS (
    SELECT q.doc_id AS query_id, d.doc_id, scheme, sum(q.x * d.x) AS product
    FROM (FROM vectors SEMI JOIN queries USING (doc_id)) q JOIN vectors d USING (scheme, term) GROUP BY ALL),
pairs AS (
    SELECT q.doc_id AS query_id, d.doc_id, scheme, (q.lang = d.lang)::INT AS relevant, q.square AS qq, d.square AS dd
    FROM (FROM squares SEMI JOIN queries USING (doc_id)) q JOIN squares d USING (scheme)),
distances AS (
    SELECT *, qq + dd - 2 * coalesce(product, 0) AS gap,
           CASE WHEN scheme IN ('cosine', 'tfidf') THEN 1 - coalesce(product / nullif(sqrt(qq * dd), 0), 0)
                WHEN gap > 1e-12 * qq THEN sqrt(gap) ELSE 0 END AS distance
    FROM pairs LEFT JOIN products USING (query_id, doc_id, scheme)),
rankings AS (
    SELECT query_id, scheme, doc_id, relevant, row_number() OVER so_far AS rank, avg(relevant) OVER so_far AS p,
           sum(relevant) OVER so_far / sum(relevant) OVER (PARTITION BY query_id, scheme) AS r
    FROM distances WINDOW so_far AS (PARTITION BY query_id, scheme ORDER BY round(distance, 9), doc_id))"""

RETRIEVAL_PR_CURVE = f"""WITH {_RANKINGS_CTE}
SELECT query_id, rank, doc_id, p AS precision, r AS recall FROM rankings WHERE scheme = 'tfidf'
UNION ALL SELECT doc_id, 0, NULL, 1, 0 FROM queries"""

RETRIEVAL_SCHEME_SCORES = f"""WITH {_RANKINGS_CTE},
strips AS (
    SELECT *, (r - lag(r, 1, 0) OVER ranks) * (p + lag(p, 1, 1) OVER ranks) / 2 AS area
    FROM rankings WINDOW ranks AS (PARTITION BY query_id, scheme ORDER BY rank))
SELECT query_id, scheme,
       count(*) FILTER (rank <= 50 AND relevant = 1) AS tp, count(*) FILTER (rank <= 50 AND relevant = 0) AS fp,
       count(*) FILTER (rank > 50 AND relevant = 1) AS fn, count(*) FILTER (rank > 50 AND relevant = 0) AS tn,
       tp / (tp + fp) AS precision, tp / (tp + fn) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1, sum(area) AS auc_pr
FROM strips GROUP BY 1, 2"""
