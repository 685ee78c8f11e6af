"""The ingredient TF-IDF job in DuckDB SQL."""

INGREDIENT_TFIDF = r"""WITH cleaned AS (
    SELECT recipe_id,
           [coalesce(MAP {'eggs': 'egg', 'onions': 'onion', 'tomatoes': 'tomato', 'leaves': 'leaf',
                          'cups': 'cup'}[w], w)
            FOR w IN regexp_extract_all(lower(ingredients), '[\pL\pN_-]+')
            IF regexp_full_match(w, '[a-z-]+')
               AND w NOT IN ('a', 'and', 'of', 'or', 'the', 'to', 'chef', 'easy', 'make', 'recipe')] AS words
    FROM recipes),
counts AS (
    SELECT recipe_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df, (SELECT count(*) FROM recipes) AS n
    FROM (SELECT recipe_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
          FROM cleaned)
    GROUP BY 1, 2),
weights AS (SELECT recipe_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM counts WHERE 100 * df >= n)
SELECT recipe_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY recipe_id)) AS weight FROM weights"""
