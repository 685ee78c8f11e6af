"""DuckDB SQL equivalents of the catalog and review jobs."""

from tallyloom.plans.sql_fragments import parse_decimal_sql

RECIPES_CLEAN = f"""
SELECT split_part(url, '/', 5) AS page_key, recipe_id, title AS name,
       coalesce(r.prep_minutes, r.cook_minutes, r.ready_minutes) AS prep_minutes,
       coalesce(r.cook_minutes, r.ready_minutes, r.prep_minutes) AS cook_minutes,
       coalesce(r.ready_minutes, r.cook_minutes, r.prep_minutes) AS ready_minutes,
       servings, {parse_decimal_sql("sodium_mg")} AS sodium_mg
FROM recipes r WHERE page_key <> '' QUALIFY recipe_id = min(recipe_id) OVER (PARTITION BY page_key)"""

ACTIVE_USER_RATINGS = """
SELECT recipe_id, user_id, rating FROM reviews SEMI JOIN recipes USING (recipe_id)
WHERE user_id IS NOT NULL AND rating BETWEEN 1 AND 5 QUALIFY count(*) OVER (PARTITION BY user_id) > 100"""


def _null_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows,
           count(*) OVER ()::INT AS n_columns, n_nulls
    FROM (SELECT count(CASE WHEN COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = 'nan')
                            THEN 1 END) FROM {table})
    UNPIVOT (n_nulls FOR column_name IN (COLUMNS(*)))"""


CATALOG_NULL_PROFILE = (
    f"{_null_profile_sql('recipes')} UNION ALL {_null_profile_sql('reviews')}"
)

REVIEW_VALUE_SHARES = r"""WITH seen AS (
    SELECT 'rating' AS attribute, rating AS value FROM reviews WHERE rating IS NOT NULL
    UNION ALL
    SELECT 'publication_year', TRY_CAST(publication_year AS INT) FROM reviews JOIN recipes USING (recipe_id)
    WHERE regexp_full_match(publication_year, '\d{4}') AND publication_year BETWEEN '1970' AND '2022')
SELECT attribute, value, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS percent
FROM seen GROUP BY 1, 2"""

RATING_LEADERBOARDS = """WITH known AS (
    SELECT *, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars FROM reviews JOIN recipes USING (recipe_id)),
scores(board, label, score, tie_break) AS (
    SELECT 'title_texts', title, count(review_text)::DOUBLE, NULL FROM known GROUP BY 2
    UNION ALL SELECT 'publisher_texts', publisher, count(review_text), NULL FROM known GROUP BY 2
    UNION ALL SELECT 'title_rating', title, avg(stars), NULL FROM known GROUP BY 2
    UNION ALL SELECT 'publisher_rating', publisher, avg(stars), NULL FROM known GROUP BY 2
    UNION ALL SELECT 'recipe_ratings', recipe_id::VARCHAR, count(stars), [-sum(stars), recipe_id]
              FROM known GROUP BY recipe_id)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, tie_break, label)::INT AS rank, label, score
FROM scores WHERE label IS NOT NULL AND score > 0 QUALIFY rank <= 10"""

RECIPE_SODIUM_RANKINGS = f"""WITH salted AS (SELECT *, {parse_decimal_sql("sodium_mg")} AS sodium FROM recipes),
entries AS (
    SELECT 'highest' AS board, recipe_id, title, sodium AS value, -1 AS direction FROM salted
    UNION ALL SELECT 'highest_per_serving', recipe_id, title, sodium / servings, -1 FROM salted WHERE servings > 0
    UNION ALL SELECT 'lowest_per_serving', recipe_id, title, sodium / servings, 1 FROM salted WHERE servings > 0)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY direction * round(value, 9), recipe_id)::INT AS rank,
       recipe_id, title, value
FROM entries WHERE value IS NOT NULL QUALIFY rank <= 10"""

REVIEW_TOP_TERMS = r"""WITH words AS (
    SELECT CASE WHEN rating <= 2 THEN 'low' ELSE 'high' END AS band,
           unnest(regexp_extract_all(lower(review_text), '\pL{2,}')) AS term
    FROM reviews WHERE rating BETWEEN 1 AND 5)
SELECT band, row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, term)::INT AS rank, term, count(*) AS n
FROM words
WHERE term NOT IN ('the', 'and', 'it', 'this', 'was', 'to', 'of', 'for', 'with', 'my', 'but', 'recipe', 'really',
                   'much')
GROUP BY band, term QUALIFY rank <= 100"""

REVIEW_SENTIMENT = r"""WITH valued AS (
    SELECT review_id, coalesce(regexp_extract_all(lower(review_text), '\pL+'), []) AS words,
           list_transform(words, lambda word, i:
               coalesce(MAP {'great': 3, 'love': 3, 'perfect': 3, 'good': 2, 'tasty': 2, 'fine': 1, 'bland': -1,
                             'dry': -1, 'bad': -2, 'soggy': -2, 'awful': -3}[word], 0)
               * CASE WHEN words[i - 1] IN ('not', 'never') THEN -0.74 ELSE 1 END::DOUBLE) AS scores
    FROM reviews),
tallies AS (
    SELECT review_id, coalesce(list_sum([1 - v FOR v IN scores IF v < 0]), 0) AS n,
           len([v FOR v IN scores IF v = 0]) AS u, coalesce(list_sum([1 + v FOR v IN scores IF v > 0]), 0) AS p,
           round(coalesce(list_sum(scores), 0), 2) AS s, greatest(n + u + p, 1) AS total
    FROM valued)
SELECT review_id, n / total AS neg, u / total AS neu, p / total AS pos, s / sqrt(s * s + 15) AS compound FROM tallies"""
