"""The recommendation jobs that have an exact, deterministic result, in DuckDB SQL."""

from tallyloom.plans.catalog_sql import ACTIVE_USER_RATINGS

FREQUENT_ITEMSETS = """WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, translate(lower(title), ':()', '') AS item
    FROM reviews JOIN recipes USING (recipe_id) WHERE user_id IS NOT NULL AND title IS NOT NULL),
holders(user_id, items, n_baskets, total) AS (
    SELECT user_id, []::VARCHAR[], 0::BIGINT, count(*) OVER () FROM bought GROUP BY user_id
    UNION ALL
    SELECT user_id, list_append(items, item), count(*) OVER (PARTITION BY items, item) AS n, total
    FROM holders JOIN bought USING (user_id) WHERE len(items) = 0 OR item > items[-1] QUALIFY 100 * n >= total)
SELECT DISTINCT items, n_baskets, n_baskets / total AS support FROM holders WHERE len(items) >= 2"""

SIMILAR_ITEMSETS = rf"""WITH counts AS (
    SELECT items, word, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY items)) AS weight
    FROM (SELECT items, unnest(regexp_extract_all(array_to_string(items, ' '), '[\pL\pN_]{{2,}}')) AS word
          FROM ({FREQUENT_ITEMSETS}))
    GROUP BY 1, 2),
pairs AS (
    SELECT a.items, b.items AS similar_items, sum(a.weight * b.weight) AS similarity
    FROM counts a JOIN counts b ON a.word = b.word AND a.items <> b.items GROUP BY 1, 2)
SELECT items, row_number() OVER (PARTITION BY items ORDER BY round(similarity, 9) DESC, similar_items)::INT AS rank,
       similar_items, similarity
FROM pairs QUALIFY rank <= 5"""

RECIPE_NEIGHBORS = f"""WITH vectors AS (
    SELECT recipe_id, category, user_id,
           avg(rating) / sqrt(sum(avg(rating) ** 2) OVER (PARTITION BY recipe_id)) AS weight
    FROM ({ACTIVE_USER_RATINGS}) JOIN recipes USING (recipe_id) GROUP BY 1, 2, 3),
pairs AS (
    SELECT a.recipe_id, b.recipe_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
    FROM vectors a JOIN vectors b USING (category, user_id) WHERE a.recipe_id <> b.recipe_id GROUP BY 1, 2)
SELECT recipe_id,
       row_number() OVER (PARTITION BY recipe_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT AS rank,
       neighbor_id, similarity
FROM pairs QUALIFY rank <= 3"""
