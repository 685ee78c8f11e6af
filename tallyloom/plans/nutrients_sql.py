"""The nutrient jobs that have a closed-form solution, in DuckDB SQL."""

from tallyloom.plans.sql_fragments import histogram_sql

_NUTRIENT_COLUMNS = "calories, carbohydrates_g, sugars_g, fat_g, protein_g, fiber_g"
_VALUES_CTE = f"""measured AS (
    SELECT recipe_id, category, feature, value FROM recipes UNPIVOT (value FOR feature IN ({_NUTRIENT_COLUMNS}))
    WHERE isfinite(value))"""
_CELLS_CTE = f"""cells AS (
    SELECT recipe_id, category, unnest(range(6)) AS position, unnest([{_NUTRIENT_COLUMNS}]) AS x
    FROM recipes WHERE len([x FOR x IN [{_NUTRIENT_COLUMNS}] IF isfinite(x)]) = 6)"""

NUTRIENT_HISTOGRAMS = histogram_sql(
    f"WITH {_VALUES_CTE} FROM measured WHERE category IS NOT NULL",
    "category, feature",
    "value",
    30,
)

NUTRIENT_DISTRIBUTION_FIT = f"""WITH {_VALUES_CTE}
SELECT category, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
       CASE WHEN mean > 0 AND min(value) < max(value) THEN mean ** 2 / var_pop(value) END AS gamma_shape,
       CASE WHEN mean > 0 AND min(value) < max(value) THEN var_pop(value) / mean END AS gamma_scale,
       ceil(1.96 ** 2 * var_samp(value) / 0.1 ** 2)::BIGINT AS sample_size
FROM measured WHERE category IS NOT NULL GROUP BY 1, 2 HAVING n >= 2"""

NUTRIENT_KERNEL_DENSITY = f"""WITH {_VALUES_CTE},
grid AS (
    SELECT category, feature, min(value) AS low, max(value) AS high, stddev_samp(value) * count(*) ** -0.2 AS h,
           unnest(range(200))::INT AS point_no
    FROM measured GROUP BY 1, 2 HAVING low < high),
curves AS (
    SELECT category, feature, point_no, low + point_no * (high - low) / 199 AS x,
           avg(exp(-(((low + point_no * (high - low) / 199 - value) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN measured USING (category, feature) GROUP BY ALL)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves"""

RECIPE_FEATURE_MATRIX = f"""WITH {_CELLS_CTE},
fits AS (
    SELECT position, avg(x) AS mean, min(x) AS low, median(x) AS middle,
           [if(s = 0, 1, s) FOR s IN
               [stddev_pop(x), max(x) - min(x), quantile_cont(x, 0.75) - quantile_cont(x, 0.25)]] AS spreads,
           (SELECT coalesce(list(DISTINCT category ORDER BY category), [])
            FROM cells WHERE category <> 'main') AS levels
    FROM cells GROUP BY position)
SELECT recipe_id, list((x - mean) / spreads[1] ORDER BY position) AS standard,
       list((x - low) / spreads[2] ORDER BY position) AS minmax,
       list((x - middle) / spreads[3] ORDER BY position) AS robust,
       any_value([(name IS NOT DISTINCT FROM category)::INT FOR name IN levels]) AS one_hot
FROM cells JOIN fits USING (position) GROUP BY recipe_id"""

CATEGORY_KNN_REPORT = f"""WITH {_CELLS_CTE},
points AS (
    SELECT recipe_id, category, list(x ORDER BY position) AS v
    FROM (SELECT * REPLACE (coalesce((x - min(x) OVER f) / nullif(max(x) OVER f - min(x) OVER f, 0), 0) AS x)
          FROM cells WHERE category IS NOT NULL WINDOW f AS (PARTITION BY position))
    GROUP BY ALL),
nearest AS (
    SELECT a.recipe_id, a.category, b.category AS vote,
           row_number() OVER (PARTITION BY a.recipe_id
                              ORDER BY round(list_distance(a.v, b.v) ** 2, 12), b.recipe_id) AS rank
    FROM points a JOIN points b ON a.recipe_id <> b.recipe_id QUALIFY rank <= 5),
votes AS (
    SELECT k, category, vote FROM nearest JOIN (VALUES (1), (3), (5)) ks(k) ON rank <= k
    GROUP BY k, recipe_id, category, vote
    QUALIFY row_number() OVER (PARTITION BY k, recipe_id ORDER BY count(*) DESC, vote) = 1),
tallies AS (
    SELECT k, category, count(*) AS support, count(*) FILTER (vote = category) AS hits,
           (SELECT count(*) FROM votes o WHERE o.k = v.k AND o.vote = v.category) AS claimed
    FROM votes v GROUP BY k, category)
SELECT k, category, support, hits / greatest(claimed, 1) AS precision, hits / support AS recall,
       2 * hits / (support + claimed) AS f1, sum(hits) OVER w / sum(support) OVER w AS accuracy,
       sum(support ** 2) OVER w / (sum(support) OVER w) ** 2 AS chance, accuracy > 1.25 * chance AS beats_chance
FROM tallies WINDOW w AS (PARTITION BY k)"""

NUTRIENT_FITTED_DENSITIES = f"""WITH {_VALUES_CTE},
grid AS (
    SELECT category, feature, min(value) AS low, max(value) AS high, avg(value) AS mean, var_pop(value) AS variance,
           unnest(range(100))::INT AS point_no
    FROM measured WHERE category IS NOT NULL GROUP BY 1, 2 HAVING low < high),
curves AS (
    SELECT *, low + point_no * (high - low) / 99 AS x, mean ** 2 / variance AS shape, mean / variance AS rate,
           exp(-((x - mean) ** 2) / (2 * variance)) / sqrt(2 * pi() * variance) AS normal,
           CASE WHEN mean > 0 AND x > 0 THEN exp(shape * ln(x * rate) - x * rate - lgamma(shape)) / x END AS skewed
    FROM grid)
SELECT category, feature, point_no, x, if(normal < 1e-12, 0, normal) AS normal_density,
       if(skewed < 1e-12, 0, skewed) AS gamma_density
FROM curves"""
