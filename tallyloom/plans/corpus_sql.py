"""DuckDB SQL equivalents of the character corpus jobs, using one row per character."""

_CHARACTERS_CTE = """listed AS (
    SELECT doc_id, unnest(characters) AS letter, generate_subscripts(characters, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text || chr(10), '(?s).') AS characters FROM documents)),
numbered AS (
    SELECT unicode(letter) AS code, row_number() OVER (ORDER BY doc_id, place) - 1 AS place,
           count(*) OVER () * 9 // 10 AS border
    FROM listed),
corpus AS (
    SELECT code, if(place < border, 'train', 'val') AS split, if(place < border, place, place - border) AS place
    FROM numbered),
pairs AS (
    SELECT split, place, code AS prev_code, lead(code) OVER (PARTITION BY split ORDER BY place) AS next_code
    FROM corpus QUALIFY next_code IS NOT NULL),
alphabet AS (SELECT code, (row_number() OVER (ORDER BY code) - 1)::INT AS id FROM corpus GROUP BY code)"""

CHAR_CONTEXT_WINDOWS = f"""WITH {_CHARACTERS_CTE}
SELECT split, place // 256 AS window_no, list(a.id ORDER BY place) AS inputs, list(b.id ORDER BY place) AS targets
FROM pairs JOIN alphabet a ON a.code = prev_code JOIN alphabet b ON b.code = next_code
GROUP BY 1, 2 HAVING count(*) = 256"""

CHAR_BIGRAM_MODEL = f"""WITH {_CHARACTERS_CTE},
model AS (
    SELECT prev_code, next_code, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
           (n_train + 1) / ((SELECT count(*) FROM alphabet) + sum(n_train) OVER (PARTITION BY prev_code)) AS probability
    FROM pairs GROUP BY 1, 2)
SELECT *, sum(-ln(probability) * n_train) OVER () / nullif(sum(n_train) OVER (), 0) AS train_loss,
       sum(-ln(probability) * n_val) OVER () / nullif(sum(n_val) OVER (), 0) AS val_loss
FROM model"""
