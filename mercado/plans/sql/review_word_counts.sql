-- Per review score, the twenty words in most reviews with their total uses.
WITH r AS (SELECT review_id, order_id, any_value(review_score) AS s, any_value(review_comment_message) AS m
           FROM order_reviews WHERE review_comment_message IS NOT NULL GROUP BY 1, 2),
w AS (SELECT s, review_id, order_id, unnest(regexp_extract_all(lower(nfc_normalize(m)), '\p{L}+')) AS word FROM r),
per_review AS (SELECT s, review_id, order_id, word, count(*) AS u FROM w GROUP BY ALL),
per_word AS (SELECT s, word, count(*) AS reviews, sum(u) AS uses FROM per_review GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY reviews DESC, uses DESC, word) AS rank FROM per_word)
SELECT s AS review_score, CAST(rank AS INTEGER) AS rank, word, CAST(reviews AS BIGINT) AS reviews,
       CAST(uses AS BIGINT) AS uses
FROM ranked WHERE rank <= 20 ORDER BY 1, 2
