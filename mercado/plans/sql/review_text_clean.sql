-- One row per review and order with NFC text, white space runs made one space, and text-free values as NULL.
WITH r AS (SELECT review_id, order_id, any_value(review_score) AS review_score,
                  any_value(review_comment_title) AS t, any_value(review_comment_message) AS m
           FROM order_reviews GROUP BY 1, 2),
c AS (SELECT review_id, order_id, review_score,
             trim(regexp_replace(nfc_normalize(t), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS t2,
             trim(regexp_replace(nfc_normalize(m), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS m2 FROM r),
v AS (SELECT review_id, order_id, review_score,
             CASE WHEN regexp_matches(t2, '[\p{L}\p{N}]') THEN t2 END AS title,
             CASE WHEN regexp_matches(m2, '[\p{L}\p{N}]') THEN m2 END AS message FROM c)
SELECT review_id, order_id, review_score, title, message, CAST(length(message) AS INTEGER) AS message_chars,
       CASE WHEN message IS NOT NULL THEN
         length(regexp_replace(message, '[^\p{L}]', '', 'g')) >= 3 AND NOT regexp_matches(message, '\p{Ll}') END
         AS shouting
FROM v ORDER BY 1, 2
