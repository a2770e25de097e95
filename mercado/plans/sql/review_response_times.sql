-- Answer times per review score, each review id at its earliest answer.
WITH first AS (SELECT review_id, arg_min(review_score, review_answer_timestamp) AS s,
                      min(review_answer_timestamp) AS a, arg_min(review_creation_date, review_answer_timestamp) AS c
               FROM order_reviews GROUP BY 1),
h AS (SELECT s, (epoch(a) - epoch(c)) / 3600 AS hours, CAST(trunc((epoch(a) - epoch(c)) / 86400) AS BIGINT) AS days FROM first)
SELECT s AS review_score, CAST(count(*) AS BIGINT) AS reviews, avg(hours) AS answer_hours_mean,
       median(hours) AS answer_hours_median, avg(CASE WHEN hours < 24 THEN 1 ELSE 0 END) AS within_day_share,
       max(days) AS max_days
FROM h GROUP BY 1 ORDER BY 1
