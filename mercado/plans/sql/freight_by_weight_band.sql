-- Mean freight per product weight band.
WITH j AS (SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
                       WHEN p.product_weight_g < 500 THEN '0-499'
                       WHEN p.product_weight_g < 2000 THEN '500-1999'
                       WHEN p.product_weight_g < 10000 THEN '2000-9999' ELSE '10000+' END AS weight_band,
                  l.freight_value AS f
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN catalog_products p ON l.product_id = p.product_id
           WHERE l.freight_value IS NOT NULL),
per AS (SELECT weight_band, count(*) AS n, CAST(sum(f) * 100 AS HUGEINT) AS c FROM j GROUP BY 1)
SELECT weight_band, CAST(n AS BIGINT) AS lines,
       sign(c) * ((200 * abs(c) + 100 * n) // (200 * n)) / 100::DOUBLE AS avg_freight
FROM per ORDER BY weight_band
