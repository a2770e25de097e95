-- Every line with all sellers of its product; the nearest to the buyer stays.
WITH centres AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM zip_locations GROUP BY 1
), sold AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id FROM order_lines
), places AS (
  SELECT seller_id, lat, lng FROM merchants JOIN centres ON zip = seller_zip_code_prefix
), offers AS (
  SELECT DISTINCT product_id, seller_id, lat, lng FROM sold JOIN places USING (seller_id)
), bought AS (
  SELECT s.*, c.lat, c.lng FROM sold s
  JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) USING (order_id)
  JOIN buyers USING (customer_id) JOIN centres c ON c.zip = customer_zip_code_prefix
), distances AS (
  SELECT b.order_id, b.order_item_id, b.product_id, b.seller_id, o.seller_id AS other,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((o.lat - b.lat) / 2), 2)
             + cos(o.lat) * cos(b.lat) * pow(sin((o.lng - b.lng) / 2), 2)))) AS km
  FROM bought b JOIN offers o USING (product_id)
)
SELECT order_id, order_item_id, product_id, seller_id, min(km) FILTER (other = seller_id) AS km,
       arg_min(other, (km, other)) AS nearest_seller_id, min(km) AS nearest_km
FROM distances GROUP BY ALL HAVING count(*) FILTER (other = seller_id) > 0
