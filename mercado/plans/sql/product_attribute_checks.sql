-- Per product: volume, weight class and the sorted list of attribute problems.
SELECT product_id, product_category_name,
       product_length_cm * product_height_cm * product_width_cm AS volume_cm3,
       CASE WHEN product_weight_g IS NULL THEN 'unknown' WHEN product_weight_g = 0 THEN 'zero'
            WHEN product_weight_g < 500 THEN 'light' WHEN product_weight_g < 5000 THEN 'medium'
            WHEN product_weight_g < 20000 THEN 'heavy' ELSE 'bulky' END AS size_class,
       list_sort(list_filter([
         CASE WHEN product_category_name IS NULL OR trim(product_category_name) = '' THEN 'no_category' END,
         CASE WHEN product_name_length IS NULL OR product_description_length IS NULL THEN 'no_text_stats' END,
         CASE WHEN product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL
              THEN 'no_dimensions' END,
         CASE WHEN product_weight_g = 0 THEN 'zero_weight' END,
         CASE WHEN coalesce(product_photos_qty, 0) = 0 THEN 'no_photos' END], lambda x: x IS NOT NULL)) AS issues
FROM catalog_products ORDER BY product_id
