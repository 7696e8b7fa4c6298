SELECT event, src_order, sku, other_sku, field, kept_value, other_value, n
FROM (
    SELECT * FROM merge_decisions
    UNION ALL BY NAME
    SELECT 'suffix_duplicate' AS event, src_order, sku, base_sku AS other_sku FROM suffix_twins
    UNION ALL BY NAME
    SELECT 'row_rejected' AS event, src_order FROM feed_cells WHERE sku IS NULL
    UNION ALL BY NAME
    SELECT 'product_rejected' AS event, src_order, sku FROM suffix_dedup ANTI JOIN typed_catalog USING (sku)
    UNION ALL BY NAME
    SELECT 'categories_imputed' AS event, count(*) AS n FROM category_impute WHERE category_imputed HAVING n > 0
)
