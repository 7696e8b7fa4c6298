SELECT query_id, sku, name, manufacturer, category, price, passes_filters
FROM query_product_pairs JOIN catalog_products USING (sku)
WHERE is_exact
