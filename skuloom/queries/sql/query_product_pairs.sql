-- By brute force: how every query's text and filters relate to every product.
SELECT query_id, top_k, sku, row_no,
    lower(sku) = text AS is_exact,
    wanted_manufacturer IS NULL OR wanted_manufacturer IS NOT DISTINCT FROM lower(manufacturer) AS by_manufacturer,
    wanted_category IS NULL OR wanted_category IS NOT DISTINCT FROM lower(category) AS by_category,
    by_manufacturer AND by_category AS passes_filters
FROM prepared_queries, catalog_products
