SELECT query_id,
    count(*) FILTER (by_manufacturer) AS n_by_manufacturer,
    count(*) FILTER (by_category) AS n_by_category,
    count(*) FILTER (passes_filters) AS n_products,
    arg_min(sku, row_no) FILTER (passes_filters) AS first_sku
FROM search_queries LEFT JOIN query_product_pairs USING (query_id)
GROUP BY query_id
