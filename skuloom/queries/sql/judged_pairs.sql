-- The queries and products with a valid judgment, and the mean of their grades.
SELECT query_id, sku, row_no, lower(sku) = text AS is_exact, avg(grade) AS gain
FROM relevance_labels JOIN prepared_queries USING (query_id) JOIN catalog_products USING (sku)
WHERE grade BETWEEN 0 AND 3
GROUP BY ALL
