SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY row_no)::INT AS rank, sku
FROM query_product_pairs
WHERE passes_filters
QUALIFY rank <= query_product_pairs.top_k
