WITH scored AS (
    SELECT query_id, sku, row_no, top_k AS wanted, if(is_exact, 1, round(0.85 * greatest(cosine, 0), 4)) AS score
    FROM query_product_pairs LEFT JOIN embedding_cosines USING (query_id, sku)
    WHERE passes_filters
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no)::INT AS rank, sku, score
FROM scored
QUALIFY rank <= wanted
