WITH scored AS (
    SELECT query_id, sku, row_no, top_k,
        if(is_exact, 1, round(0.85 * greatest(cosine, 0), 4)) AS score,
        CASE WHEN is_exact THEN 'exact_sku' WHEN cosine > 0.05 THEN 'semantic' ELSE 'weak' END AS reason_code
    FROM query_product_pairs LEFT JOIN field_weighted_cosines USING (query_id, sku)
    WHERE passes_filters
)
SELECT query_id, row_number() OVER best_first::INT AS rank, sku, score, reason_code
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, row_no)
QUALIFY rank <= top_k AND (score > 0 OR first_value(score) OVER best_first = 0)
