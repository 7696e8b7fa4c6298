WITH counts AS (
    SELECT sku, term, sum(tf) AS tf,
        sum(sum(tf)) OVER (PARTITION BY sku) AS length,
        count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(*) FROM catalog_products) AS n,
        sum(sum(tf)) OVER () AS all_lengths
    FROM postings_build
    GROUP BY sku, term
),
asked AS (
    SELECT query_id, unnest(words) AS term, len(words) AS n_words
    FROM (
        SELECT query_id, list_distinct(regexp_extract_all(strip_accents(lower(query)), '[\pL\pN]+')) AS words
        FROM search_queries
    )
),
scored AS (
    SELECT query_id, sku,
        round(sum(
            ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (all_lengths / n)))
        ), 4) AS score
    FROM asked JOIN counts USING (term)
    GROUP BY query_id, sku, n_words
    HAVING count(*) = n_words
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no)::INT AS rank, sku, score
FROM scored JOIN query_product_pairs USING (query_id, sku)
WHERE passes_filters
QUALIFY rank <= top_k
