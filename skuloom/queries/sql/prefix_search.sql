WITH asked AS (
    SELECT query_id, unnest(words) AS prefix, len(words) AS n_words
    FROM (
        SELECT query_id, list_distinct(regexp_extract_all(strip_accents(lower(query)), '[\pL\pN]+')) AS words
        FROM search_queries
    )
),
lengths AS (
    SELECT sku, sum(tf) AS length, sum(sum(tf)) OVER () AS all_lengths, (SELECT count(*) FROM catalog_products) AS n
    FROM postings_build
    GROUP BY sku
),
counts AS (
    SELECT sku, prefix, sum(tf) AS tf, count(*) OVER (PARTITION BY prefix) AS df
    FROM postings_build JOIN (SELECT DISTINCT prefix FROM asked) ON starts_with(term, prefix)
    GROUP BY sku, prefix
),
scored AS (
    SELECT query_id, sku,
        round(sum(
            ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (all_lengths / n)))
        ), 4) AS score
    FROM asked JOIN counts USING (prefix) JOIN lengths USING (sku)
    GROUP BY query_id, sku, n_words
    HAVING count(*) = n_words
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no)::INT AS rank, sku, score
FROM scored JOIN query_product_pairs USING (query_id, sku)
WHERE passes_filters
QUALIFY rank <= top_k
