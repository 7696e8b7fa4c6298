WITH typed AS (
    SELECT query_id, regexp_extract_all(strip_accents(lower(query)), '[\pL\pN]+')[-1] AS prefix FROM search_queries
),
words AS (SELECT term AS word, count(DISTINCT sku) AS n_products FROM postings_build GROUP BY term)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY n_products DESC, word)::INT AS rank,
    prefix, word, n_products
FROM typed JOIN words ON starts_with(word, prefix)
QUALIFY rank <= 5
