WITH asked AS (
    SELECT query_id, regexp_extract_all(strip_accents(lower(query)), '[\pL\pN]+') AS phrase FROM search_queries
),
phrase_words AS (
    SELECT phrase, unnest(phrase) AS term, unnest(range(len(phrase))) AS word_no
    FROM (SELECT DISTINCT phrase FROM asked)
),
occurrences AS (
    SELECT phrase, sku
    FROM phrase_words JOIN (SELECT term, sku, field, unnest(positions) AS place FROM postings_build) USING (term)
    GROUP BY phrase, sku, field, place - word_no
    HAVING count(*) = len(phrase)
),
counts AS (
    SELECT phrase, sku, count(*) AS tf, count(*) OVER (PARTITION BY phrase) AS df FROM occurrences GROUP BY phrase, sku
),
lengths AS (
    SELECT sku, sum(tf) AS length, (SELECT count(*) FROM catalog_products) AS n, sum(sum(tf)) OVER () AS all_lengths
    FROM postings_build
    GROUP BY sku
),
scored AS (
    SELECT query_id, sku,
        round(
            ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (all_lengths / n))), 4
        ) AS score
    FROM asked JOIN counts USING (phrase) JOIN lengths USING (sku)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no)::INT AS rank, sku, score
FROM scored JOIN query_product_pairs USING (query_id, sku)
WHERE passes_filters
QUALIFY rank <= top_k
