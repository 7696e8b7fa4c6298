-- The TF-IDF cosine of every query and product that share a term.
WITH asked AS (
    SELECT query_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY query_id)) AS query_weight
    FROM query_terms JOIN tfidf_vocabulary USING (term)
)
SELECT query_id, sku, sum(query_weight * weight) AS cosine FROM asked JOIN tfidf_weights USING (term) GROUP BY ALL
