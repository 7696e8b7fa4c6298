SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf,
    ln((1 + (SELECT count(*) FROM catalog_products)) / (1 + count(*))) + 1 AS idf
FROM ngram_terms
GROUP BY term
