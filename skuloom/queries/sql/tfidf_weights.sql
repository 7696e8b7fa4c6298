SELECT sku, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY sku)) AS weight
FROM ngram_terms JOIN tfidf_vocabulary USING (term)
