SELECT * FROM top_k QUALIFY score > 0 OR max(score) OVER (PARTITION BY query_id) = 0
