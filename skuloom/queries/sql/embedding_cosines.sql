-- By brute force: the cosine of every query and product that both have a usable vector.
WITH usable AS (
    SELECT query_id, sku, embedding::DOUBLE[] AS vector
    FROM (SELECT query_id, embedding FROM search_queries UNION ALL BY NAME SELECT * FROM product_vectors)
    WHERE len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
asking AS MATERIALIZED (SELECT query_id, vector FROM usable WHERE query_id IS NOT NULL),
offered AS MATERIALIZED (SELECT sku, vector FROM usable WHERE sku IS NOT NULL)
SELECT query_id, sku, list_cosine_similarity(asking.vector, offered.vector) AS cosine FROM asking, offered
