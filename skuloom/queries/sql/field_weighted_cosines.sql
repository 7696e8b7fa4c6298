-- The cosine over weighted fields of every query and product that share a term.
WITH texts AS (
    SELECT sku,
        unnest([name, manufacturer, category, description, attributes]) AS text,
        unnest([3, 1, 1, 1, 0.5])::DOUBLE AS weight
    FROM catalog_products
),
terms AS (
    SELECT sku, weight,
        unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN_]+(?:-+[\pL\pN_]+)*') AS words FROM texts)
),
counts AS (SELECT sku, term, sum(weight) AS tf FROM terms GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM catalog_products)) / (1 + count(*))) + 1 AS idf FROM counts GROUP BY term
),
held AS (
    SELECT sku, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY sku)) AS weight
    FROM counts JOIN vocabulary USING (term)
),
asked AS (
    SELECT query_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY query_id)) AS query_weight
    FROM query_terms JOIN vocabulary USING (term)
)
SELECT query_id, sku, sum(query_weight * weight) AS cosine FROM asked JOIN held USING (term) GROUP BY ALL
