WITH texts AS (
    SELECT sku,
        unnest(['sku', 'name', 'description', 'attributes']) AS field,
        regexp_extract_all(strip_accents(lower(unnest([sku, name, description, attributes]))), '[\pL\pN]+') AS words
    FROM catalog_products
),
tokens AS (SELECT sku, field, unnest(words) AS term, unnest(range(len(words)))::INT AS place FROM texts)
SELECT term, sku, field, count(*)::INT AS tf, list(place ORDER BY place) AS positions
FROM tokens
GROUP BY ALL
