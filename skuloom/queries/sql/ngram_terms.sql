WITH texts AS (
    SELECT sku, regexp_extract_all(lower(search_text), '[\pL\pN_]+(?:-+[\pL\pN_]+)*') AS words FROM catalog_products
),
terms AS (
    SELECT sku, unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
    FROM texts
)
SELECT sku, term, len(string_split(term, ' '))::INT AS n_words, count(*)::INT AS tf
FROM terms
GROUP BY ALL
