-- The queries with their text as it is compared, empty filters as null, and the default top_k.
SELECT query_id,
    lower(regexp_replace(coalesce(query, ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS text,
    regexp_extract_all(lower(query), '[\pL\pN_]+(?:-+[\pL\pN_]+)*') AS words,
    lower(nullif(manufacturer, '')) AS wanted_manufacturer,
    lower(nullif(category, '')) AS wanted_category,
    coalesce(top_k, 10) AS top_k
FROM search_queries
