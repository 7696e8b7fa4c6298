-- How often each word and word pair occurs in each query.
WITH terms AS (
    SELECT query_id,
        unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
    FROM prepared_queries
)
SELECT query_id, term, count(*) AS tf FROM terms GROUP BY ALL
