WITH uses AS (SELECT DISTINCT name, spelling, status, category FROM feed_cells),
winners AS (
    SELECT u.spelling, m.category AS suggested_category, count(DISTINCT name) AS votes
    FROM uses u JOIN uses m USING (name)
    WHERE u.status = 'unknown' AND m.status = 'mapped'
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY u.spelling ORDER BY votes DESC, m.category) = 1
)
SELECT spelling, count(*) AS n_rows, count(DISTINCT name) AS n_names, suggested_category, coalesce(votes, 0) AS n_votes
FROM feed_cells LEFT JOIN winners USING (spelling)
WHERE status = 'unknown'
GROUP BY ALL
