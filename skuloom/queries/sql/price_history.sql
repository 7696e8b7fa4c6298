WITH quotes AS (
    SELECT sku, price, src_order, coalesce(exported_at, received_at) AS quoted_at,
        price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku ORDER BY quoted_at, src_order) AS changed
    FROM feed_cells
    WHERE sku IS NOT NULL AND price IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY sku ORDER BY quoted_at, src_order) AS version FROM quotes
)
SELECT sku, version, price,
    min(quoted_at) AS valid_from,
    lead(min(quoted_at)) OVER (PARTITION BY sku ORDER BY version) AS valid_to,
    count(*) AS n_rows
FROM numbered
GROUP BY sku, version, price
