WITH cells AS (
    SELECT src_order,
        unnest(['pack_raw', 'price_raw']) AS field,
        unnest([r.pack_raw, r.price_raw]) AS raw,
        unnest([pack_qty, price]) AS reading
    FROM feed_rows r JOIN feed_cells USING (src_order)
)
SELECT field,
    regexp_replace(lower(trim(regexp_replace(coalesce(raw, ''), '[\pZ\t-\r\x{85}]+', ' ', 'g'))), '[0-9]+', '9', 'g')
        AS shape,
    count(*) AS n_rows,
    count(*) - count(reading) AS n_unread,
    first(raw ORDER BY src_order) AS example
FROM cells
GROUP BY 1, 2
