WITH judged AS (
    SELECT r.src_order, r.delivery_id,
        unnest([
            CASE WHEN c.sku IS NULL THEN 'missing_sku' END,
            CASE WHEN c.name IS NULL THEN 'missing_name' END,
            CASE WHEN c.manufacturer IS NULL THEN 'missing_manufacturer' END,
            CASE WHEN status = 'unknown' THEN 'unknown_category' END,
            CASE WHEN notation = 'other' THEN 'unreadable_package' END,
            CASE
                WHEN regexp_full_match(coalesce(r.price_raw, ''), '[\pZ\t-\r\x{85}]*') THEN 'missing_price'
                WHEN price IS NULL THEN 'unreadable_price'
                WHEN length(split_part(price_text, '.', 2)) > 2
                    OR regexp_replace(r.price_raw, '[^0-9]', '', 'g') != replace(price_text, '.', '')
                    THEN 'suspect_price'
            END
        ]) AS problem,
        unnest([r.sku, r.name, r.manufacturer, r.category_raw, r.pack_raw, r.price_raw]) AS raw_value
    FROM feed_rows r JOIN feed_cells c USING (src_order)
)
SELECT * FROM judged WHERE problem IS NOT NULL
