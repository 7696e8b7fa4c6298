-- Every feed row with its raw cells (empty as null) beside what the cleaning rules make of them.
WITH stripped AS (
    SELECT src_order, delivery_id, exported_at, received_at,
        nullif(name, '') AS name_raw,
        nullif(manufacturer, '') AS manufacturer_raw,
        nullif(category_raw, '') AS category_raw,
        nullif(pack_raw, '') AS pack_raw,
        nullif(price_raw, '') AS price_raw,
        nullif(attributes, '') AS attributes,
        nullif(regexp_replace(sku, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '') AS sku,
        nullif(trim(regexp_replace(name, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '') AS name,
        nullif(trim(regexp_replace(manufacturer, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '') AS manufacturer,
        nullif(regexp_replace(category_raw, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '') AS category_text,
        lower(nullif(trim(regexp_replace(pack_raw, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '')) AS pack_text,
        regexp_extract(price_raw, '[0-9.,]+') AS price_run
    FROM feed_rows
),
split AS (
    SELECT *,
        CASE
            WHEN pack_text IS NULL THEN 'blank'
            WHEN regexp_full_match(pack_text, 'x[0-9]+') THEN 'times'
            WHEN regexp_full_match(pack_text, '[0-9]+-pack') THEN 'pack'
            WHEN regexp_full_match(pack_text, '[0-9]+([.,][0-9]+)?') THEN 'bare'
            WHEN regexp_full_match(pack_text, '[0-9]+([.,][0-9]+)? ?[a-z.-]+') THEN 'unit'
            ELSE 'other'
        END AS notation,
        regexp_extract(pack_text, '[a-z.-]+$') AS unit_text,
        if(contains(price_run, ','), replace(replace(price_run, '.', ''), ',', '.'), price_run) AS price_text
    FROM stripped
)
SELECT split.*,
    lower(category_text) AS spelling,
    coalesce(a.category, category_text) AS category,
    CASE WHEN category_text IS NULL THEN 'blank' WHEN a.category IS NULL THEN 'unknown' ELSE 'mapped' END AS status,
    CASE WHEN notation NOT IN ('blank', 'other')
        THEN replace(regexp_extract(pack_text, '[0-9]+([.,][0-9]+)?'), ',', '.')::DOUBLE END AS pack_qty,
    CASE
        WHEN notation IN ('blank', 'other') THEN NULL
        WHEN notation IN ('times', 'pack') OR unit_text IN ('szt.', 'test.', 'pack') THEN 'szt'
        WHEN notation = 'bare' OR unit_text = '-' THEN 'nieznana'
        WHEN unit_text = 'reactions' THEN 'rxn'
        ELSE unit_text
    END AS pack_unit,
    CASE WHEN regexp_full_match(price_text, '[0-9]+\.?[0-9]*|\.[0-9]+')
        THEN round(price_text::DECIMAL(38, 18), 2)::VARCHAR::DOUBLE END AS price
FROM split LEFT JOIN category_aliases a ON a.alias = lower(category_text)
