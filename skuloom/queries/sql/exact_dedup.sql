SELECT min(src_order) AS src_order,
    nullif(sku, '') AS sku,
    nullif(name, '') AS name,
    nullif(manufacturer, '') AS manufacturer,
    nullif(category_raw, '') AS category_raw,
    nullif(pack_raw, '') AS pack_raw,
    nullif(price_raw, '') AS price_raw,
    nullif(attributes, '') AS attributes,
    count(*) AS n_copies
FROM feed_rows
GROUP BY ALL
