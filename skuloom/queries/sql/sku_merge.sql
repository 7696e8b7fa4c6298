-- arg_min passes over null values.
SELECT sku,
    arg_min(name_raw, src_order) AS name,
    arg_min(manufacturer_raw, src_order) AS manufacturer,
    arg_min(category_raw, src_order) AS category_raw,
    arg_min(pack_raw, src_order) AS pack_raw,
    arg_min(price_raw, src_order) AS price_raw,
    arg_min(attributes, src_order) AS attributes,
    min(src_order) AS src_order,
    count(*) AS n_rows
FROM feed_cells
WHERE sku IS NOT NULL
GROUP BY sku
