SELECT coalesce(manufacturer, '') AS manufacturer,
    count(*) AS n_rows,
    count(DISTINCT delivery_id) AS n_deliveries,
    count(DISTINCT sku) AS n_skus,
    count(*) FILTER (src_order NOT IN (SELECT src_order FROM exact_dedup)) AS n_repeats,
    count(*) FILTER (status = 'blank') AS n_blank_category,
    count(*) FILTER (status = 'unknown') AS n_unknown_category,
    count(*) FILTER (pack_qty IS NULL) AS n_no_package,
    count(*) FILTER (price IS NULL) AS n_no_price
FROM feed_cells
GROUP BY 1
