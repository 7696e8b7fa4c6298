SELECT make_timestamp(epoch_us(coalesce(exported_at, received_at)))::DATE AS day,
    coalesce(manufacturer, '') AS manufacturer,
    count(*) AS n_rows,
    count(*) FILTER (sku IS NULL) AS n_no_sku,
    count(*) FILTER (status = 'unknown') AS n_unknown_category,
    count(*) FILTER (price IS NULL) AS n_no_price,
    count(*) FILTER (epoch_us(received_at) - epoch_us(exported_at) > 86400000000) AS n_late
FROM feed_cells
GROUP BY 1, 2
