SELECT src_order, price, price IS NULL AS price_missing FROM feed_cells
