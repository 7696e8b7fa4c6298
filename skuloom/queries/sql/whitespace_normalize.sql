SELECT src_order, sku, name, manufacturer FROM feed_cells
