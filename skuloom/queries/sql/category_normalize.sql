SELECT src_order, category, status FROM feed_cells
