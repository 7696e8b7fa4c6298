SELECT src_order, pack_raw, pack_qty, pack_unit, notation FROM feed_cells
