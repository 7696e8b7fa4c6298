SELECT * FROM sku_lookup
