SELECT sku, search_text FROM normalize_catalog
