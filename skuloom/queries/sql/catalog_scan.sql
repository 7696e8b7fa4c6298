SELECT sku, coalesce(search_text, '') AS text, row_no FROM catalog_products
