SELECT * FROM catalog_products
