WITH compared AS (
    SELECT coalesce(o.sku, n.sku) AS sku,
        CASE WHEN o.sku IS NULL THEN 'added' WHEN n.sku IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter([
            CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
            CASE WHEN o.manufacturer IS DISTINCT FROM n.manufacturer THEN 'manufacturer' END,
            CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
            CASE WHEN o.pack_qty IS DISTINCT FROM n.pack_qty THEN 'pack_qty' END,
            CASE WHEN o.pack_unit IS DISTINCT FROM n.pack_unit THEN 'pack_unit' END,
            CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END,
            CASE WHEN o.attributes IS DISTINCT FROM n.attributes THEN 'attributes' END
        ], lambda field: field IS NOT NULL AND o.sku = n.sku) AS changed_fields,
        o.price AS old_price,
        n.price AS new_price
    FROM catalog_products o FULL JOIN normalize_catalog n ON o.sku = n.sku
)
SELECT * FROM compared WHERE change != 'changed' OR len(changed_fields) > 0
