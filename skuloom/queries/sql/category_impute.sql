WITH donors AS (
    SELECT name, arg_min(category, src_order) AS lent, arg_min(sku, src_order) AS donor_sku
    FROM typed_catalog WHERE category IS NOT NULL GROUP BY name
)
SELECT sku, p.name, coalesce(category, lent) AS category, lent IS NOT NULL AS category_imputed, donor_sku
FROM typed_catalog p LEFT JOIN donors d ON d.name = if(p.category IS NULL, p.name, NULL)
