SELECT p.* EXCLUDE (src_order) REPLACE (i.category AS category),
    i.category_imputed,
    concat_ws(' | ', p.name, p.manufacturer, i.category, p.attributes) AS search_text,
    p.src_order
FROM typed_catalog p JOIN category_impute i ON i.sku = p.sku
