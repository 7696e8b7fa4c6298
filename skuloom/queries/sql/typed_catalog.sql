-- Each value is the cleaned form of the first raw cell that is not empty.
WITH typed AS (
    SELECT sku,
        first(name ORDER BY src_order) FILTER (name_raw IS NOT NULL) AS name,
        first(manufacturer ORDER BY src_order) FILTER (manufacturer_raw IS NOT NULL) AS manufacturer,
        first(category ORDER BY src_order) FILTER (category_raw IS NOT NULL) AS category,
        arg_min(category_raw, src_order) AS category_raw,
        first(pack_qty ORDER BY src_order) FILTER (pack_raw IS NOT NULL) AS pack_qty,
        first(pack_unit ORDER BY src_order) FILTER (pack_raw IS NOT NULL) AS pack_unit,
        arg_min(pack_raw, src_order) AS pack_raw,
        first(price ORDER BY src_order) FILTER (price_raw IS NOT NULL) AS price,
        first(price ORDER BY src_order) FILTER (price_raw IS NOT NULL) IS NULL AS price_missing,
        arg_min(attributes, src_order) AS attributes,
        min(src_order) AS src_order
    FROM feed_cells SEMI JOIN suffix_dedup USING (sku)
    GROUP BY sku
)
SELECT * FROM typed WHERE name IS NOT NULL AND manufacturer IS NOT NULL
