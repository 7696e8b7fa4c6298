WITH cells AS (
    SELECT src_order, sku,
        unnest(['name', 'manufacturer', 'category_raw', 'pack_raw', 'price_raw', 'attributes']) AS field,
        unnest([name_raw, manufacturer_raw, category_raw, pack_raw, price_raw, attributes]) AS offered
    FROM feed_cells
    WHERE sku IS NOT NULL
),
compared AS (
    SELECT *, first_value(offered IGNORE NULLS) OVER earlier AS kept
    FROM cells
    WINDOW earlier AS (PARTITION BY sku, field ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier > 0
)
SELECT src_order, sku, 'field_conflict' AS event, field, kept AS kept_value, offered AS other_value
FROM compared WHERE kept != offered
UNION ALL
SELECT src_order, sku, 'field_filled', field, offered, NULL
FROM compared WHERE kept IS NULL AND offered IS NOT NULL
UNION ALL
SELECT src_order, sku, 'exact_duplicate', '*', NULL, NULL
FROM compared GROUP BY src_order, sku HAVING bool_and(kept IS NOT DISTINCT FROM offered)
