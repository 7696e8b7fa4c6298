-- The suffixed catalog numbers that only repeat their base.
SELECT twin.sku, twin.src_order, base.sku AS base_sku
FROM sku_merge twin
JOIN sku_merge base ON base.sku = regexp_extract(twin.sku, '^([A-Z]{2}-[0-9]{5})([A-Z]|-1)$', 1)
WHERE twin.name IS NOT DISTINCT FROM base.name
    AND twin.manufacturer IS NOT DISTINCT FROM base.manufacturer
    AND twin.pack_raw IS NOT DISTINCT FROM base.pack_raw
    AND twin.price_raw IS NOT DISTINCT FROM base.price_raw
