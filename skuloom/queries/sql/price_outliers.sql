SELECT sku, name, category, price, median(price) OVER peers AS median_price, price / median_price AS ratio
FROM catalog_products
WHERE category IS NOT NULL AND price > 0 AND isfinite(price)
WINDOW peers AS (PARTITION BY category)
QUALIFY count(*) OVER peers >= 5 AND (price > 20 * median_price OR price < median_price / 20)
