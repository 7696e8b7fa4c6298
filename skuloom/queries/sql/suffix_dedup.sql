SELECT m.* EXCLUDE (n_rows),
    coalesce((SELECT list(t.sku ORDER BY t.sku) FROM suffix_twins t WHERE t.base_sku = m.sku), []) AS dropped_skus
FROM sku_merge m ANTI JOIN suffix_twins USING (sku)
