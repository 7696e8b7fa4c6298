SELECT name,
    count(*) AS n_rows,
    count(*) FILTER (status = 'blank') AS n_blank,
    list_sort(list_distinct(list(spelling))) AS spellings,
    list_sort(list_distinct(list(if(status = 'mapped', category, NULL)))) AS categories,
    len(categories) > 1 AS conflicting
FROM feed_cells
WHERE name IS NOT NULL
GROUP BY name
