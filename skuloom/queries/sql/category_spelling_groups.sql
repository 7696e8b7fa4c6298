WITH RECURSIVE
uses AS (SELECT DISTINCT spelling, name FROM feed_cells WHERE spelling IS NOT NULL AND name IS NOT NULL),
spellings AS (SELECT spelling, count(*) AS n_names FROM uses GROUP BY 1),
chosen AS (
    SELECT a.spelling AS a, b.spelling AS b
    FROM uses a JOIN uses b ON a.name = b.name AND a.spelling != b.spelling
    GROUP BY 1, 2 HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.spelling ORDER BY count(*) DESC, b.spelling) = 1
),
links AS (SELECT a, b FROM chosen UNION SELECT b, a FROM chosen),
reach(spelling, member) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT spelling, b FROM reach JOIN links ON a = member
)
SELECT s.spelling, s.n_names,
    first(m.spelling ORDER BY m.n_names DESC, m.spelling) AS group_label,
    count(*) AS group_size
FROM spellings s JOIN reach r USING (spelling) JOIN spellings m ON m.spelling = r.member
GROUP BY 1, 2
