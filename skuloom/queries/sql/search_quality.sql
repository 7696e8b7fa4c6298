WITH placed AS (
    SELECT query_id, gain,
        row_number() OVER (
            PARTITION BY query_id ORDER BY if(is_exact, 1, round(0.85 * greatest(cosine, 0), 4)) DESC, row_no
        ) AS place,
        row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS ideal_place
    FROM judged_pairs LEFT JOIN tfidf_cosines USING (query_id, sku)
)
SELECT query_id,
    count(*) AS n_judged,
    sum(gain / log2(place + 1)) FILTER (place <= 10)
        / nullif(sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0) AS ndcg,
    coalesce(1 / min(place) FILTER (gain >= 2), 0) AS reciprocal_rank
FROM placed
GROUP BY query_id
