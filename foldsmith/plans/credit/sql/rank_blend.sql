WITH ranked AS (
    SELECT sk_id_curr, rank() OVER (ORDER BY ext_source_1) AS rank_1, rank() OVER (ORDER BY ext_source_2) AS rank_2,
        (rank_1 + rank_2) / 2 AS middle
    FROM applications WHERE target + ext_source_1 + ext_source_2 IS NOT NULL
)
SELECT sk_id_curr, rank_1, rank_2, (0.6 * rank_1 + 0.4 * rank_2)::DOUBLE / count(*) OVER () AS score,
    (middle - min(middle) OVER ()) / nullif(max(middle) OVER () - min(middle) OVER (), 0) AS scaled_rank
FROM ranked
