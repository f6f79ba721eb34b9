WITH scores AS (
    SELECT model, score, target, unnest([-1, (('0x' || md5('1001:' || sk_id_curr)[:8])::BIGINT % 5)::INT]) AS fold
    FROM applications UNPIVOT (score FOR model IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE target IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scores WINDOW rising AS (PARTITION BY model, fold ORDER BY score)
)
SELECT model, fold, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
    (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY model, fold
