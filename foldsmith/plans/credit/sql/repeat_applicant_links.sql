WITH prints AS (
    SELECT sk_id_curr, target, days_birth, days_registration - days_birth AS registered,
        days_id_publish - days_birth AS issued, code_gender AS gender, region_population_relative AS region
    FROM applications WHERE registered > 0
), members AS (
    SELECT *, count(*) OVER (PARTITION BY registered, issued, gender, region) AS cluster_size,
        lead(target) OVER newest_first AS prev_target, lag(target) OVER newest_first AS succ_target
    FROM prints
    WHERE issued IS NOT NULL AND gender IS NOT NULL AND region IS NOT NULL
    WINDOW newest_first AS (PARTITION BY registered, issued, gender, region ORDER BY days_birth, sk_id_curr)
), links AS (
    SELECT sk_id_curr, dense_rank() OVER (ORDER BY registered, issued, gender, region) - 1 AS cluster_id,
        cluster_size, prev_target, succ_target
    FROM members WHERE cluster_size > 1
)
SELECT sk_id_curr, target, cluster_id, cluster_size, prev_target, succ_target
FROM prints LEFT JOIN links USING (sk_id_curr)
