WITH linked AS (
    SELECT target, lead(target) OVER newest_first AS prev, lag(target) OVER newest_first AS succ
    FROM applications
    WHERE days_registration - days_birth > 0 AND days_id_publish IS NOT NULL AND code_gender IS NOT NULL
      AND region_population_relative IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY days_registration - days_birth, days_id_publish - days_birth, code_gender,
            region_population_relative
        ORDER BY days_birth, sk_id_curr)
)
SELECT direction, neighbour_target, count(*) AS n_rows, count(*) - count(target) AS n_unlabelled,
    avg(target) AS default_rate
FROM linked UNPIVOT (neighbour_target FOR direction IN (prev, succ))
GROUP BY direction, neighbour_target
