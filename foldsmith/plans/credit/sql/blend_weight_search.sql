WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), grid AS (
    SELECT (5 * (i // 21))::INT AS percent_1, (5 * (i % 21))::INT AS percent_2,
        100 - percent_1 - percent_2 AS percent_3
    FROM range(441) steps(i)
), ranked AS (
    SELECT grid.*, target, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM grid LEFT JOIN applicants ON target + ext_source_1 + ext_source_2 + ext_source_3 IS NOT NULL
    WINDOW rising AS (PARTITION BY percent_1, percent_2
        ORDER BY round((percent_1 * ext_source_1 + percent_2 * ext_source_2 + percent_3 * ext_source_3) / 100, 9))
), aucs AS (
    SELECT percent_1, percent_2, percent_3,
        (sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0)
            AS auc
    FROM ranked GROUP BY ALL
)
SELECT *, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, percent_1, percent_2) = 1 AS is_best
FROM aucs
